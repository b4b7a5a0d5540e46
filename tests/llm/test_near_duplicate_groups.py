"""Near-duplicate classes of large groups and of what lies between them, against plain Python; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tidewatch.llm.near_duplicates import _grouped, _merged, _needed, near_duplicate_classes


def test_classes_equal_brute_force_with_two_large_groups(spark):
    draw = random.Random(8)

    def word():
        return "".join(draw.choices("abcdefghijklmnop", k=5))

    def changed(words, n):
        at = set(draw.sample(range(len(words)), n))
        return [word() if i in at else w for i, w in enumerate(words)]

    texts = [[word() for _ in range(60)] for _ in range(60)]
    for _ in range(2):
        base = [word() for _ in range(200)]
        texts += [changed(base, draw.choice([1, 2, 3])) for _ in range(90)] + [changed(base, draw.choice([5, 7, 8, 10])) for _ in range(80)]
    texts += [texts[70]] * 20
    bags = [Counter(zip(*(t[k:] for k in range(5)))) for t in texts]
    lowest = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            common = (a & b).total()
            if common >= 0.8 * (a.total() + b.total() - common) - 1e-9 and lowest[i] != lowest[j]:
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if x == high else x for x in lowest]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(lowest))


def test_sets_travel_to_few_blocks_when_few_documents_ask():
    """Ten documents against 5,000 members of a class need each member's set once."""
    asks, members = np.repeat(np.arange(10), 5000), np.tile(np.arange(100, 5100), 10)
    pairs = _grouped(asks, members, np.full(len(asks), 100), (1, 5))
    needed = pa.Table.from_batches(_needed(iter(pairs.combine_chunks().to_batches())))
    assert needed.num_rows == 10 * 5 + 5000


def test_pairs_that_many_bands_find_are_compared_once():
    """Thirty-two bands find the same 50 x 400 pairs; each pair stays once, and each block needs each set once."""
    asks, members = np.repeat(np.arange(50), 400), np.tile(np.arange(100, 500), 50)
    found = pa.concat_tables([_grouped(asks, members, np.full(len(asks), 100), (1, 2))] * 32).sort_by([("i", "ascending"), ("j", "ascending")])
    merged = pa.Table.from_batches(_merged(iter(found.to_batches(max_chunksize=7)), (1, 2)))
    pairs = list(zip(*(merged.column(c).combine_chunks().flatten().to_pylist() for c in "ab")))
    assert sorted(pairs) == sorted(zip(asks.tolist(), members.tolist()))
    assert pa.Table.from_batches(_needed(iter(merged.combine_chunks().to_batches()))).num_rows == 50 * 2 + 400


def test_large_groups_send_each_set_once_per_block(spark, monkeypatch):
    """Copies with few changes, and documents between them and the rest; all words are made up."""
    from tidewatch.llm import near_duplicates

    draw, written = random.Random(3), []
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{draw.random()}" if i in at else w for i, w in enumerate(base))
             for n in [1] * 150 + [8] * 60 for at in [set(draw.sample(range(200), n))]]
    keep = near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda df, name, *a: (written.append((name, keep(df, name, *a))), written[-1][1])[1])
    near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count()
    pairs = [df for name, df in written if name == "pairs"][-1]
    compared = [(a, b) for r in pairs.collect() for a, b in zip(r.a, r.b)]
    assert compared and len(compared) == len(set(compared))
