"""Corpus operators against brute force, exact round trips and held-out rows.  All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tidewatch.llm import backoff, byte_pairs, language, near_duplicates, nearest, packing, piece_counts, sharding, surrogates, vector_links

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
ODD = [(1001, None), (1002, ""), (1003, " \n"), (1004, "!!!"), (None, "no id"), (1005, "x " * 60_000)]


def texts(seed: int, n: int, words: int = 60) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [(i, " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(words))) for i in range(n)]


def frame(spark, rows):
    """Documents with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, band string")


def test_near_duplicates(spark):
    docs = texts(1, 30)
    near = [(100 + i, t + " tail") for i, t in docs[:5]] + [(200, docs[0][1].upper())] + [(300, docs[6][1][:150])]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(frame(spark, docs + near + ODD + docs[:2])).collect()}
    assert {k: v for k, v in got.items() if k != v} == {100 + i: i for i in range(5)} | {200: 0}
    assert len(got) == len(docs) + len(near) + 5


def test_signatures_estimate_weighted_jaccard():
    value, size = np.arange(200, dtype=np.uint64), 4096
    a, b = np.random.default_rng(3).integers(1, 9, (2, 200))
    first = near_duplicates.signatures(np.repeat([0, 1], 200), np.tile(value, 2), np.concatenate([a, b]), 2, size)
    assert abs((first[0] == first[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


@pytest.mark.parametrize("order", [2, 3, 4])
def test_backoff_scores(spark, order):
    docs = [(1, "a b c a b"), (2, "a b d"), (3, "c zz"), (4, None), (5, "b c a d b c")]
    got = {r["doc_id"]: r["log_score"] for r in backoff.score_documents(frame(spark, docs), order=order, block_bytes=8).collect()}
    for doc, text in docs:
        rest = [(t or "").split() for d, t in docs if d != doc]
        seen = Counter(tuple(t[i : i + n]) for t in rest for n in range(1, order + 1) for i in range(len(t) - n + 1))

        def score(gram):
            if len(gram) == 1:
                return (seen[gram] or 0.4) / sum(map(len, rest))
            return seen[gram] / seen[gram[:-1]] if seen[gram] else 0.4 * score(gram[1:])

        words = (text or "").split()
        assert got[doc] == pytest.approx(sum(np.log(score(tuple(words[max(0, i + 1 - order) : i + 1]))) for i in range(len(words))))


def test_backoff_tells_word_order_beyond_pairs(spark):
    docs = [(1, "a b c"), (2, "a b c"), (3, "x b d"), (4, "x b d"), (5, "a b d")]
    got = {r["doc_id"]: r["log_score"] for r in backoff.score_documents(frame(spark, docs)).collect()}
    assert got[5] < got[1]


def vectors(spark, x, labels=None):
    rows = [(i, v.tolist(), 0 if labels is None else int(labels[i])) for i, v in enumerate(x)]
    rows += [(9001, None, 0), (9002, [0.0] * x.shape[1], 0), (9003, [float("nan")] * x.shape[1], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")


def test_nearest(spark):
    x = np.random.default_rng(5).standard_normal((700, 16))
    rows = vectors(spark, x)
    got = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), block=300).collect()}
    true = {(q, int(i)) for q in range(0, 700, 100) for i in np.argsort(np.where(np.arange(700) == q, np.inf, ((x - x[q]) ** 2).sum(1)))[:10]}
    assert len(got) == 70 and len(got & true) >= 63


def test_vector_links(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((150, 32))
    x[50:90] = x[0] + 0.05 * rng.standard_normal((40, 32))
    x[90:110] = x[1:21] + 0.2 * rng.standard_normal((20, 32))
    labels = np.arange(150) % 2 * (np.arange(150) >= 100)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(150, dtype=bool)
    got = {r["vec_id"]: r["n_links"] for r in vector_links.link_vectors(vectors(spark, x, labels)).collect()}
    assert got == dict(enumerate(links.sum(1))) | {9001: 0, 9002: 0, 9003: 0}


def check_links(spark, x, **options):
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.93) & ~np.eye(len(x), dtype=bool)
    rows = vector_links.link_vectors(vectors(spark, x), **options).where("vec_id < 9000").collect()
    assert {r["vec_id"]: r["n_links"] for r in rows} == dict(enumerate(links.sum(1)))
    component = {r["vec_id"]: r["component_id"] for r in rows}
    assert all(component[a] == component[b] for a, b in np.argwhere(links))


@pytest.mark.parametrize("options", [{}, {"block": 64}])  # all compared with all; and in cells
def test_vector_links_of_a_wide_group(spark, options):
    rng = np.random.default_rng(12)
    x = rng.standard_normal((3600, 32))
    x[:600] = x[0] + 0.25 * rng.standard_normal((600, 32))
    check_links(spark, x, **options)


def test_vector_links_of_rare_pairs(spark):
    rng = np.random.default_rng(13)
    x = rng.standard_normal((4000, 32))
    x[:40] = x[40:80] + 0.3 * rng.standard_normal((40, 32))
    check_links(spark, x)


def test_languages(spark):
    docs = [(i, " ".join(random.Random(i).choices(words, k=25)), lang) for i in range(200)
            for lang, words in [("xx", ["bodu", "keta", "rim", "solanu"]), ("yy", ["öfle", "tchar", "ung", "wisp"])][i % 2 : i % 2 + 1]]
    df = spark.createDataFrame([*docs, (900, None, None), (901, "12 !", "xx")], "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(df.where(~language.held_out()))
    got = {r["doc_id"]: r for r in language.identify_languages(df, learned).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in docs)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und"


def test_languages_ask_further_dictionaries_only_when_close(spark):
    same = b"one text for both "
    learned = {"xx": [same, b"bodu keta rim solanu"], "yy": [same, b"tchar ung wisp olfer"]}
    docs = spark.createDataFrame([(1, "solanu bodu keta rim " * 12), (2, "qqq")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, learned).collect()}
    assert got[1]["lang_pred"] == "xx" and got[1]["accepted"]
    assert not got[2]["accepted"]


def test_pipeline_keeps_rows_without_an_id_of_their_own(spark):
    words = {"xx": ["bodu", "keta", "rim", "solanu", "marb"], "yy": ["pfle", "tchar", "ung", "wisp", "olg"]}
    rows = [(None if i % 3 == 0 else 7, " ".join(random.Random(i).choices(words[lang], k=40)), lang, 1) for i in range(12) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_near_duplicates):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(r[1] for r in rows)


def test_shards(spark):
    rows = sharding.shard_documents(frame(spark, texts(2, 500, 3) + ODD)).collect()
    assert all(r["grown_shard"] in (r["shard"], 24) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_surrogates(spark):
    docs = [(1, "Write to ann.lee@site.org or Mr. Jon Smith, +1 (200) 555-0101."), (2, "ann.lee@site.org from 8.8.4.4"), (3, None), (4, "version 4.0. is out")]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(frame(spark, docs), "key").collect()}
    assert got[3] is None and got[4] == docs[3][1]
    assert not any(s in got[1] + got[2] for s in ("ann.lee", "Smith", "555-0101", "8.8.4.4"))
    assert got[2].split(" ")[0] == got[1].split(" ")[2]


def test_surrogates_of_secrets_in_any_case_and_of_more_titles(spark):
    # All secrets and names are made up for this test.
    docs = [(1, 'TOKEN = "ABCDEFGHKLMN" is set'), (2, "Password: hunterhunter"), (3, "Dr. Vogt, M. Dupont, Mme Leroy, Sr. Ruiz and Sra. Gil")]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(frame(spark, docs), "key").collect()}
    assert got[1].startswith('TOKEN = "') and got[1].endswith('" is set') and "ABCDEFGHKLMN" not in got[1]
    assert got[2].startswith("Password: ") and "hunterhunter" not in got[2]
    assert not any(name in got[3] for name in ("Vogt", "Dupont", "Leroy", "Ruiz", "Gil"))
    assert got[3].startswith("Dr. ") and " M. " in got[3] and " Mme " in got[3]


@needs_tokenizers
def test_byte_pairs_equal_the_library():
    pairs = byte_pairs.load_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(8)
    for text in ["a" * 3000, *("".join(rng.choices("aabcdst' \n1é漢😀", k=80)) for _ in range(300))]:
        ids = b"".join(map(pairs.__getitem__, byte_pairs.regex.findall(byte_pairs.SPLIT, text)))
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


@needs_tokenizers
def test_columns_of_texts_equal_the_library_and_each_word_is_encoded_once(monkeypatch):
    pairs = byte_pairs.BytePairs(byte_pairs.load_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken").ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    rng = random.Random(9)
    spaces = "  \t\n\r\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000\u200b"
    texts = [None, "", " ", "a \n ", "b", *("".join(rng.choices(spaces + "ab'sé1.“漢", k=rng.randint(1, 40))) for _ in range(3000)), None]
    for column in (pa.array(texts), pa.array(texts)[3:], pa.array([None, ""]), pa.array([], pa.string())):
        ids, ends = pairs.encode_texts(column)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [library.encode_ordinary(t or "") for t in column.to_pylist()]

    known, encoded, plain = {piece.encode() for piece in pairs}, [], pairs.encode
    monkeypatch.setattr(pairs, "encode", lambda piece: encoded.append(piece) or plain(piece))
    pairs.encode_texts(pa.array(["one", " blorptide, quonkish"] * 500))
    pairs.encode_texts(pa.array(["one, quonkish"]))
    assert sorted(encoded) == sorted({b"one", b" blorptide", b",", b" quonkish"} - known)


def test_byte_pairs_leave_out_tokens_that_merging_never_makes():
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256, b"cde": 257, b"abab": 258, b"babc": 259}
    pairs = byte_pairs.BytePairs(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(10)
    for text in ["cde", "cdea", "babc", *("".join(rng.choices("abcde", k=12)) for _ in range(300))]:
        assert pairs.encode(text.encode()) == library.encode_ordinary(text)


@needs_tokenizers
def test_packing(spark):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    docs = texts(9, 80, 40) + ODD
    rows = packing.pack_documents(frame(spark, docs), path, capacity=512).collect()
    used = {}
    for r in rows:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in used.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))] and sum(n for _, n in parts) <= 512
    library = Tokenizer.from_file(path)
    assert sum(r["length"] for r in rows) == sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in docs)


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(4)
    vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 5))).encode() for _ in range(40)}
    counter = piece_counts.PieceCounter(vocabulary)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 20)))
        rest, n = word.encode(), 0
        while rest:
            rest, n = rest[max((len(t) for t in vocabulary if rest.startswith(t)), default=1) :], n + 1
        assert counter[word] == n
