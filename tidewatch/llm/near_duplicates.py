"""Near-duplicate documents by weighted minwise hashing.

A document is a multiset of word shingles.  For each shingle and each level of its count (0-1,
1-2, 2-4, 4-8, ...) a Poisson process that depends on nothing but the shingle and the level
emits points in rising time; each point has a place within the level, which must lie below the
count, and belongs to one component of the signature.  A component keeps its earliest point.
Two documents then agree in a component with a probability equal to the weighted Jaccard
similarity of their multisets, and a count of a million costs some twenty processes.

Documents whose signatures agree in a band become candidates, and the overlap of the multisets
themselves decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.stored import stored
from tidewatch.llm.words import mix, multisets, shingles, slices, word_hashes

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def signatures(text: np.ndarray, value: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """``n_texts`` x ``size`` times of first points; infinite for texts without values."""
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.maximum(low, 1.0)
    text, limit = text[item], weight[item].astype(np.float64)
    state, time = mix(value[item] + level.astype(np.uint64) * _GOLDEN), np.zeros(len(item))
    first = np.full(n_texts * size, np.inf)
    while len(text):
        state = state + _GOLDEN
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (size * width)
        draw = mix(draw ^ _GOLDEN)
        component = ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
        within = low + width * (draw >> np.uint64(32)).astype(np.float64) * 2.0**-32 < limit
        np.minimum.at(first, (text * size + component)[within], time[within])
        go_on = time < first.reshape(n_texts, size).max(axis=1)[text]
        text, limit, state, time, low, width = (x[go_on] for x in (text, limit, state, time, low, width))
    return first.reshape(n_texts, size)


def _sign(batches: Iterator[pa.RecordBatch], shingle: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            words, counts = word_hashes(batch.column("text").slice(start, stop - start))
            text, value, weight = multisets(*shingles(words, counts, shingle))
            first = signatures(text, value, weight, len(counts), bands * rows).view(np.uint64).reshape(-1, bands, rows)
            bits = np.unpackbits((mix(first.ravel()) & np.uint64(3)).astype(np.uint8)[:, None], axis=1)[:, 6:].reshape(len(counts), -1)
            sketch = np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1).view(np.int64)
            band = np.tile(np.arange(bands, dtype=np.uint64), (len(counts), 1))
            for k in range(rows):
                band = mix(band * _GOLDEN + first[:, :, k])
            place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            prints = []
            for salt in (1, 2):
                total = np.zeros(len(counts), np.uint64)
                np.add.at(total, owner, mix(words + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))
                prints.append(mix(total).view(np.int64))
            has = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(start, stop - start).take(pa.array(has)),
                pa.array(prints[0][has]), pa.array(prints[1][has]),
                pa.array(np.where(counts < shingle, 1, counts - shingle + 1)[has]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * bands), pa.array(band[has].view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * sketch.shape[1]), pa.array(sketch[has].ravel())),
            ], names=["doc_id", "print_a", "print_b", "size", "bands", "sketch"])


def _numbered(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Each text's multiset as a sorted set of 32-bit hashes: the second use of a shingle is a member of its own, and so on."""
    for batch in batches:
        for start, stop in slices(batch.column("text")):
            part = batch.slice(start, stop - start)
            text, value, n = multisets(*shingles(*word_hashes(part.column("text")), shingle))
            use = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text, value = np.repeat(text, n), mix(np.repeat(value, n) + use.astype(np.uint64) * _GOLDEN).astype(np.uint32)
            value = value[np.lexsort((value, text))]
            ends = np.cumsum(np.bincount(text, minlength=part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x.tobytes() for x in np.split(value, ends[:-1])], pa.binary())], names=["doc_id", "members"])


def _candidates(table: pa.Table, blocks: tuple[int, int], threshold: float, most_apart: float) -> pa.Table:
    """For each document that is not of its band's main class: the members of each other class that may be near, by blocks to compare.

    ``table`` has whole groups of one part of such documents (``asks``) and one part of all members of a band.
    """
    table = table.sort_by([("band", "ascending"), ("part", "ascending"), ("other", "ascending")])
    doc, size, component, main, asks = (table.column(c).to_numpy() for c in ("doc_id", "size", "component", "main", "asks"))
    sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(doc), -1).view(np.uint64)
    group = np.stack([table.column(c).to_numpy() for c in ("band", "part", "other")])
    ends = np.append(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1, len(doc))
    found: list[tuple[np.ndarray, ...]] = []
    for start, end in zip(np.append(0, ends), ends):
        asking, there = start + np.flatnonzero(asks[start:end]), start + np.flatnonzero(~asks[start:end])
        for few in np.array_split(asking, len(asking) * len(there) // (1 << 20) + 1):
            apart = sum(np.bitwise_count(sketch[few, None, i] ^ sketch[None, there, i]).astype(np.int32) for i in range(sketch.shape[1]))
            small, large = np.minimum(size[few, None], size[there]), np.maximum(size[few, None], size[there])
            near = (apart <= most_apart) & (small >= large * threshold - 1e-9) & (component[few, None] != component[there])
            near &= (component[there] == main[there]) | (doc[there] < doc[few, None])  # pairs outside the main class count once
            i, j = np.nonzero(near)
            found.append((doc[few[i]], doc[there[j]], component[there[j]]))
    a, b, of = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in range(3))
    return _grouped(a, b, of, blocks)


def _grouped(a: np.ndarray, b: np.ndarray, of: np.ndarray, blocks: tuple[int, int]) -> pa.Table:
    """Pairs of ``a`` and ``b``, a member of the class ``of``, in a few rows for each block of documents to compare."""
    i, j = (mix(x.view(np.uint64)) % np.uint64(n) for x, n in zip((a, b), blocks))
    order = np.lexsort((b, of, a, j, i))
    a, b, of, i, j = (x[order] for x in (a, b, of, i, j))
    starts = np.flatnonzero(np.append(True, (i[1:] != i[:-1]) | (j[1:] != j[:-1]))[: len(a)] | (np.arange(len(a)) % _PAIRS_A_ROW == 0))
    ends = pa.array(np.append(starts, len(a)).astype(np.int32))
    return pa.table({"i": i[starts].astype(np.int64), "j": j[starts].astype(np.int64), **{k: pa.ListArray.from_arrays(ends, pa.array(x)) for k, x in (("a", a), ("of", of), ("b", b))}})


def _merged(batches: Iterator[pa.RecordBatch], blocks: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Each pair once, however many bands have found it.  Rows come block by block."""
    def distinct(parts: list[np.ndarray]) -> np.ndarray:
        pairs = np.concatenate(parts, axis=1)
        pairs = pairs[:, np.lexsort(pairs)]
        return pairs[:, np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))]

    block, parts, n = None, [], 0
    for batch in batches:
        for at, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("i", "j")))):
            if block != key and parts:
                yield from _grouped(*distinct(parts), blocks).to_batches()
                parts, n = [], 0
            block = key
            parts.append(np.stack([batch.column(c)[at].values.to_numpy() for c in ("a", "b", "of")]))
            n += parts[-1].shape[1]
            if n > _PAIRS_A_BLOCK:
                parts, n = [distinct(parts)], 0
    if parts:
        yield from _grouped(*distinct(parts), blocks).to_batches()


def _needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents whose sets each block needs."""
    for batch in batches:
        lengths = np.diff(batch.column("a").offsets.to_numpy())
        i, j = (np.tile(np.repeat(batch.column(c).to_numpy(), lengths), 2) for c in "ij")
        docs = np.concatenate([batch.column(c).flatten().to_numpy() for c in "ab"])
        rows = np.unique(np.stack([i, j, docs]), axis=1) if len(docs) else np.zeros((3, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["i", "j", "doc_id"])


def _similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """A link from each ``a`` to one near member of a class, if there is any.  Rows come block by block: first the sets that
    the block needs (``doc_id`` is not null), then its pairs."""
    block, sets, tried, linked = None, {}, set(), set()
    for batch in batches:
        near = []
        for at, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("i", "j")))):
            if block != key:
                block, sets, tried, linked = key, {}, set(), set()
            doc_id = batch.column("doc_id")[at].as_py()
            if doc_id is not None:
                sets[doc_id] = np.frombuffer(batch.column("members")[at].as_py(), np.uint32)
                continue
            for a, of, b in zip(*(batch.column(c)[at].values.to_pylist() for c in ("a", "of", "b"))):
                if (a, of) in linked or (a, b) in tried:
                    continue
                tried.add((a, b))
                both = np.concatenate((sets[a], sets[b]))
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                if common and common >= threshold * (len(both) - common) - 1e-9:
                    near.append((a, b))
                    linked.add((a, of))
        a, b = zip(*near) if near else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


_PAIRS_A_ROW = 1 << 16
_PAIRS_A_BLOCK = 1 << 20
_GROUPED = "i long, j long, a array<long>, of array<long>, b array<long>"


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, bands: int = 32, rows: int = 5) -> DataFrame:
    """Classes of documents linked by a weighted Jaccard similarity of at least ``threshold``.

    ``docs`` needs ``doc_id`` (a long) and ``text``; other columns are ignored.  Returns one row per
    distinct non-null ``doc_id``: ``doc_id``, ``class_id`` (the smallest doc_id of its class) and
    ``kept`` (true for that document).  Null and wordless texts are classes of their own; texts with
    fewer than ``shingle`` words only match equal word sequences; rows that share a doc_id are one document.

    Texts with equal words are folded into one before anything is compared.  In each band, members
    are first compared with the smallest member only, which settles large groups of near copies in
    about one comparison per member and band.  Then members outside a band's largest class are compared
    with members of other classes until one is near, unless two bits of each signature component, kept as a
    sketch, show them to be too different by five standard deviations.  With 32 bands of 5 rows, a
    pair at the threshold escapes with a probability of about 4 in 1,000,000.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signed = stored(docs.mapInArrow(
        lambda b: _sign(b, shingle, bands, rows), "doc_id long, print_a long, print_b long, size long, bands array<long>, sketch array<long>"), "signed")
    prints = ["print_a", "print_b"]
    texts = signed.groupBy(*prints).agg(F.min(F.struct("doc_id", "size", "bands", "sketch")).alias("s"))
    copies = signed.select("doc_id", *prints).join(texts.select(*prints, F.col("s.doc_id").alias("first")), prints).select("doc_id", "first")

    sketches = texts.select("s.doc_id", "s.sketch")
    banded = texts.select("s.doc_id", "s.size", F.explode("s.bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min(F.struct("doc_id", "size")).alias("low"), F.max("doc_id").alias("high")).where("low.doc_id < high")
    members = stored(banded.join(shared.select("band", "low"), "band"), "members")
    wanted = members.select("doc_id").distinct()
    sets = stored(docs.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(lambda b: _numbered(b, shingle), "doc_id long, members binary"), "candidates")

    blocks = (wanted.count() // 1024 + 1,) * 2

    def verified(candidates: DataFrame) -> DataFrame:
        """Candidates are compared in blocks of about 1024 x 1024 documents, so a set travels once per block and not once per pair."""
        candidates = stored(candidates, "pairs")
        needed = candidates.mapInArrow(_needed, "i long, j long, doc_id long").distinct().join(sets, "doc_id")
        rows = needed.unionByName(candidates, allowMissingColumns=True).repartition("i", "j").sortWithinPartitions("i", "j", F.col("doc_id").isNull())
        return stored(rows.mapInArrow(lambda b: _similar(b, threshold), "a long, b long"), "similar")

    def with_lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = batch.column("low").to_numpy()
            yield from _grouped(batch.column("doc_id").to_numpy(), low, low, blocks).to_batches()

    comparable = F.least("size", "low.size") >= F.greatest("size", "low.size") * threshold - 1e-9
    links = verified(members.where((F.col("doc_id") != F.col("low.doc_id")) & comparable).select("doc_id", F.col("low.doc_id").alias("low")).distinct().mapInArrow(with_lowest, _GROUPED))
    classes = connected_components(links)

    placed = members.select("doc_id", "size", "band").join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    main = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("classes"), F.sum("n").alias("n")).where("classes > 1")
    part = lambda count: F.pmod(F.xxhash64("doc_id"), count)
    spread = lambda count, name: F.explode(F.sequence(F.lit(0).cast("long"), count - 1)).alias(name)
    parts = F.ceil(F.col("all") / F.lit(4096)).cast("long")
    open_members = stored(placed.join(main.select("band", F.col("main.component").alias("main"), F.col("n").alias("all")), "band").join(sketches, "doc_id"), "open")
    columns = ["band", "doc_id", "size", "component", "main", "sketch"]
    asking = open_members.where("component != main").select(*columns, part(parts).alias("part"), spread(parts, "other"), F.lit(True).alias("asks"))
    there = open_members.select(*columns, part(parts).alias("other"), spread(parts, "part"), F.lit(False).alias("asks"))
    components = bands * rows
    most_apart = components * (1 - threshold) + 5 * math.sqrt(components * (1 - threshold) * (threshold + 0.5))
    few = F.approx_count_distinct
    n, *compared = open_members.agg(F.count("*"), few(F.when(F.col("component") != F.col("main"), F.col("doc_id"))), few("doc_id")).first()
    tasks, open_blocks = F.lit(n // 16384 + 1), tuple(c // 1024 + 1 for c in compared)  # few documents ask, so each set travels to few blocks
    candidates = asking.unionByName(there).groupBy(F.pmod(F.xxhash64("band", "part", "other"), tasks)).applyInArrow(
        lambda t: _candidates(t, open_blocks, threshold, most_apart), _GROUPED)
    more = verified(candidates.repartition("i", "j").sortWithinPartitions("i", "j").mapInArrow(lambda b: _merged(b, open_blocks), _GROUPED))
    if not more.isEmpty():
        classes = connected_components(links.unionByName(more))

    found = copies.join(classes.withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("class_id"))
    wordless = docs.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.unionByName(wordless).groupBy("doc_id").agg(F.min("class_id").alias("class_id")).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
