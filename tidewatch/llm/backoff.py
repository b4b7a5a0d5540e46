"""Stupid-backoff scores of documents under the word n-grams of all other documents.

Blocks of documents send each distinct n-gram once, with its count, to the partition of its hash range; the count tables
there answer with the counts in all other blocks; and these are joined back to the n-grams of the block and summed per
document.  A frequent n-gram therefore costs one entry per block and not one per use, and the many that no other block
has are answered by zeros, which compress to almost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.words import mix, slices, word_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _packed(values: np.ndarray) -> bytes:
    """``values`` byte by byte, all first bytes first, since the high bytes are nearly always equal."""
    return zstandard.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _grams(table: pa.Table, order: int):
    """Words per text; the text of each word and its place there; sorted 56-bit hashes of the block's distinct n-grams, with
    their counts; and for each length up to ``order`` where among them the n-gram stands that ends with each word."""
    words, counts = word_hashes(table.column("text").combine_chunks())
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams = [words]
    for length in range(2, order + 1):
        longer = np.zeros(len(words), np.uint64)  # the first words of a text end no n-gram of this length, only this mark
        longer[1:] = np.where(place[1:] >= length - 1, mix(grams[-1][:-1] * _STEP + words[1:]), 0)
        grams.append(longer)
    values, at, n = np.unique(np.concatenate(grams) >> np.uint64(8), return_inverse=True, return_counts=True)
    return counts, text, place, values, n, at.reshape(order, len(words))


def _send(key: tuple, table: pa.Table, buckets: int, order: int) -> pa.Table:
    _, _, _, values, n, _ = _grams(table, order)
    bucket = ((values >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    used, start = np.unique(bucket, return_index=True)
    stop = np.append(start, len(bucket))[1:]
    return pa.table({
        "block": pa.array([key[0].as_py()] * len(used), pa.int64()), "bucket": pa.array(used, pa.int64()),
        "grams": pa.array([_packed(np.diff(values[a:b], prepend=np.uint64(0))) for a, b in zip(start, stop)], pa.binary()),
        "counts": pa.array([_packed(n[a:b]) for a, b in zip(start, stop)], pa.binary())})


def _total(table: pa.Table) -> pa.Table:
    grams = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table.column("grams").to_pylist()]
    counts = np.concatenate([_unpacked(x) for x in table.column("counts").to_pylist()]).astype(np.int64)
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    others = np.bincount(at, weights=counts).astype(np.int64)[at] - counts
    ends = np.cumsum([len(g) for g in grams])
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                     "others": pa.array([_packed(t) for t in np.split(others, ends[:-1])], pa.binary())})


def _score(table: pa.Table, answers: pa.Table, words_in_all: int, discount: float, order: int) -> pa.Table:
    counts, text, place, values, n, grams = _grams(table, order)
    answers = answers.sort_by("bucket").column("others").to_pylist()
    totals = np.concatenate([n[:0], *map(_unpacked, answers)]).astype(np.int64) + n

    def elsewhere(gram: np.ndarray) -> np.ndarray:
        _, at, own = np.unique(text * max(len(values), 1) + gram, return_inverse=True, return_counts=True)
        return totals[gram] - own[at]

    total = np.zeros(len(counts))
    if len(text):
        shorter = elsewhere(grams[0])
        score = np.where(shorter > 0, shorter, discount) / np.maximum(words_in_all - counts[text], 1)
        for length in range(2, order + 1):
            together = elsewhere(grams[length - 1])
            known = together / np.maximum(np.append(1, shorter[:-1]), 1)
            score = np.where(place < length - 1, score, np.where(together > 0, known, discount * score))
            shorter = together
        total = np.bincount(text, weights=np.log(score), minlength=len(counts))
    return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "log_score": pa.array(total),
                     "mean_log_score": pa.array(total / np.maximum(counts, 1), mask=counts == 0)})


def score_documents(docs: DataFrame, discount: float = 0.4, order: int = 3, block_bytes: int = 1 << 21) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score``, one row per row of ``docs``.

    A word scores count(previous words, word) / count(previous words) with ``order`` - 1 previous words, or ``discount``
    times its score with one previous word less if no other document has that n-gram.  Without previous words it scores
    its share of all words; a word that no other document has counts as ``discount`` words.  Counts leave out the scored
    document, or every n-gram would be known.  Wordless and null texts score 0, with a null mean.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, buckets = size // block_bytes + 1, size // (8 * block_bytes) + 1
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    sent = docs.groupBy("block").applyInArrow(lambda k, t: _send(k, t, buckets, order), "block long, bucket long, grams binary, counts binary")
    answers = sent.groupBy("bucket").applyInArrow(_total, "block long, bucket long, others binary")
    n_words = docs.mapInArrow(_word_numbers, "n long").agg(F.sum("n")).first()[0] or 0
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _score(t, a, n_words, discount, order), "doc_id long, n_words long, log_score double, mean_log_score double")


def _word_numbers(batches):
    for batch in batches:
        n = [int(word_hashes(batch.column("text").slice(a, b - a))[1].sum()) for a, b in slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64())], names=["n"])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under all others."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
