"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for a packing, so the plan is made from a
histogram with at most ``capacity`` entries, and rows are then dealt to the plan by their number
among the pieces of their length.  Pieces above a third of the capacity share a sequence with at most
one other such piece: the largest takes the largest that still fits.  Smaller pieces then go, largest
first, into the tightest gap that holds them.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewatch.llm.stored import stored

_MOST_REMEMBERED = 1 << 19
_ONE_SPACE = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
#: Characters outside long-settled scripts, and the sigma, whose lower case depends on its place in Python only.
_UNSURE = re.compile("[^\\0-\u02ff\u0370-\u0377\u0384-\u03a1\u03a4-\u0482\u048a-\u052f\u0e01-\u0e3a\u1ea0-\u1ef9\u2000-\u206f\u20ac\u3000-\u3029\u3041-\u3096\u30a1-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]")
#: The letters by which byte-level vocabularies write bytes that are not printable.
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate((*range(33), *range(127, 161), 173))}


class WordIds(dict):
    """Maps a word to its ids as 32-bit little-endian integers; words are remembered up to a bound."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        split = [p for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        self.words = regex.compile(split[0]["pattern"]["Regex"]) if split else None
        self.lowers = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"] and spec["normalizer"]["normalizers"][1] == _ONE_SPACE
        self.model = self.tokenizer.model if split and [p["type"] for p in spec["pre_tokenizer"]["pretokenizers"]] == ["Split", "ByteLevel"] else None

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        if self.model and not _UNSURE.search(word):  # such a word would be neither split nor changed again
            found = [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = ids = struct.pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, word by word; texts that spell a special token go through the tokenizer at once."""
        if self.words is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        easy = self.lowers and (text.isascii() or not _UNSURE.search(text) and unicodedata.is_normalized("NFC", text))
        plain = text.lower() if easy else self.tokenizer.normalizer.normalize_str(text)
        return b"".join(map(self.__getitem__, self.words.findall(plain)))


def _pieces(batches: Iterator[pa.RecordBatch], name: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    ids_of, end = WordIds(SparkFiles.get(name)), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = ids_of.encode(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                         names=["doc_id", "piece", "start", "length", "ids_crc32"])


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, pieces per sequence, first sequence, offset) that place ``counts[length]`` pieces of each length.

    Piece ``i`` of a length belongs to the last run that begins at or before ``i``.
    """
    left, used, runs, gaps, sequences = dict(counts), defaultdict(int), [], defaultdict(list), 0

    def put(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], each, sequence, offset))
        used[length] += n
        left[length] -= n

    large = sorted((s for s in left if 3 * s > capacity), reverse=True)
    for size in large:
        while left[size]:
            partner = next((s for s in large if s <= capacity - size and left[s] > (s == size)), None)
            n = left[size] if partner is None else left[size] // 2 if partner == size else min(left[size], left[partner])
            put(size, n, 1, sequences, 0)
            if partner:
                put(partner, n, 1, sequences, size)
            gaps[capacity - size - (partner or 0)].append((sequences, n))
            sequences += n
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            gap = min((g for g, v in gaps.items() if g >= size and v), default=None)
            if gap is None:
                gap, each = capacity, capacity // size
                gaps[gap].append((sequences, -(-left[size] // each)))
                sequences += gaps[gap][-1][1]
            first, n = gaps[gap].pop()
            each = min(gap // size, left[size])
            filled = min(n, left[size] // each)
            put(size, filled * each, each, first, capacity - gap)
            gaps[gap - each * size].append((first, filled))
            if filled < n:
                gaps[gap].append((first + filled, n - filled))
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document is its ids and ``end_id``; only documents longer than ``capacity`` are cut.  A null text
    counts as empty, so it is one ``end_id``; repeated rows and rows with a null doc_id are packed like others.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    pieces = docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(
        lambda b: _pieces(b, name, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")
    pieces = stored(pieces.withColumn("order", F.monotonically_increasing_id()), "pieces").withColumn("slice", F.expr("order div 8192"))
    counts = stored(pieces.groupBy("length", "slice").agg(F.count("*").alias("n")), "lengths").withColumn("span", F.expr("slice div 1048576"))
    spans = counts.groupBy("length", "span").agg(F.sum("n").alias("n")).withColumn(
        "base", F.sum("n").over(Window.partitionBy("length").orderBy("span")) - F.col("n")).drop("n")
    offsets = counts.withColumn("before", F.sum("n").over(Window.partitionBy("length", "span").orderBy("slice")) - F.col("n")).join(
        spans, ["length", "span"]).select("length", "slice", (F.col("before") + F.col("base")).alias("before"))
    # At most ``capacity`` rows reach the driver.
    runs = plan_packing({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    table = pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"], kind="stable")
    by_length = {k: v.to_numpy() for k, v in table[table.columns].groupby("length")}
    plan = docs.sparkSession.sparkContext.broadcast(by_length)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        for size, at in length.groupby(length).indices.items():
            of, i = plan.value[size], number.to_numpy()[at]
            run = of[np.searchsorted(of[:, 1], i, side="right") - 1]
            out[at, 0] = run[:, 3] + (i - run[:, 1]) // run[:, 2]
            out[at, 1] = run[:, 4] + (i - run[:, 1]) % run[:, 2] * size
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    return pieces.withColumn("number", number).join(offsets, ["length", "slice"]).withColumn(
        "at", placed("length", F.col("number") + F.col("before"))).select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens of the 49k word vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
