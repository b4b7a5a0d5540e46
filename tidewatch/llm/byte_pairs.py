"""Byte-level BPE in linear time, with the exact ids of merging by rank.

A sequence of tokens is what merging yields exactly if each two neighbours are what merging yields for
their joined bytes.  So the encoder takes the longest token at each place, steps back to shorter ones
when neighbours don't agree, and remembers which neighbours do and which places failed.

Texts are cut into words for whole Arrow columns at a time, and each distinct word is encoded once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tidewatch.llm.words import slices

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_REMEMBERED = 1 << 19
_NO_RANK = 1 << 40
_SLICE_BYTES = 1 << 23

_IS_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_ENDS_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: First bytes of characters that are never white space; C2 and E1 to E3 begin some that are.
_BEGINS_WORD = np.array([0x20 < b < 0x7F or b > 0xC2 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


class BytePairs(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers; pieces are remembered up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.split = ranks, regex.compile(SPLIT)
        by_id = dict(zip(ranks.values(), ranks))
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.large_binary())
        #: The longest token that each beginning of a token starts with.
        self.longest: dict[bytes, bytes] = {}
        for token in ranks:
            for size in range(1, len(token) + 1):
                start = token[:size]
                if start not in self.longest:
                    self.longest[start] = start if start in ranks else self.longest[start[:-1]]
        self.halves = lru_cache(None)(self._halves)
        self.agree = lru_cache(1 << 18)(self._agree)

    def _halves(self, token: bytes) -> list[bytes]:
        """The two parts whose merge makes ``token``, or more parts if merging by rank never makes it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, _NO_RANK), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NO_RANK:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _agree(self, a: bytes, b: bytes) -> bool:
        """Whether merging leaves ``a`` beside ``b``.

        Undoes their merges, latest first, as a token ranks after its parts; none may come after a merge that
        would have joined the parts at the border.
        """
        ranks, limit = self.ranks, _NO_RANK
        while ranks.get(a + b, _NO_RANK) >= limit:
            if len(a) == len(b) == 1:
                return True
            left = len(b) == 1 or len(a) > 1 and ranks[a] > ranks[b]
            parts = self.halves(a if left else b)
            if len(parts) > 2:
                return False
            if left:
                limit, a = ranks[a], parts[1]
            else:
                limit, b = ranks[b] + 1, parts[0]
        return False

    def encode(self, text: bytes) -> list[int]:
        ranks, longest, agree = self.ranks, self.longest, self.agree
        if text in ranks:
            return [ranks[text]]
        out, at, token, failed = [], 0, None, set()
        while at < len(text):
            if token is None:
                token, stop = text[at : at + 1], at + 2
                while stop <= len(text) and (longer := longest.get(text[at:stop])):
                    token, stop = longer, stop + 1
            while token and (at + len(token) in failed or not (agree(out[-1], token) if out else len(self.halves(token)) <= 2)):
                token = longest.get(token[:-1], b"")
            if token:
                out.append(token)
                at, token = at + len(token), None
            else:
                failed.add(at)
                last = out.pop()
                at, token = at - len(last), longest.get(last[:-1], b"")
        return [ranks[t] for t in out]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        ids = self.encode(piece.encode())
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin, with the end of the last; null has none."""
        words, first = cut_texts(texts)
        distinct = words.dictionary_encode()
        ids = [self.get(w) or b"".join(map(self.__getitem__, self.split.findall(w))) for w in distinct.dictionary.to_pylist()]
        offsets, data = _buffers(pa.array(ids, pa.large_binary()).take(distinct.indices))
        return data.view("<u4"), offsets[first] // 4


def _buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets, from 0, and bytes of an array of large strings or binaries."""
    if not len(array):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(len(offsets), np.int64), np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, and the index of each text's first word, with the number of words at the end.

    Cuts are only where a piece of ``SPLIT`` ends whatever stands around it: after an ASCII letter before
    another ASCII character, and before a space that a word follows.  So words can be split on their own.
    """
    ends, data = _buffers(pc.fill_null(texts, "").cast(pa.large_string()))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 0x20) & _BEGINS_WORD[data[2:]]
    cut[ends[1:] - 1] = False  # the next text's word doesn't follow this text's last space
    cut[1:-1] |= _IS_LETTER[data[:-1]] & _ENDS_LETTERS[data[1:]]
    cut[ends] = True
    starts = np.flatnonzero(cut)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.searchsorted(starts, ends)


@lru_cache(2)
def load_ranks(path: str) -> BytePairs:
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)})


def _digests(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.string())


def _digest(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    pairs = load_ranks(SparkFiles.get(name))
    for batch in batches:
        for start, stop in slices(batch.column("text"), _SLICE_BYTES):
            rows = batch.slice(start, stop - start)
            ids, ends = pairs.encode_texts(rows.column("text"))
            offsets, decoded = _buffers(pairs.tokens.take(pa.array(ids)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(ends)), _digests(ids, ends), _digests(decoded, offsets[ends])],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and digests of the ids and of the bytes decoded from them, one row per row of ``docs``.

    A null text is encoded as an empty one.  Texts are encoded whole, with no special tokens.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(
        lambda b: _digest(b, name), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents through the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
