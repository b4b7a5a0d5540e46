"""Greedy longest-match token counts in one pass over each word.

A trie of the vocabulary has a failure link at every node: what is left of the node's text after its longest
tokens are taken from the front, and how many those are.  Counting follows the links and builds no pieces.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

_WORDS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_MOST_REMEMBERED = 1 << 19


class PieceCounter(dict):
    """Maps a word to its number of pieces; a byte outside the vocabulary counts as one piece."""

    def __init__(self, vocabulary: set[bytes]):
        super().__init__()
        tokens = vocabulary | {bytes([b]) for b in range(256)}
        self.next, is_token = [{}], [False]
        for token in tokens:
            node = 0
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    is_token.append(False)
                node = self.next[node][byte]
            is_token[node] = node > 0
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if is_token[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, count = self.fail[parent], self.popped[parent]
                while byte not in self.next[at]:
                    at, count = self.fail[at], count + self.popped[at]
                self.fail[node], self.popped[node] = self.next[at][byte], count

    def __missing__(self, word: str) -> int:
        node = count = 0
        for byte in word.encode():
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.fail[node]
            node = self.next[node][byte]
        while node:
            count += self.popped[node]
            node = self.fail[node]
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        self[word] = count
        return count


@lru_cache(2)
def load_vocabulary(path: str) -> frozenset[bytes]:
    """The byte strings of a tokenizer file's vocabulary, without its word-end marks."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"] for t in spec["added_tokens"]}
    return frozenset(bytes(byte_of[c] for c in t.removesuffix("</w>")) for t in spec["model"]["vocab"] if t not in special and t != "</w>")


def _count(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(set(load_vocabulary(SparkFiles.get(name))))
    for batch in batches:
        found = [[counter[w] for w in _WORDS.findall((t.as_py() or "").lower())] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), pa.array([sum(f) for f in found], pa.int64())],
                                         names=["doc_id", "n_words", "n_tokens"])


def count_pieces(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of the lower-cased whole texts, one row per row of ``docs``; a null text has none."""
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    name = os.path.basename(vocabulary_path)
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(lambda b: _count(b, name), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents by the 49k word vocabulary in ``TOKENIZER_DIR``."""
    return count_pieces(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
