"""Licence notices in documents, through an index of the rarest words of known notices.

A notice is known by key phrases, all of which must stand in a text at about the distances that they have in the notice.
Only the rarest word of each phrase, over all documents, is looked up in a text; its neighbours then have to complete
the phrase, and the places of the phrases are intersected by their relative positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.words import slices, word_hashes

#: Phrases that count wherever their words stand together, and what they stand for.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: (label, wording, key phrases) of licence notices as their publishers recommend them, and of short references to them.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "version 2 0")),
    ("apache-2.0", 'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
     "http://www.apache.org/licenses/LICENSE-2.0", ("except in compliance with the license", "apache org licenses license 2 0")),
    ("mit", "Released under the MIT License", ("mit license",)),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
     "(the \"Software\"), to deal in the Software without restriction", ("permission is hereby granted free of charge", "deal in the software without restriction")),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    ("gpl-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
     ("gnu general public license as published", "version 3 of the license")),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ("gnu lesser general public license",)),
    ("agpl", "under the terms of the GNU Affero General Public License", ("gnu affero general public license",)),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("mozilla public license", "2 0")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     ("redistribution and use in source and binary forms", "following conditions are met")),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     ("permission to use copy modify", "with or without fee is hereby granted")),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    ("cc0", "dedicated to the public domain under CC0 1.0", ("cc0 1 0",)),
    ("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software", "public domain")),
)


def _words(text: str) -> np.ndarray:
    return word_hashes(pa.array([text]), pc.ascii_lower)[0]


@dataclass(frozen=True)
class LicenceIndex:
    """Key phrases as word hashes, with the place of the rarest word of each, and the notices made of them."""

    phrases: dict[str, tuple[np.ndarray, int]]
    notices: tuple[tuple[str, np.ndarray, tuple[tuple[str, int], ...]], ...]
    marks: np.ndarray

    @classmethod
    def of(cls, frequency: dict[int, int]) -> LicenceIndex:
        """The index for words that stand in so many documents; of equally rare words the first counts."""
        phrases = {}
        for phrase in dict.fromkeys([*PHRASES, *(p for _, _, keys in NOTICES for p in keys)]):
            words = _words(phrase)
            phrases[phrase] = words, int(np.argmin([frequency.get(w, 0) for w in words.tolist()]))
        notices = []
        for label, wording, keys in NOTICES:
            words = _words(wording)
            runs = {k: np.lib.stride_tricks.sliding_window_view(words, len(phrases[k][0])) for k in keys}
            notices.append((label, words, tuple((k, int((runs[k] == phrases[k][0]).all(axis=1).argmax())) for k in keys)))
        marks = np.zeros(1 << 16, bool)
        marks[[int(words[rarest]) & 0xFFFF for words, rarest in phrases.values()]] = True
        return cls(phrases, tuple(notices), marks)

    def find(self, words: np.ndarray, text: np.ndarray, slack: int) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray, np.ndarray]]:
        """(label, whether it is a mere phrase, starts, lengths, shares of the wording found) in ``words`` of the texts ``text``."""
        marked = np.flatnonzero(self.marks[(words & np.uint64(0xFFFF)).astype(np.int64)])
        looked_up, places = words[marked], {}
        for phrase, (wanted, rarest) in self.phrases.items():
            start = marked[looked_up == wanted[rarest]] - rarest
            start = start[(start >= 0) & (start + len(wanted) <= len(words))]
            start = start[text[start] == text[start + len(wanted) - 1]]
            for i, word in enumerate(wanted):
                start = start[words[start + i] == word]
            places[phrase] = start
            if phrase in PHRASES:
                yield PHRASES[phrase], True, start, np.full(len(start), len(wanted)), np.ones(len(start))
        for label, wording, keys in self.notices:
            start = places[keys[0][0]]
            for phrase, at in keys[1:]:
                expected, there = start + at - keys[0][1], places[phrase]
                if not len(there):
                    start = start[:0]
                    break
                nearest = there[np.minimum(np.searchsorted(there, expected - slack), len(there) - 1)]
                start = start[(np.abs(nearest - expected) <= slack) & (text[nearest] == text[start])]
            if len(start):
                around = (start - keys[0][1])[:, None] + np.arange(len(wording))
                inside = (around >= 0) & (around < len(words))
                around = np.where(inside, around, 0)
                same = inside & (text[around] == text[start][:, None]) & (words[around] == wording)
                yield label, False, start, np.full(len(start), len(self.phrases[keys[0][0]][0])), same.mean(axis=1)


_FOUND = "doc_id long, n_words long, found array<struct<label string, phrase boolean, word long, length long, share double>>"


def _scan(batches: Iterator[pa.RecordBatch], index: LicenceIndex, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop in slices(batch.column("text")):
            words, counts = word_hashes(batch.column("text").slice(first, stop - first), pc.ascii_lower)
            text, begin = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            labels, phrases, starts, lengths, shares = zip(*index.find(words, text, slack))
            start = np.concatenate(starts)
            order = np.argsort(start, kind="stable")
            sizes = [len(s) for s in starts]
            found = pa.StructArray.from_arrays([
                pa.array(np.repeat(np.array(labels, object), sizes)[order], pa.string()), pa.array(np.repeat(phrases, sizes)[order]),
                pa.array((start - begin[text[start]])[order], pa.int64()), pa.array(np.concatenate(lengths)[order], pa.int64()),
                pa.array(np.concatenate(shares)[order], pa.float64())], names=["label", "phrase", "word", "length", "share"])
            ends = np.append(0, np.cumsum(np.bincount(text[start], minlength=len(counts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, stop - first), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(ends, found)],
                                             names=["doc_id", "n_words", "found"])


def _present(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for first, stop in slices(batch.column("text")):
            words, counts = word_hashes(batch.column("text").slice(first, stop - first), pc.ascii_lower)
            at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
            known = wanted[at] == words
            text = np.repeat(np.arange(len(counts)), counts)[known]
            total += np.bincount(np.unique(text * len(wanted) + at[known]) % len(wanted), minlength=len(wanted))
    yield pa.RecordBatch.from_pydict({"word": np.arange(len(wanted)), "n": total})


def document_frequency(docs: DataFrame) -> dict[int, int]:
    """In how many documents each word of the key phrases stands, by its hash."""
    wanted = np.unique(np.concatenate([words for words, _ in LicenceIndex.of({}).phrases.values()]))
    rows = docs.select("text").mapInArrow(lambda b: _present(b, wanted), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {int(wanted[r["word"]]): r["n"] for r in rows}


def find_licences(docs: DataFrame, slack: int = 8) -> DataFrame:
    """``doc_id, n_words`` and ``found``, in order, one row per row of ``docs``.

    Each entry of ``found`` has a ``label``, whether it is one of the ``PHRASES`` or else a notice, the ``word`` (from 0) where the
    phrase or the notice's first key phrase begins, its ``length`` in words, and the ``share`` of the wording that stands in
    place.  Key phrases may be up to ``slack`` words nearer or farther apart than in the notice.  Case counts only for letters
    other than A to Z.  Null and empty texts have no words.
    """
    index = LicenceIndex.of(document_frequency(docs))
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(lambda b: _scan(b, index, slack), _FOUND)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of licence phrases, and labels of phrases and notices, in all documents."""
    found, base = F.col("found"), F.filter("found", lambda f: f["phrase"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda f: f["label"]))), ",")
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.get(base, F.lit(0))["word"].alias("first_word"),
        F.try_element_at(base, F.lit(-1))["word"].alias("last_word"), labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda f: f["share"])), F.lit(0.0)).alias("score"))
