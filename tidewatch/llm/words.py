"""Hashes of words and word shingles for whole Arrow columns of text.

A word is a maximal run of ASCII letters, digits and non-ASCII characters of the lower-cased
text.  All work is vectorised over the bytes of a slice of texts; a text is never split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE = np.uint64(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-scattered 64-bit value for each 64-bit value (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, lower: Callable[[pa.Array], pa.Array] = pc.utf8_lower) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, after ``lower``, and the number of words of each text (0 for null)."""
    lowered = lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if isinstance(lowered, pa.ChunkedArray):
        lowered = lowered.combine_chunks()
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    if len(lowered) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(lowered), np.int64)
    data = np.frombuffer(lowered.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = (offsets[:-1] - offsets[0])[np.diff(offsets) > 0]
    begins[first] = inside[first]
    before = np.concatenate([[0], np.cumsum(begins)])
    counts = np.diff(before[offsets - offsets[0]])
    letters, starts = data[inside], np.flatnonzero(begins[inside])
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(np.append(starts, len(letters)))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BYTE_BASE, np.uint64))
    return mix(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], starts)), counts


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` words as (text index, hash), in no fixed order.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    texts, hashes = [], []
    for length in range(1, size + 1):
        runs = np.where(counts == length, 1, 0) if length < size else np.maximum(counts - size + 1, 0)
        total = int(runs.sum())
        if not total:
            continue
        text = np.repeat(np.arange(len(counts)), runs)
        start = np.arange(total) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
        value = np.full(total, length, np.uint64)
        for k in range(length):
            value = value * _STEP + words[start + k]
        texts.append(text)
        hashes.append(mix(value))
    return (np.concatenate(texts), np.concatenate(hashes)) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def multisets(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, value) pairs, sorted, with their counts."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return text[at], value[at], np.diff(np.append(at, len(text)))
