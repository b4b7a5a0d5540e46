"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language's dictionary is plain text of
labelled rows; the prediction is the language whose dictionary gives the smallest output over the whole text.
Sizes are whole bytes and often tie, so where they are close, dictionaries from other rows are asked as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BLOCK = 1 << 11
_WORDS = re.compile(r"[^\W\d_]+")


def _letters(text: str) -> bytes:
    """The lower-cased words of the text: case, digits and punctuation say little about its language."""
    words = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in _WORDS.findall(text.lower()))
    return " ".join(filter(None, words)).encode()


def learn_dictionaries(labelled: DataFrame, texts: int = 256, size: int = 1 << 16, sets: int = 4) -> dict[str, list[bytes]]:
    """For each ``lang``, ``sets`` times about ``size`` bytes of ``text`` from a repeatable sample of at most ``texts`` rows.

    A sample is the first row by hash in each of ``texts`` hash buckets, so no language is gathered in one task.  One
    that falls short of ``size`` is filled up from the next.
    """
    draw = F.xxhash64("text")
    bucket = F.pmod(draw, F.lit(texts * sets))
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang", bucket.alias("bucket")).agg(
        F.min(F.struct(draw.alias("draw"), F.substring("text", 1, size * 8 // texts).alias("text"))).alias("s")).select("lang", "bucket", "s.*").collect()
    found: dict[str, list[list[bytes]]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["draw"])):
        found.setdefault(row["lang"], [[] for _ in range(sets)])[row["bucket"] % sets].append(_letters(row["text"]))
    return {lang: [b" ".join(sum(samples[k:] + samples[:k], []))[:size] for k in range(sets)] for lang, samples in found.items()}


def _predict(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, list[bytes]], margin: float) -> Iterator[pa.RecordBatch]:
    def packer(content: bytes) -> zstandard.ZstdCompressor:
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=3)
        return zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False)

    langs = list(dictionaries)
    sets = [[packer(content) for content in contents] for contents in zip(*dictionaries.values())]
    for batch in batches:
        found = []
        for text in batch.column("text"):
            data = _letters(text.as_py() or "")
            if not sets or not data:
                found.append(("und", 0.0, False))
                continue
            total = np.zeros(len(langs))
            for used, packers in enumerate(sets, 1):
                total += [sum(len(p.compress(data[i : i + _BLOCK])) for i in range(0, len(data), _BLOCK)) for p in packers]
                best = int(total.argmin())
                others = np.delete(total, best)
                gap = (others.min() - total[best]) / others.min() if len(others) else 1.0
                if gap >= margin:
                    break
            sizes = total / used
            found.append((langs[best], float(1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum()), gap >= margin))
        lang, score, sure = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                                         names=["doc_id", "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, dictionaries: dict[str, list[bytes]], margin: float = 0.002) -> DataFrame:
    """``doc_id, lang_pred, score`` (0 to 1) and ``accepted``, one row per row of ``docs``.

    Null texts and texts without a letter are ``und`` and not accepted.  Neither are texts whose best two sizes
    differ by less than ``margin`` of the size under the first dictionaries, and still do with those of all sets added.
    On equal sizes the first language by name wins.
    """
    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(
        lambda b: _predict(b, dictionaries, margin), "doc_id long, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """Whether a row is kept from learning: a third of all rows, by ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, learn_dictionaries(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
