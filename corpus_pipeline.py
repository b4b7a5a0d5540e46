"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes each result as Parquet
and reads it back for the next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.language import identify_languages, learn_dictionaries
from tidewatch.llm.near_duplicates import near_duplicate_classes
from tidewatch.llm.packing import pack_documents
from tidewatch.llm.stored import stored
from tidewatch.llm.surrogates import replace_entities, surrogate_key


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored as ``doc`` with a number ``row`` of their own, since a ``doc_id`` can be null or shared."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered", "zstd")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without words or with no clear language."""
    rows = _numbered(docs)
    decided = identify_languages(rows.select(F.col("row").alias("doc_id"), "doc.text"), learn_dictionaries(docs))
    return rows.join(decided.where("accepted").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = _numbered(docs)
    kept = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).where("kept").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets, and bring ``n_chars`` up to date."""
    return replace_entities(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
