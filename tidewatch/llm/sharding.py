"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored
from tidewatch.llm.words import mix


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: jump from shard to shard as their number grows, and keep the last jump below ``shards``."""
    key, at, to = mix(keys), np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    while (moving := to < shards).any():
        at[moving] = to[moving]
        key = key * np.uint64(2862933555777941757) + np.uint64(1)
        ahead = (at + 1) * (2.0**31 / ((key >> np.uint64(33)).astype(np.float64) + 1))
        to = np.where(moving, np.minimum(ahead, 2.0**62).astype(np.int64), to)
    return at


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put each row into one of ``shards`` shards by its ``doc_id`` alone.

    Returns ``doc_id, size`` (UTF-8 bytes plus 8), ``text_crc32, law`` ("key"), ``shard, slot`` (gapless
    from 0 in each shard) and ``grown_shard`` (the shard if there were one more: the same or the new one).
    A null text counts as empty; rows with a null doc_id go where id 0 goes; repeated rows stay together.
    Slots come from counts per (shard, slice of rows), so no shard passes through one task.
    """
    def place(n: int):
        return F.pandas_udf(lambda ids: pd.Series(jump_shards(ids.to_numpy(np.int64), n), dtype="int32"), "int")(F.coalesce("doc_id", F.lit(0)))

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("shard", place(shards)).withColumn("grown_shard", place(shards + 1))
    rows = stored(rows.withColumn("order", F.monotonically_increasing_id()), "sharded").withColumn("slice", F.expr("order div 4096"))
    counts = rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
    # Offsets of slices in two steps: within spans of slices, then over the few spans.
    counts = counts.withColumn("span", F.expr("slice div 1048576"))
    spans = counts.groupBy("shard", "span").agg(F.sum("n").alias("n")).withColumn(
        "base", F.sum("n").over(Window.partitionBy("shard").orderBy("span")) - F.col("n")).drop("n")
    offsets = counts.withColumn("offset", F.sum("n").over(Window.partitionBy("shard", "span").orderBy("slice")) - F.col("n")).join(
        spans, ["shard", "span"]).select("shard", "slice", (F.col("offset") + F.col("base")).alias("offset"))
    place_in_slice = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("order")) - 1
    return rows.withColumn("place", place_in_slice).join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
