"""Trailing time windows that stay bounded for hot keys.

``Window.partitionBy(user)`` sends all rows of one user to one task.  When one
user may hold a large share of all rows, split the time axis into chunks at
least as long as the look-back: a row's trailing window then lies inside its
own chunk and the previous one.  Each row is kept as an *own* row in its chunk
and copied once as a *context* row into the next chunk; the window runs per
(key, chunk) and only own rows are returned.  Exact, with at most twice the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = "_chunk"
OWN = "_own"


def with_lookback_chunks(df: DataFrame, time_col: str, lookback_s: int, chunk_s: int | None = None) -> DataFrame:
    """Add ``_chunk`` and ``_own`` columns, copying each row into the next chunk as context."""
    chunk_s = max(chunk_s or lookback_s, lookback_s)
    c = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(chunk_s)).cast("long")
    tagged = F.array(
        F.struct(c.alias("c"), F.lit(True).alias("own")),
        F.struct((c + F.lit(1)).alias("c"), F.lit(False).alias("own")),
    )
    return (
        df.withColumn("_tag", F.explode(tagged))
        .withColumn(CHUNK, F.col("_tag.c"))
        .withColumn(OWN, F.col("_tag.own"))
        .drop("_tag")
    )


def chunk_partition(keys: Sequence[str]) -> list[str]:
    """Window partition columns for chunked frames."""
    return [*keys, CHUNK]


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(OWN)).drop(CHUNK, OWN)
