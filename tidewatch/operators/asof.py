"""As-of join: for each left row, the latest right row at or before its time.

Spark has no native as-of join; this is a union of both sides into one frame
ordered by time per key, with ``last(..., ignorenulls)`` carrying the latest
right row forward.  Right rows sort before left rows at equal times, so "at or
before" holds.  The window is partitioned by key, so callers should first
reduce the left side to distinct (key, time) points when it is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_payload: Sequence[str],
) -> DataFrame:
    """``left`` with the ``right_payload`` columns of the latest right row whose
    ``right_time`` is at or before ``left_time`` (NULL when none)."""
    left_cols = [c for c in left.columns if c not in keys]
    l_struct = F.struct(*[F.col(c) for c in left_cols])
    r_struct = F.struct(*[F.col(c) for c in right_payload])
    l_type = left.select(l_struct.alias("x")).schema[0].dataType
    r_type = right.select(r_struct.alias("x")).schema[0].dataType
    l_side = left.select(
        *keys, F.col(left_time).cast("timestamp").alias("_t"), F.lit(1).alias("_side"),
        l_struct.alias("_l"), F.lit(None).cast(r_type).alias("_r"),
    )
    r_side = right.select(
        *keys, F.col(right_time).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(l_type).alias("_l"), r_struct.alias("_r"),
    )
    w = Window.partitionBy(*keys).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = l_side.unionByName(r_side).withColumn("_latest", F.last("_r", ignorenulls=True).over(w))
    return carried.filter(F.col("_side") == 1).select(
        *keys, *[F.col(f"_l.{c}").alias(c) for c in left_cols], *[F.col(f"_latest.{c}").alias(c) for c in right_payload]
    )
