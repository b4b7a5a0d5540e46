"""Previous point of a time series, without holding a whole series in one task.

``lag`` over ``Window.partitionBy(series)`` puts every point of a series into
one task.  Here the series is cut into day chunks: ``lag`` runs per (series,
day); the last point of each (series, day) goes into a small summary (one row
per series and day), and each day's first point takes its previous value from
the latest earlier day of the same series.  The summary is aggregated from the
already windowed rows, which are partitioned by (series, day), so the input is
shuffled once and that shuffle is reused by both branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_point(
    df: DataFrame, series: Sequence[str], time_col: str, value_col: str, chunk: str = "day", chunk_time: str | None = None
) -> DataFrame:
    """``df`` with ``prev_time`` and ``prev_value``: the series' previous point by ``time_col``
    (NULL for its first).  ``time_col`` may be a struct of ordering keys; ``chunk_time``
    then names the timestamp that picks the chunk."""
    data = df.withColumn("_chunk", F.date_trunc(chunk, F.col(chunk_time or time_col)))
    w = Window.partitionBy(*series, "_chunk").orderBy(time_col)
    local = data.withColumn("_pt", F.lag(time_col).over(w)).withColumn("_pv", F.lag(value_col).over(w))
    last = local.groupBy(*series, "_chunk").agg(
        F.max_by(F.struct(F.col(time_col).alias("t"), F.col(value_col).alias("v")), F.col(time_col)).alias("_last")
    )
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*series).orderBy("_chunk"))).select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(series)], F.col("_chunk").alias("_k_chunk"), "_carry"
    )
    cond = F.col("_chunk") == F.col("_k_chunk")
    for i, k in enumerate(series):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{i}"))
    return (
        local.join(carry, cond, "left")
        .withColumn("prev_time", F.coalesce(F.col("_pt"), F.col("_carry.t")))
        .withColumn("prev_value", F.when(F.col("_pt").isNotNull(), F.col("_pv")).otherwise(F.col("_carry.v")))
        .drop("_chunk", "_pt", "_pv", "_carry", "_k_chunk", *[f"_k_{i}" for i in range(len(series))])
    )
