"""Gap sessionization that does not hold a key's whole history in one window.

A new part starts when the gap to the key's previous event is greater than
``gap_s`` (an event exactly ``gap_s`` later stays in the part).  Events are
cut into (key, day) chunks.  One window pass per chunk finds local gaps and a
provisional running count in which the chunk's first event always starts a
part; a one-row-per-chunk summary, ordered per key, then decides whether that
first event really starts a part (gap to the previous chunk's last event) and
carries the number of parts started on earlier days.  Every window is bounded
by one day of one key, and the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_parts(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: int, order: Sequence[str] = (), name: str = "part_no") -> DataFrame:
    """``df`` with a 1-based ``name`` numbering the parts of each key's event sequence."""
    gap_us = gap_s * 1_000_000
    us = F.unix_micros(F.col(time_col))
    data = df.withColumn("_day", F.date_trunc("day", F.col(time_col))).withColumn("_us", us)
    w = Window.partitionBy(*keys, "_day").orderBy("_us", *order)
    prev = F.lag("_us").over(w)
    flagged = data.withColumn("_start", F.when(prev.isNull() | (F.col("_us") - prev > gap_us), 1).otherwise(0))
    local = flagged.withColumn("_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = local.groupBy(*keys, "_day").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.sum("_start").alias("_n")
    )
    kw = Window.partitionBy(*keys).orderBy("_day")
    prev_last = F.lag("_last").over(kw)
    summary = summary.withColumn("_first_starts", (prev_last.isNull() | (F.col("_first") - prev_last > gap_us)).cast("int"))
    summary = summary.withColumn("_true_n", F.col("_n") - 1 + F.col("_first_starts"))
    summary = summary.withColumn(
        "_offset", F.coalesce(F.sum("_true_n").over(kw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_day").alias("_kday"), "_offset", "_first_starts")
    cond = F.col("_day") == F.col("_kday")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (
        local.join(summary, cond, "left")
        .withColumn(name, (F.col("_offset") + F.col("_local") - 1 + F.col("_first_starts")).cast("int"))
        .drop("_day", "_us", "_start", "_local", "_offset", "_first_starts", "_kday", *[f"_k{i}" for i in range(len(keys))])
    )
