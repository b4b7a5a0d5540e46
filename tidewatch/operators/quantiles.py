"""Exact quantiles with linear interpolation, computed by sorting instead of in memory.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one
task; a group holding a large share of all rows would not fit.  Here rows are
range-partitioned and sorted by (group, value), given global positions (see
:mod:`tidewatch.operators.ranking`), and each group's rank is its position
minus the group's first position.  Only the two rows around each quantile's
rank are kept, so the final aggregate per group is tiny.  A hot group is spread
over many range partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.ranking import global_row_number


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Per group of ``keys``: count ``n`` and, for each name -> q in ``qs``, the value at
    position 1 + q (n - 1) of the sorted values, interpolated between closest ranks."""
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    numbered = global_row_number(rows, [*[F.col(k) for k in keys], F.col("_v")], "_pos")
    bounds = numbered.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count("*").alias("n"))
    ranked = numbered.join(bounds, list(keys)).withColumn("_r", F.col("_pos") - F.col("_first") + 1)
    aggs = [F.first("n").alias("n")]
    keep = F.lit(False)
    for name, q in qs.items():
        h = F.lit(1.0) + F.lit(q) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        keep = keep | (F.col("_r") == lo) | (F.col("_r") == hi)
        x_lo = F.max(F.when(F.col("_r") == lo, F.col("_v")))
        x_hi = F.max(F.when(F.col("_r") == hi, F.col("_v")))
        frac = F.first(h - lo)
        aggs.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    return ranked.filter(keep).groupBy(*keys).agg(*aggs)
