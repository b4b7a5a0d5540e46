"""Interval (band) joins expressed as equi-joins on time buckets.

A join such as "same user and right time within [left time, left time + 1 h)"
is an equi-join on the user plus a range filter.  Joining on the user alone
puts every row of a busy user into one task and compares all of its pairs.
Adding a time bucket to the key bounds that work: the left side is copied into
every bucket its interval touches (at most ``ceil(width / bucket) + 1``
copies), the right side stays as is, and the exact range test runs after the
equi-join, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_band_bucket"


def _epoch_seconds(col: Column) -> Column:
    return F.unix_micros(col) / F.lit(1_000_000)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    lower_s: float,
    upper_s: float,
    bucket_s: float,
    condition: Column | None = None,
    include_lower: bool = True,
    include_upper: bool = False,
) -> DataFrame:
    """Inner join of rows with equal ``keys`` whose right time lies in
    [left time + lower_s, left time + upper_s] (bounds open or closed as asked).

    ``left`` and ``right`` must not share column names other than ``keys``.
    ``condition`` is an extra residual predicate over both sides.
    """
    lt = F.col(left_time)
    lo = _epoch_seconds(lt) + F.lit(lower_s)
    hi = _epoch_seconds(lt) + F.lit(upper_s)
    first = F.floor(lo / F.lit(bucket_s))
    last = F.floor(hi / F.lit(bucket_s))
    left_b = left.withColumn(_BUCKET, F.explode(F.sequence(first.cast("long"), last.cast("long"))))
    right_b = right.withColumn(_BUCKET, F.floor(_epoch_seconds(F.col(right_time)) / F.lit(bucket_s)).cast("long"))
    joined = left_b.join(right_b, [*keys, _BUCKET], "inner")
    rt = _epoch_seconds(F.col(right_time))
    lo_ok = rt >= lo if include_lower else rt > lo
    hi_ok = rt <= hi if include_upper else rt < hi
    cond = lo_ok & hi_ok
    if condition is not None:
        cond = cond & condition
    return joined.filter(cond).drop(_BUCKET)
