"""Latest record per key (a compacted topic, current order state)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns (compared left to right).

    A single ``max`` over a struct led by the ordering columns; it aggregates
    partially before the shuffle, so a hot key costs one row per task.
    Remaining ties go to the greatest remaining columns.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest])
    return df.groupBy(*key).agg(F.max(packed).alias("_m")).select(
        *key, *[F.col(f"_m._o{i}").alias(c) for i, c in enumerate(order)], *[F.col(f"_m.{c}").alias(c) for c in rest]
    ).select(*df.columns)
