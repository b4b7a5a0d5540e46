"""Order-book messages: snapshots replace the book, deltas set levels (quantity 0 deletes)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_TYPES = ("snapshot", "delta")
LEVEL = "struct<price:double,qty:double>"


def sort_levels(levels: str, descending: bool) -> Column:
    """Levels ordered by price (stable, so equal prices keep their input order)."""
    sign = "-1" if descending else "1"
    other = "1" if descending else "-1"
    return F.expr(
        f"array_sort(coalesce({levels}, array()), (a, b) -> CASE WHEN a.price > b.price THEN {sign} "
        f"WHEN a.price < b.price THEN {other} ELSE 0 END)"
    )


def best_levels(levels: str, descending: bool, n: int | None = None) -> Column:
    """Levels with positive quantity, best first, at most ``n``."""
    sign = "-1" if descending else "1"
    other = "1" if descending else "-1"
    sorted_ = (
        f"array_sort(filter(coalesce({levels}, array()), l -> l.qty > 0), (a, b) -> CASE WHEN a.price > b.price THEN {sign} "
        f"WHEN a.price < b.price THEN {other} ELSE 0 END)"
    )
    return F.expr(f"slice({sorted_}, 1, {n})" if n else sorted_)


def _reason(df: DataFrame) -> Column:
    bad_level = "l -> l.price < 0 OR l.qty < 0 OR l.price IS NULL OR l.qty IS NULL"
    return (
        F.when(~F.col("update_type").isin(*UPDATE_TYPES) | F.col("update_type").isNull(), F.lit("unknown_type"))
        .when(F.expr(f"exists(coalesce(bids, array()), {bad_level}) OR exists(coalesce(asks, array()), {bad_level})"), F.lit("negative_level"))
        .when((F.size(F.coalesce("bids", F.array())) + F.size(F.coalesce("asks", F.array()))) == 0, F.lit("empty"))
    )


def ingest_book_snapshots(books: DataFrame) -> DataFrame:
    """Valid book messages with bids by falling and asks by rising price (zero levels kept)."""
    return books.filter(_reason(books).isNull()).select(
        "event_time", "symbol", "seq", sort_levels("bids", True).alias("bids"), sort_levels("asks", False).alias("asks"), "update_type"
    )


def book_rejects(books: DataFrame) -> DataFrame:
    return books.withColumn("reject_reason", _reason(books)).filter(F.col("reject_reason").isNotNull())
