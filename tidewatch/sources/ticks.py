"""Landed exchange WebSocket frames of 24-hour mini-ticker items into market_ticks rows.

A frame is a JSON array of items, or an object whose ``data`` holds that
array; anything else yields nothing.  Items are read as ``map<string,string>``
because the ticker keys ``e`` and ``E`` differ only in case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.fence import fenced
from tidewatch.functions.times import floor_epoch_millis_to_seconds

# Item keys and the columns they fill.
PRICE_KEYS = (("c", "close_price"), ("o", "open_price"), ("h", "high_price"), ("l", "low_price"))
VOLUME_KEYS = (("v", "base_volume"), ("q", "quote_volume"))
TICK_COLUMNS = [
    "symbol", "event_time", "close_price", "open_price", "high_price", "low_price", "base_volume", "quote_volume", "trade_count", "payload",
]
_PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _number(m: Column, key: str) -> Column:
    return F.when(m[key].rlike(_PLAIN_NUMBER), m[key].try_cast("double"))


def decode_tick_items(frames: DataFrame) -> DataFrame:
    """One row per non-null item of every frame, with typed columns and ``reject_reason``."""
    valid = F.try_parse_json(F.col("frame")).isNotNull()
    trimmed = F.ltrim(F.col("frame"))
    items = (
        F.when(valid & trimmed.startswith("["), F.from_json(F.col("frame"), "array<string>"))
        .when(valid & trimmed.startswith("{"), F.from_json(F.col("frame"), "data array<string>")["data"])
    )
    exploded = frames.select("received_at", F.explode(items).alias("item")).filter(F.col("item").isNotNull())
    m = F.from_json(F.col("item"), "map<string,string>")
    with_m = exploded.withColumn("_m", m)
    mm = F.col("_m")
    bad_number = F.lit(False)
    for key, _ in PRICE_KEYS:
        bad_number = bad_number | (mm[key].isNotNull() & _number(mm, key).isNull())
    for key, _ in VOLUME_KEYS:
        bad_number = bad_number | (mm[key].isNotNull() & _number(mm, key).isNull())
    e_ms = F.when(mm["E"].rlike(r"^\d+$"), mm["E"].try_cast("long"))
    reason = (
        F.when(mm.isNull(), F.lit("not_an_object"))
        .when(mm["s"].isNull() | e_ms.isNull(), F.lit("missing_key"))
        .when(bad_number, F.lit("bad_number"))
    )
    return fenced(with_m.select(
        "received_at",
        mm["s"].alias("symbol"),
        floor_epoch_millis_to_seconds(e_ms).alias("event_time"),
        *[F.coalesce(_number(mm, k), F.lit(0.0)).alias(c) for k, c in PRICE_KEYS],
        *[F.coalesce(_number(mm, k), F.lit(0.0)).alias(c) for k, c in VOLUME_KEYS],
        F.lit(0).cast("bigint").alias("trade_count"),
        F.col("item").alias("payload"),
        reason.alias("reject_reason"),
    ))


def ingest_ticks(frames: DataFrame) -> DataFrame:
    """market_ticks rows from landed frames; volumes are 24-hour figures and must not be summed."""
    return decode_tick_items(frames).filter(F.col("reject_reason").isNull()).select(*TICK_COLUMNS)
