"""Futures order messages (create and cancel topics) into the typed orders table.

Each landed row is one broker message: ``topic, kafka_partition, kafka_offset,
kafka_ts, msg_key, value`` where ``value`` is one JSON object.  Decoding reads
every field as text (so numbers sent as quoted text are accepted), then casts
with ``try_cast``; a message that is not one JSON object, has no parseable
time, or whose userId is outside 0..2^63-1 is rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.fence import fenced
from tidewatch.functions.text import is_one_object
from tidewatch.functions.times import parse_mixed_timestamp

CREATE_TOPIC = "futures.order.create.event"
CANCEL_TOPIC = "futures.order.cancel.event"
ORDER_TOPICS = (CREATE_TOPIC, CANCEL_TOPIC)

# Fields of an order message and the type each is stored as.
ORDER_FIELDS = (
    ("orderId", "string"),
    ("userId", "bigint"),
    ("symbol", "string"),
    ("engineAction", "string"),
    ("engineSide", "string"),
    ("engineType", "string"),
    ("engineStop", "string"),
    ("enginePrice", "double"),
    ("engineAmount", "double"),
    ("engineFunds", "double"),
    ("engineStopPrice", "double"),
    ("fee", "double"),
    ("feeAssetId", "bigint"),
    ("quoteAssetId", "bigint"),
    ("leverage", "bigint"),
    ("marginAmount", "double"),
    ("timestamp", "timestamp"),
)
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]
# Fields that exist only on creates and stay NULL when absent.
NULLABLE_FIELDS = ("engineAction", "leverage")

_CORRUPT = "_corrupt_record"
_WIRE_SCHEMA = ", ".join(f"`{name}` string" for name, _ in ORDER_FIELDS) + f", {_CORRUPT} string"


def _typed(raw: Column, name: str, kind: str) -> Column:
    if kind == "string":
        return raw if name in NULLABLE_FIELDS else F.coalesce(raw, F.lit(""))
    if kind == "timestamp":
        return parse_mixed_timestamp(raw)
    value = raw.try_cast(kind)
    return value if name in NULLABLE_FIELDS else F.coalesce(value, F.lit(0).cast(kind))


def decode_order_messages(raw: DataFrame) -> DataFrame:
    """Decode every message; keeps broker metadata and adds ``reject_reason``.

    ``reject_reason`` is NULL for accepted messages and one of ``bad_json``,
    ``bad_time``, ``bad_user`` otherwise.  Missing numeric fields become 0 and
    missing strings ``''`` (except engineAction and leverage, which only
    creates carry).  Unknown keys are ignored.
    """
    j = F.from_json(F.col("value"), _WIRE_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    parsed = raw.withColumn("_j", j)
    is_object = is_one_object(F.col("value")) & F.col(f"_j.{_CORRUPT}").isNull()
    user_text = F.col("_j.userId")
    user = user_text.try_cast("bigint")
    cols = [_typed(F.col(f"_j.`{name}`"), name, kind).alias(name) for name, kind in ORDER_FIELDS]
    keep = [c for c in raw.columns if c not in ORDER_COLUMNS]
    out = parsed.select(
        *keep, *cols,
        F.when(~is_object, F.lit("bad_json"))
        .when(user_text.isNotNull() & (user.isNull() | (user < 0)), F.lit("bad_user"))
        .alias("_reason0"),
    )
    return fenced(out.withColumn(
        "reject_reason",
        F.coalesce(F.col("_reason0"), F.when(F.col("timestamp").isNull(), F.lit("bad_time"))),
    ).drop("_reason0"))


def ingest_orders(raw: DataFrame) -> DataFrame:
    """The orders table rows: accepted messages, one row per message (no dedupe)."""
    return decode_order_messages(raw).filter(F.col("reject_reason").isNull()).select(*ORDER_COLUMNS)


#: Columns of the stored orders table.
STORED_COLUMNS = [*ORDER_COLUMNS, "topic", "message"]


def identified_orders(raw: DataFrame) -> DataFrame:
    """Every message decoded, with ``message``, an identity that all its copies share."""
    return decode_order_messages(raw).withColumn("message", message_identity(F.col("topic"), F.col("value")))


def stored_orders(raw: DataFrame) -> DataFrame:
    """Rows for the stored orders table."""
    return identified_orders(raw).filter(F.col("reject_reason").isNull()).select(*STORED_COLUMNS)


def message_identity(topic: Column, value: Column) -> Column:
    """A compact key for "same topic and byte-identical value".

    SHA-256 of the pair, so deduplication shuffles 64 hex characters per row
    instead of the whole payload.
    """
    return F.sha2(F.concat_ws("\u0001", topic, value), 256)


def classify_order_events(orders: DataFrame) -> DataFrame:
    """Adds ``event_kind`` (create or cancel): from the topic when present, otherwise from
    the fields only creates carry (engineAction, leverage)."""
    by_fields = F.when(F.col("engineAction").isNotNull() | F.col("leverage").isNotNull(), F.lit("create")).otherwise(F.lit("cancel"))
    if "topic" in orders.columns:
        kind = F.when(F.col("topic") == CREATE_TOPIC, F.lit("create")).when(F.col("topic") == CANCEL_TOPIC, F.lit("cancel")).otherwise(by_fields)
    else:
        kind = by_fields
    return orders.withColumn("event_kind", kind)
