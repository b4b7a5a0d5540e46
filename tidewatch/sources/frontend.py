"""Browser action batches from the gateway into one row per action."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.fence import fenced

_ITEM = "event_time string, session_id string, user_id string, event_type string, element string, properties string, metadata string, _bad string"
ACTION_COLUMNS = ["event_time", "session_id", "user_id", "event_type", "element", "properties", "metadata"]


def decode_actions(batches: DataFrame) -> DataFrame:
    """Every action of every distinct batch, with ``reject_reason`` (NULL when accepted).

    A resent batch (same batch_id) counts once; a payload that is not a JSON
    array yields a single ``bad_payload`` row; actions need event_time and
    session_id.
    """
    payload_ok = F.ltrim(F.col("payload")).startswith("[") & F.try_parse_json(F.col("payload")).isNotNull()
    items = F.from_json(F.col("payload"), "array<string>")
    exploded = batches.select(
        "batch_id", "received_at", "payload", payload_ok.alias("_ok"),
        F.posexplode_outer(F.when(payload_ok, items)).alias("_pos", "_item"),
    )
    parsed = exploded.withColumn("_a", F.from_json(F.col("_item"), _ITEM, {"columnNameOfCorruptRecord": "_bad"}))
    ts = F.when(F.col("_a.event_time").rlike(r"^\d{4}-\d{2}-\d{2}T"), F.col("_a.event_time").try_cast("timestamp"))
    reason = (
        F.when(~F.col("_ok"), F.lit("bad_payload"))
        .when(F.col("_item").isNull(), F.lit("null_item"))
        .when(F.col("_a._bad").isNotNull(), F.lit("bad_item"))
        .when(F.col("_a.session_id").isNull(), F.lit("no_session"))
        .when(ts.isNull(), F.lit("bad_time"))
    )
    decoded = fenced(parsed.filter(F.col("_ok") | F.col("_item").isNull()).select(
        "batch_id", "received_at",
        ts.alias("event_time"),
        F.col("_a.session_id").alias("session_id"),
        F.col("_a.user_id").try_cast("bigint").alias("user_id"),
        F.lower(F.col("_a.event_type")).alias("event_type"),
        F.col("_a.element").alias("element"),
        F.col("_a.properties").alias("properties"),
        F.col("_a.metadata").alias("metadata"),
        reason.alias("reject_reason"),
        F.when(~F.col("_ok"), F.col("payload")).otherwise(F.col("_item")).alias("raw"),
        F.coalesce(F.col("_pos"), F.lit(-1)).alias("_pos"),
    )).filter(~(F.col("_ok") & F.col("_item").isNull()) | F.col("reject_reason").isNotNull())
    # Copies of a resent batch are identical, so (batch_id, position) identifies an action;
    # deduplicating after decoding keeps the parsing in the parallel scan stage.
    return decoded.dropDuplicates(["batch_id", "_pos"]).drop("_pos")


def ingest_frontend_actions(batches: DataFrame) -> DataFrame:
    """The frontend_actions rows: accepted actions, event type lower-cased."""
    return decode_actions(batches).filter(F.col("reject_reason").isNull()).select(*ACTION_COLUMNS)
