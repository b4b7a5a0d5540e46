"""Streaming ingest of the order and sentiment topics into their tables.

Both topics of a table are read as one stream with a declared schema.  Each
micro-batch is decoded once and fans out to three sinks: accepted rows to the
table, rejected rows (with offset and reason) to the quarantine, and untouched
payloads to the raw archive.  See :mod:`tidewatch.streaming.views` for the
exactly-once guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.orders import ORDER_COLUMNS, ORDER_TOPICS, decode_order_messages
from tidewatch.sources.social import SENTIMENT_COLUMNS, SENTIMENT_TOPIC, decode_sentiment_messages
from tidewatch.sources.tables import spread
from tidewatch.streaming.views import landed_stream, run_view


def ingest_orders_stream(spark: SparkSession, landing: str, table: str, quarantine: str, archive: str, checkpoint: str, every: str | None = None):
    raw = landed_stream(spark, landing, "order_messages").filter(F.col("topic").isin(*ORDER_TOPICS))

    def decode(batch: DataFrame) -> DataFrame:
        return decode_order_messages(spread(batch))

    def accepted(decoded: DataFrame) -> DataFrame:
        d = decoded.filter(F.col("reject_reason").isNull())
        return d.select(*ORDER_COLUMNS, F.date_format("timestamp", "yyyyMM").alias("month")).sortWithinPartitions("symbol", "timestamp", "orderId")

    def rejected(decoded: DataFrame) -> DataFrame:
        return decoded.filter(F.col("reject_reason").isNotNull()).select(
            "topic", "kafka_partition", "kafka_offset", "kafka_ts", "value", "reject_reason"
        )

    def raw_copy(decoded: DataFrame) -> DataFrame:
        return decoded.select(*raw.columns).withColumn("day", F.to_date("kafka_ts"))

    sinks = {"orders": (accepted, table), "quarantine": (rejected, quarantine), "archive": (raw_copy, archive)}
    return run_view(raw, sinks, checkpoint, every=every, prepare=decode)


def ingest_sentiment_stream(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, every: str | None = None):
    raw = landed_stream(spark, landing, "sentiment_messages")

    def decode(batch: DataFrame) -> DataFrame:
        return decode_sentiment_messages(spread(batch))

    def accepted(decoded: DataFrame) -> DataFrame:
        return decoded.filter(F.col("status") == "scored").select(*SENTIMENT_COLUMNS).sortWithinPartitions("token_symbol", "event_time")

    def rejected(decoded: DataFrame) -> DataFrame:
        return decoded.filter(F.col("status").isNull() | (F.col("status") != "scored")).select(
            F.lit(SENTIMENT_TOPIC).alias("topic"), "kafka_offset", "kafka_ts", "reject_reason"
        )

    return run_view(raw, {"social_sentiment": (accepted, table), "quarantine": (rejected, quarantine)}, checkpoint, every=every, prepare=decode)


def ingest_ticks_stream(spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str,
                        every: str | None = "2 seconds", max_rows: int = 1000):
    """Landed ticker frames to market_ticks: micro-batches every ``every``, files of at most
    ``max_rows`` rows, rejected items quarantined with the frame time.  A failed batch
    is retried from the checkpoint and rewrites its own folder, so nothing is lost or doubled."""
    from tidewatch.sources.ticks import TICK_COLUMNS, decode_tick_items

    frames = landed_stream(spark, landing, "ticker_frames")

    def accepted(batch: DataFrame) -> DataFrame:
        d = decode_tick_items(batch).filter(F.col("reject_reason").isNull()).select(*TICK_COLUMNS)
        return d.repartitionByRange(F.col("symbol"), F.col("event_time")).sortWithinPartitions("symbol", "event_time")

    def rejected(batch: DataFrame) -> DataFrame:
        return decode_tick_items(batch).filter(F.col("reject_reason").isNotNull()).select("received_at", "payload", "reject_reason")

    return run_view(frames, {"market_ticks": (accepted, table), "quarantine": (rejected, quarantine)}, checkpoint, every=every, max_records=max_rows)
