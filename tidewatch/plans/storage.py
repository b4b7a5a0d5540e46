"""Storage jobs: deduplication, backfill, archive, compaction and retention.

Each job writes real tables under a fresh folder of the shared checkpoint area
and returns what it produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import scratch_path
from tidewatch.sources import sinks
from tidewatch.sources.orders import decode_order_messages
from tidewatch.sources.social import SENTIMENT_TOPIC
from tidewatch.sources.tables import CONTRACTS, TableContract, read_table
from tidewatch.sources.ticks import ingest_ticks
from tidewatch.sources.warehouse import Warehouse

ORDER_IDENTITY = ["topic", "kafka_partition", "kafka_offset"]
_ORDERS_WITH_IDENTITY = TableContract("orders_by_message", "timestamp", "month", ("symbol", "timestamp", "orderId"), None)


def decoded_orders(raw: DataFrame) -> DataFrame:
    """Accepted orders with their message identity."""
    return decode_order_messages(raw).filter(F.col("reject_reason").isNull()).select(
        *ORDER_IDENTITY, "orderId", "userId", "symbol", "timestamp"
    )


def backfill(spark: SparkSession, table_path: str, replayed: DataFrame) -> DataFrame:
    """Append the replayed orders the table lacks (by message identity); returns them."""
    return sinks.append_missing(spark, table_path, decoded_orders(replayed), ORDER_IDENTITY, _ORDERS_WITH_IDENTITY)


def backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order messages into an orders table loaded up to 15 February 2026;
    only the missing messages are appended, and a second replay appends nothing."""
    raw = read_table(spark, data_dir, "order_messages")
    table = scratch_path(spark, "orders")
    sinks.write_table(decoded_orders(raw.filter(F.col("kafka_ts") < F.lit("2026-02-15 00:00:00").cast("timestamp"))), _ORDERS_WITH_IDENTITY, table, "append")
    appended = backfill(spark, table, raw)
    return appended.select(*ORDER_IDENTITY, "orderId", "userId", "symbol", "timestamp")


def archive_messages(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Archive every order and sentiment message unchanged (repeats and malformed ones
    included), partitioned by topic and UTC day of broker time."""
    orders = read_table(spark, data_dir, "order_messages")
    sentiment = read_table(spark, data_dir, "sentiment_messages").withColumn("topic", F.lit(SENTIMENT_TOPIC))
    sinks.archive_raw(orders.unionByName(sentiment, allowMissingColumns=True), path)
    return spark.read.parquet(path)


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and characters archived per topic and day."""
    archived = archive_messages(spark, data_dir, scratch_path(spark, "archive"))
    return archived.groupBy("topic", "day").agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum(F.char_length("value")), F.lit(0)).cast("bigint").alias("value_chars")
    )


def compact_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land trades as many small files, then compact them into sorted monthly files."""
    contract = CONTRACTS["trades"]
    landed = scratch_path(spark, "trades-landed")
    trades = read_table(spark, data_dir, "trades")
    n_small = max(int(spark.conf.get("spark.sql.shuffle.partitions")) * 4, 8)
    month = sinks.PARTITION_COLUMN[contract.grain]
    trades.withColumn(month, sinks.partition_value(contract)).repartition(n_small).write.partitionBy(month).parquet(landed)
    return sinks.compact_table(spark, landed, scratch_path(spark, "trades-compact"), contract).select(*trades.columns)


FACT_NOW = "2026-03-15 00:00:00"
TELEMETRY_NOW = "2026-02-20 00:00:00"


def expire_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to stored trades (30 days) and spans (72 hours) and count rows kept and removed."""
    warehouse = Warehouse(spark, scratch_path(spark, "retention"), CONTRACTS)
    out = []
    for landed, stored, now in (("trades", "trades", FACT_NOW), ("otel_spans", "otel_traces", TELEMETRY_NOW)):
        warehouse.load("landed", {stored: read_table(spark, data_dir, landed)})
        before = sum(f["n_rows"] for f in warehouse.folders(stored))
        warehouse.expire(now, [stored])
        kept = sum(f["n_rows"] for f in warehouse.folders(stored))
        out.append((landed, kept, before - kept))
    return spark.createDataFrame(out, "table_name string, rows_kept bigint, rows_removed bigint")


def export_market_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All market ticks as files of at most 1,000 JSON lines for bulk loading, read back with the file of each row."""
    rows = ingest_ticks(read_table(spark, data_dir, "ticker_frames"))
    lines = sinks.export_ndjson(rows.withColumn("event_time", F.unix_seconds("event_time")), scratch_path(spark, "ticks-export"))
    parsed = lines.select("batch", F.from_json("value", rows.withColumn("event_time", F.unix_seconds("event_time")).schema).alias("t")).select("batch", "t.*")
    return parsed.withColumn("event_time", F.timestamp_seconds("event_time"))
