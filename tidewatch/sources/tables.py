"""Landed input tables and the stored-table contracts.

Each landed table is one Parquet dataset named after the table inside a data
folder.  Reading selects columns by name so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import allow_repeated_keys, use_utc

#: Landed tables and their columns, so that a stream can start on a folder where nothing has landed yet.
LANDED_TABLES = {
    "order_messages": "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, msg_key string, value string",
    "trades": "event_time timestamp, symbol string, trade_id bigint, price double, quantity double, side string, taker boolean, order_id bigint, metadata string",
    "user_orders": "event_time timestamp, user_id bigint, order_id bigint, symbol string, side string, type string, price double, quantity double, filled_quantity double, status string, metadata string",
    "book_updates": "event_time timestamp, symbol string, seq bigint, bids array<struct<price:double,qty:double>>, asks array<struct<price:double,qty:double>>, update_type string, metadata string",
    "ticker_frames": "received_at timestamp, frame string",
    "sentiment_messages": "kafka_offset bigint, kafka_ts timestamp, value string",
    "frontend_batches": "batch_id bigint, received_at timestamp, gateway string, payload string",
    "logins": "event_id bigint, event_time timestamp, user_id bigint, ip string, user_agent string",
    "transfers": "event_id bigint, event_time timestamp, user_id bigint, kind string, asset string, amount double, origin string, address string",
    "otel_log_docs": "received_at timestamp, doc string",
    "otel_spans": "Timestamp timestamp, time_unix_nano bigint, TraceId string, SpanId string, ParentSpanId string, SpanName string, SpanKind string, ServiceName string, Duration bigint, StatusCode string, StatusMessage string, ResourceAttributes map<string,string>, SpanAttributes map<string,string>",
    "metric_points": "TimeUnix timestamp, MetricName string, MetricType string, ServiceName string, ResourceAttributes map<string,string>, Attributes map<string,string>, Value double, Count bigint, Sum double, BucketCounts array<bigint>, ExplicitBounds array<double>",
    "enriched_posts": "kafka_offset bigint, kafka_ts timestamp, value string",
    "user_accounts": "user_id bigint, name string, segment string, balance double",
    "collector_inputs": "signal string, tag string, time_unix_nano bigint, record string",
    "scrape_lines": "scraped_at timestamp, target string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Landed tables whose rows are raw text decoded row by row (JSON payloads and documents).
RAW_TEXT_TABLES = ("order_messages", "sentiment_messages", "frontend_batches", "ticker_frames", "otel_log_docs", "enriched_posts", "collector_inputs")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir``.

    Raw-text tables feed CPU-heavy decoders.  When their scan yields fewer
    partitions than the session's parallelism (a few large row groups), the
    rows are spread round-robin so every core decodes; a large input already
    has more scan splits than cores and is left as it is.
    """
    use_utc(spark)
    allow_repeated_keys(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if name in RAW_TEXT_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism, only when under-partitioned."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        return df  # sessions without an RDD API (Spark Connect) keep the scan as it is
    if current < target:
        return df.repartition(target)
    return df


@dataclass(frozen=True)
class TableContract:
    """How a stored table is laid out: time column, partition grain, sort key and retention."""

    name: str
    time_column: str
    grain: str  # "month" or "day"
    sort_key: tuple[str, ...]
    ttl: str | None  # an interval literal such as "30 days"


CONTRACTS = {
    c.name: c
    for c in (
        TableContract("orders_all", "timestamp", "month", ("symbol", "timestamp", "orderId"), None),
        TableContract("market_ticks", "event_time", "month", ("symbol", "event_time"), "30 days"),
        TableContract("trades", "event_time", "month", ("symbol", "event_time"), "30 days"),
        TableContract("book_topn", "event_time", "month", ("symbol", "event_time"), "30 days"),
        TableContract("user_orders", "event_time", "month", ("user_id", "event_time"), "30 days"),
        TableContract("frontend_actions", "event_time", "month", ("session_id", "event_time"), "30 days"),
        TableContract("social_buzz", "event_time", "month", ("symbol", "event_time"), "30 days"),
        TableContract("social_sentiment", "event_time", "day", ("token_symbol", "event_time"), "30 days"),
        TableContract("transfers", "event_time", "month", ("user_id", "event_time"), "30 days"),
        TableContract("otel_logs", "Timestamp", "day", ("ServiceName", "Timestamp"), "72 hours"),
        TableContract("replay_sessions", "Timestamp", "day", ("ServiceName", "Timestamp"), "72 hours"),
        TableContract("otel_traces", "Timestamp", "day", ("ServiceName", "Timestamp"), "72 hours"),
        TableContract("otel_metrics_gauge", "TimeUnix", "day", ("MetricName", "TimeUnix"), "72 hours"),
        TableContract("otel_metrics_sum", "TimeUnix", "day", ("MetricName", "TimeUnix"), "72 hours"),
        TableContract("otel_metrics_histogram", "TimeUnix", "day", ("MetricName", "TimeUnix"), "72 hours"),
        TableContract("user_risk_profile", "day", "day", ("userId",), None),
        TableContract("market_bars", "bucket", "month", ("symbol", "bucket"), None),
        TableContract("alerts", "window_start", "month", ("rule", "window_start"), None),
    )
}
