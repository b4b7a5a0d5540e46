"""Log jobs: the OTLP log pipeline, replay routing, searches, listings and log alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.ranking import position_within
from tidewatch.sources import forwarded, otlp
from tidewatch.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "otel_log_docs").select("doc")


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return otlp.ingest_otlp_logs(_docs(spark, data_dir))


def ingest_otlp_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed log rows from landed OTLP/JSON documents."""
    return logs(spark, data_dir)


def ingest_forwarded_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of both receivers: forwarded records and OTLP documents."""
    records = read_table(spark, data_dir, "collector_inputs").where("signal = 'logs'")
    return forwarded.merge_with_otlp(forwarded.ingest_forwarded_logs(records), logs(spark, data_dir))


def route_replay_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session-replay records, as the router sends them to the replay table."""
    return otlp.replay_records(_docs(spark, data_dir))


def render_attributes(df: DataFrame) -> DataFrame:
    from tidewatch.functions.attributes import map_text

    return df.withColumn("resource_text", map_text(F.col("ResourceAttributes"))).withColumn(
        "attributes_text", map_text(F.col("LogAttributes"))
    )


def attribute_query(logs_df: DataFrame, equals: dict, start: str, end: str) -> DataFrame:
    """Rows whose resource attributes equal the given values (a missing key reads as
    ``''``) with Timestamp in [start, end), numbered in time order."""
    from tidewatch.operators.ranking import global_row_number

    cond = (F.col("Timestamp") >= F.lit(start).cast("timestamp")) & (F.col("Timestamp") < F.lit(end).cast("timestamp"))
    for key, value in equals.items():
        cond = cond & (F.coalesce(F.try_element_at(F.col("ResourceAttributes"), F.lit(key)), F.lit("")) == F.lit(value))
    hits = render_attributes(logs_df.filter(cond))
    order = [F.col("time_unix_nano"), F.col("TraceId"), F.col("SpanId"), F.col("Body"), F.col("attributes_text")]
    return global_row_number(hits, order, "seq_no").select(
        "seq_no", "time_unix_nano", "ServiceName", "SeverityText", "Body", "resource_text", "attributes_text"
    )


def log_attribute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """wallet-svc production logs of 10-11 February 2026, in time order, with maps as text."""
    return attribute_query(
        logs(spark, data_dir),
        {"service.name": "wallet-svc", "deployment.environment": "prod"},
        "2026-02-10 00:00:00", "2026-02-12 00:00:00",
    )


def text_search(df: DataFrame, column: str, all_of=(), any_of=(), none_of=()) -> DataFrame:
    """Case-insensitive substring search: every ``all_of`` term, at least one ``any_of``
    term (when given) and no ``none_of`` phrase.  NULL or empty text never matches."""
    text = F.lower(F.col(column))
    cond = F.col(column).isNotNull() & (F.col(column) != "")
    for t in all_of:
        cond = cond & text.contains(t.lower())
    if any_of:
        anyc = F.lit(False)
        for t in any_of:
            anyc = anyc | text.contains(t.lower())
        cond = cond & anyc
    for t in none_of:
        cond = cond & ~text.contains(t.lower())
    return df.filter(cond)


def search_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logs mentioning "mismatch" and "ledger" or "fatal", but not "retry after"."""
    hits = text_search(logs(spark, data_dir), "Body", ["mismatch"], ["ledger", "FATAL"], ["retry after"])
    return hits.select("time_unix_nano", "ServiceName", "SeverityText", "Body", "TraceId")


def attr(name: str) -> Column:
    return F.try_element_at(F.col("LogAttributes"), F.lit(name))


def search_log_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error logs of VIP users with latency in [100, 500] ms, outside the notifier service."""
    from tidewatch.functions import search as q

    cond = q.all_of(
        q.contains("SeverityText", "err"),
        q.exists("LogAttributes[user.tier]"),
        q.equals("LogAttributes[user.tier]", "vip"),
        q.between("LogAttributes[latency_ms]", 100, 500),
        ~q.equals("ServiceName", "notifier"),
    )
    return logs(spark, data_dir).filter(cond).select(
        "time_unix_nano", "ServiceName", "SeverityText",
        q.field("LogAttributes[latency_ms]").try_cast("double").alias("latency_ms"), q.field("LogAttributes[user.id]").alias("user_id"),
    )


def default_log_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard log listing, newest first, with a global rank."""
    from tidewatch.operators.ranking import global_row_number

    rows = logs(spark, data_dir).select("time_unix_nano", "Timestamp", "ServiceName", "SeverityText", "Body")
    order = [F.col("time_unix_nano").desc(), F.col("ServiceName").asc(), F.col("Body").asc(), F.col("SeverityText").asc()]
    return global_row_number(rows, order, "rank").select("rank", "Timestamp", "ServiceName", "SeverityText", "Body")


# Severity texts that count as warn or worse (the text is already lower case).
WARN_OR_WORSE_TEXTS = ("warn", "warning", "notice", "error", "err", "critical", "crit", "fatal", "alert", "emerg")


def warn_or_worse() -> Column:
    return (F.col("SeverityNumber") >= 13) | F.col("SeverityText").isin(*WARN_OR_WORSE_TEXTS)


def warnings_per_window(logs_df: DataFrame, window: str = "1 hour", threshold: int = 10) -> DataFrame:
    return (
        logs_df.filter(warn_or_worse())
        .groupBy("ServiceName", F.window("Timestamp", window).start.alias("window_start"))
        .agg(F.count("*").alias("warnings"))
        .filter(F.col("warnings") > threshold)
    )


def system_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services with more than ten warn-or-worse logs in an hour."""
    return warnings_per_window(logs(spark, data_dir))


def distinct_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "otel_spans").dropDuplicates(["TraceId", "SpanId"])


def _trace_key(known: Column, spread: str) -> Column:
    """The trace id to join on.  Rows without ids get keys that match nothing, each its own, so they do not all meet in one task."""
    return F.when(known, F.col("TraceId")).otherwise(F.concat(F.lit("none-"), F.col(spread).cast("string")))


def logs_with_spans(logs_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Each log row with the context of its span (same trace and span id); empty ids never match."""
    ctx = spans.filter((F.col("TraceId") != "") & (F.col("SpanId") != "")).select(
        F.col("TraceId").alias("_trace"), F.col("SpanId").alias("_span"), "SpanName", "Duration", "StatusCode", F.col("ServiceName").alias("span_service"))
    has_ids = F.coalesce((F.col("TraceId") != "") & (F.col("SpanId") != ""), F.lit(False))
    rows = logs_df.select("time_unix_nano", "TraceId", "SpanId", "Body", _trace_key(has_ids, "time_unix_nano").alias("_key"))
    return rows.join(ctx, (F.col("_key") == F.col("_trace")) & (F.col("SpanId") == F.col("_span")), "left").drop("_key", "_trace", "_span")


def correlate_logs_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with span name, duration, status and service of their span."""
    return logs_with_spans(logs(spark, data_dir), distinct_spans(spark, data_dir))


def spans_with_replay(spans: DataFrame, replay: DataFrame) -> DataFrame:
    """Every span row flagged by whether its trace also has a session-replay record."""
    traces = replay.filter(F.col("TraceId") != "").select(F.col("TraceId").alias("_key")).distinct()
    keyed = spans.withColumn("_key", _trace_key(F.coalesce(F.col("TraceId") != "", F.lit(False)), "time_unix_nano"))
    return keyed.join(traces.withColumn("matched", F.lit(True)), "_key", "left").select(
        "TraceId", "SpanId", "ServiceName", "SpanName", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def correlate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans that share a trace with a session-replay record, and spans that do not."""
    return spans_with_replay(read_table(spark, data_dir, "otel_spans"), route_replay_logs(spark, data_dir))


def session_timeline(replay: DataFrame, logs_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Replay records, logs and spans of each trace that has a replay record, in time order per trace."""
    def events(df: DataFrame, kind: str, status: str, label: str) -> DataFrame:
        return df.where("TraceId != ''").select("TraceId", F.lit(kind).alias("kind"), "time_unix_nano", "SpanId", "ServiceName", F.col(status).alias("status"), F.col(label).alias("label"))

    shown = events(replay, "replay", "SeverityText", "Body")
    others = events(logs_df, "log", "SeverityText", "Body").unionByName(events(spans, "span", "StatusCode", "SpanName"))
    found = shown.unionByName(others.join(shown.select("TraceId").distinct(), "TraceId", "left_semi"))
    return position_within(found, ["TraceId"], "time_unix_nano").select("TraceId", "position", "kind", "time_unix_nano", "SpanId", "ServiceName", "status", "label")


def replay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that is known about each replayed session, in one list by time."""
    return session_timeline(route_replay_logs(spark, data_dir), logs(spark, data_dir), distinct_spans(spark, data_dir))


def export_attribute_query(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the attribute query as headerless CSV (strings quoted, numbers bare, maps as
    sorted ``{'k':'v'}`` text) in ``seq_no`` order, in part files that follow each other by name; returns the rows written."""
    from tidewatch.sources.sinks import export_csv

    rows = log_attribute_query(spark, data_dir)
    export_csv(rows.orderBy("seq_no").drop("seq_no"), path)
    return rows
