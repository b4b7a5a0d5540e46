"""Browser activity jobs: action loading, session summaries and property queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.sessions import gap_parts
from tidewatch.sources import frontend as fe
from tidewatch.sources.tables import read_table


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.ingest_frontend_actions(read_table(spark, data_dir, "frontend_batches"))


def ingest_frontend_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One frontend_actions row per action of every distinct batch."""
    return actions(spark, data_dir)


def summarize_sessions(acts: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Per session part (split after more than ``gap_s`` seconds of inactivity): user,
    start, end, duration and action counts."""
    parts = gap_parts(acts, ["session_id"], "event_time", gap_s)
    return parts.groupBy("session_id", "part_no").agg(
        F.max("user_id").alias("user_id"),
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
        F.count("*").alias("n_actions"),
        F.count_if(F.col("event_type") == "click").alias("n_clicks"),
        F.count_if(F.col("event_type") == "error").alias("n_errors"),
    ).withColumn(
        "duration_s", (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1e6)
    ).select("session_id", "part_no", "user_id", "start_time", "end_time", "duration_s", "n_actions", "n_clicks", "n_errors")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser sessions split after 30 minutes of inactivity, summarized."""
    return summarize_sessions(actions(spark, data_dir))


def property_query(acts: DataFrame, prefix: str = "/trade/", min_dur_ms: int = 1000) -> DataFrame:
    """Actions whose ``properties.path`` (a JSON string) starts with ``prefix`` and whose
    ``properties.dur_ms`` (a JSON integer) is at least ``min_dur_ms``."""
    from tidewatch.functions.search import json_path

    return acts.select(
        "session_id", "event_time", "event_type",
        json_path("properties", "$.path", "string").alias("path"), json_path("properties", "$.dur_ms", "bigint").alias("dur_ms"),
    ).filter(F.col("path").startswith(prefix) & (F.col("dur_ms") >= min_dur_ms)).select(
        "session_id", "event_time", "event_type", "path", F.substring(F.col("path"), F.lit(len(prefix) + 1), F.length("path")).alias("symbol"), "dur_ms"
    )


def frontend_property_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-page actions that took at least a second."""
    return property_query(actions(spark, data_dir))


def ingest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """market_ticks rows from landed ticker frames."""
    from tidewatch.sources.ticks import ingest_ticks as decode

    return decode(read_table(spark, data_dir, "ticker_frames"))
