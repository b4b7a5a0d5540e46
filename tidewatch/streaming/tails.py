"""Live tails: new log rows matching a search, appended to a sink as they arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import scratch_path
from tidewatch.sources.otlp import ingest_otlp_logs
from tidewatch.streaming.views import landed_stream, read_view, run_view

TAIL_COLUMNS = ["time_unix_nano", "ServiceName", "SeverityText", "SeverityNumber", "Body"]


def error_filter(service: str, min_severity: int = 17) -> Column:
    return (F.col("ServiceName") == F.lit(service)) & (F.col("SeverityNumber") >= min_severity)


def tail_logs(spark: SparkSession, landing: str, sink: str, checkpoint: str, condition: Column, every: str | None = None):
    """Stream landed log documents through the log pipeline and append matching rows.

    Restarting with the same checkpoint resumes after the last committed batch,
    so rows are neither repeated nor lost.  No watermark: late rows are kept.
    """
    docs = landed_stream(spark, landing, "otel_log_docs").select("doc")

    def matching(batch: DataFrame) -> DataFrame:
        return ingest_otlp_logs(batch).filter(condition).select(*TAIL_COLUMNS)

    return run_view(docs, {"tail": (matching, sink)}, checkpoint, every=every)


def live_tail_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error logs (severity 17 and up) of order-api, tailed from the landed documents."""
    sink, checkpoint = scratch_path(spark, "tail"), scratch_path(spark, "tail-checkpoint")
    tail_logs(spark, data_dir, sink, checkpoint, error_filter("order-api")).awaitTermination()
    return read_view(spark, sink).select(*TAIL_COLUMNS)
