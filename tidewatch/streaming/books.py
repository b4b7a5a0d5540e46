"""Order books rebuilt continuously, in whatever order updates arrive.

A book depends on nothing before its last snapshot, so an update changes the books from the snapshot before it to the
next one after it.  These are rebuilt by the same replay as in the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.plans.books import rebuild
from tidewatch.sources.books import UPDATE_TYPES
from tidewatch.streaming.results import keep_results, read_results


def touched_updates(new: DataFrame, seen: DataFrame) -> DataFrame:
    """Per symbol of ``new``, the updates in ``seen`` from the last snapshot before its first update to the first one after its last."""
    at = F.struct("event_time", "seq")
    touched = new.groupBy("symbol").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    snapshots = seen.where("update_type = 'snapshot'").select("symbol", at.alias("at")).join(touched, "symbol")
    spans = touched.join(snapshots.groupBy("symbol").agg(
        F.max(F.when(F.col("at") <= F.col("first"), F.col("at"))).alias("start"), F.min(F.when(F.col("at") > F.col("last"), F.col("at"))).alias("stop")), "symbol", "left")
    inside = (F.col("start").isNull() | (at >= F.col("start"))) & (F.col("stop").isNull() | (at < F.col("stop")))
    return seen.join(spans.select("symbol", "start", "stop"), "symbol").where(inside).select(*seen.columns)


def rebuild_stream(updates: DataFrame, path: str, checkpoint: str, depth: int = 10, every: str | None = None) -> StreamingQuery:
    """Keep the books after each update of the stream ``updates`` under ``path``."""
    def prepare(batch: DataFrame) -> DataFrame:
        return batch.select("symbol", "seq", "event_time", "update_type", "bids", "asks").where(F.col("update_type").isin(*UPDATE_TYPES))

    return keep_results(updates, prepare, lambda new, seen: rebuild(touched_updates(new, seen), depth), path, checkpoint, every)


def rebuilt_books(spark: SparkSession, path: str) -> DataFrame:
    """The book after each update so far."""
    return read_results(spark, path, ["seq"]).select("symbol", "seq", "event_time", "bids", "asks")
