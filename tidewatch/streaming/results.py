"""Results of a stream that stay right when rows arrive late or in any order.

Each micro-batch is added to the rows seen so far, and what it touches is computed anew from all of them.  New results are
appended under the number of the micro-batch, and readers take the last one for each key.  No row is too late, nothing
waits for a watermark at the end of the input, and a micro-batch that is repeated after a failure replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

VERSION = "batch"


def keep_results(
    stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], recompute: Callable[[DataFrame, DataFrame], DataFrame],
    path: str, checkpoint: str, every: str | None = None,
) -> StreamingQuery:
    """Keep the results of ``recompute(new, seen)`` up to date under ``path``.

    ``prepare`` decodes a micro-batch.  ``recompute`` gets its rows and all rows so far, these included, and returns the
    results that may have changed.  Without ``every`` the query handles what has landed and stops.
    """
    def handle(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        prepare(batch).write.mode("overwrite").parquet(f"{path}/seen/{VERSION}={number}")
        seen = spark.read.parquet(f"{path}/seen").where(F.col(VERSION) <= number)
        new = seen.where(F.col(VERSION) == number)
        recompute(new.drop(VERSION), seen.drop(VERSION)).write.mode("overwrite").parquet(f"{path}/results/{VERSION}={number}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def read_results(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The last result for each ``key``."""
    rows = spark.read.parquet(f"{path}/results")
    rest = [c for c in rows.columns if c not in (*key, VERSION)]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*rest), VERSION).alias("_last")).select(*key, "_last.*")


def between(rows: DataFrame, time: str, new: DataFrame, before: str = "0 seconds", after: str = "0 seconds") -> DataFrame:
    """``rows`` from ``before`` the first to ``after`` the last ``time`` in ``new``; as constants these limits reach the file scan."""
    low, high = new.agg(F.min(time) - F.expr(f"INTERVAL {before}"), F.max(time) + F.expr(f"INTERVAL {after}")).first()
    return rows.where(F.col(time).between(F.lit(low), F.lit(high))) if low is not None else rows.limit(0)
