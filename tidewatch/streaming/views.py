"""Continuous views: read landed records as a stream, transform, and append to tables.

The transform is the same DataFrame function the batch jobs use.  Sinks are
written in ``foreachBatch`` to a folder per micro-batch id, so a batch replayed
after a failure overwrites its own output instead of doubling it; together
with the checkpointed source offsets this gives exactly-once tables on plain
Parquet.  Late rows are never dropped by a view (there is no watermark): only
the stateful jobs in :mod:`tidewatch.streaming.alerts` use one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.session import use_utc
from tidewatch.sources.tables import LANDED_TABLES


def landed_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream what has landed of ``table`` (``<folder>/<table>*.parquet``, files or folders of files)
    with the table's declared schema; files landing later are picked up by later batches."""
    use_utc(spark)
    landed = f"{folder.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(LANDED_TABLES.get(table) or spark.read.parquet(landed).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landed)


def batch_writer(
    sinks: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
    max_records: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each named sink to ``<path>/batch=<id>``.

    A micro-batch that is replayed overwrites its own folder, so no row is
    written twice.  ``prepare`` (for example a decoder) runs once per batch;
    its result is persisted when it feeds several sinks.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        data = prepare(batch) if prepare else batch
        many = len(sinks) > 1
        if many:
            data = data.persist()
        try:
            for transform, path in sinks.values():
                writer = transform(data).write.mode("overwrite").option("compression", "zstd")
                if max_records:
                    writer = writer.option("maxRecordsPerFile", max_records)
                writer.parquet(f"{path.rstrip('/')}/batch={batch_id}")
        finally:
            if many:
                data.unpersist()

    return write


def run_view(
    stream: DataFrame,
    sinks: dict[str, tuple[Callable[[DataFrame], DataFrame], str]],
    checkpoint: str,
    every: str | None = None,
    max_records: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a view: every micro-batch goes through ``prepare`` once, then through each
    sink's transform, and is appended.

    With ``every`` the view runs continuously on that processing-time trigger;
    without it, it processes what has landed and stops (``availableNow``).
    ``max_records`` caps the rows per written file.
    """
    writer = stream.writeStream.foreachBatch(batch_writer(sinks, max_records, prepare)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def read_view(spark: SparkSession, path: str) -> DataFrame:
    """All rows a view has written (the ``batch`` folder column dropped)."""
    return spark.read.parquet(path).drop("batch")


def read_topics(spark: SparkSession, topics: list[str], source: str | dict, table: str | None = None) -> DataFrame:
    """Read one or more topics as one stream of (topic, key, value, timestamp) rows.

    ``source`` is either Kafka reader options (at least ``kafka.bootstrap.servers``) or a
    folder of landed files of ``table`` (default: the first topic's name).
    """
    if isinstance(source, dict):
        raw = spark.readStream.format("kafka").options(**source).option("subscribe", ",".join(topics)).load()
        return raw.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "timestamp")
    landed = landed_stream(spark, source, table or topics[0])
    if "topic" in landed.columns:
        landed = landed.filter(F.col("topic").isin(*topics))
    return landed
