"""Session helpers: UTC time, adaptive execution and a shared scratch area."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(master: str = "local[*]", app_name: str = "tidewatch", **conf: str) -> SparkSession:
    """Build a session with the settings every job here assumes.

    Times are UTC, adaptive execution is on (it coalesces small shuffle
    partitions and splits skewed join partitions at run time), and the web UI
    is off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config(_REPEATED_KEYS, "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All buckets (minutes, hours, days) in this library are UTC buckets."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def allow_repeated_keys(spark: SparkSession) -> None:
    """A JSON object that repeats a key keeps the last value instead of failing to parse."""
    spark.conf.set(_REPEATED_KEYS, "true")


@contextmanager
def few_state_partitions(spark: SparkSession, least: int = 16) -> Iterator[None]:
    """A stream started within keeps its state in at most one partition per core, or ``least`` on small clusters.

    Every partition of a streamed join writes several files in each micro-batch, however few rows it has, so the
    usual 200 partitions keep all cores busy with empty files.  A restarted stream keeps the partitions it began with.
    """
    usual = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(min(int(usual), max(least, spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, usual)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach and it is
    used as given.  Where it is unset, a local run or a test gets a fresh local
    folder, and a cluster an error: its executors would not share such a folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"{_CHECKPOINT_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewatch-")
        spark.conf.set(_CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tidewatch/{name}-{uuid.uuid4().hex[:12]}"


def target_partitions(df, bytes_per_partition: int = 256 << 20) -> int:
    """Partitions for a range repartition of ``df``: about ``bytes_per_partition`` each by
    Catalyst's size estimate, and never fewer than ``spark.sql.shuffle.partitions``."""
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return floor
    return max(floor, min(size // bytes_per_partition + 1, 1 << 20))
