"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewatch.session import scratch_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written table.

    This cuts the lineage, so a lost executor costs a read and not a new computation, and
    tables that several later steps read are computed only once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
