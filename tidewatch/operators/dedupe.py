"""Removing redelivered events by an idempotency key, in batch or on a stream.

On a stream, state is kept only for the watermark horizon
(``dropDuplicatesWithinWatermark``): a copy arriving later than the horizon
is kept, and a batch rerun with :func:`tidewatch.sources.sinks.append_missing`
repairs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_events(df: DataFrame, key: Sequence[str], time_col: str | None = None, horizon: str = "10 minutes") -> DataFrame:
    """One row per key: ``dropDuplicates`` in batch, watermark-bounded on a stream."""
    if df.isStreaming:
        if time_col is None:
            raise ValueError("a streaming deduplication needs the event-time column")
        return df.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark(list(key))
    return df.dropDuplicates(list(key))
