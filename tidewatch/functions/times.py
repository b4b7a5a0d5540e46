"""Timestamp parsing for the mixed formats producers send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-time formats: ISO 8601 with Z or an offset, 10-digit epoch
# seconds, 13-digit epoch milliseconds, yyyyMMddHHmmss, dd/MM/yyyy HH:mm:ss and
# RFC 1123 (for example "Mon, 09 Feb 2026 14:55:49 GMT").
_ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"
_EPOCH_S = r"^\d{10}$"
_EPOCH_MS = r"^\d{13}$"
_COMPACT = r"^\d{14}$"
_DMY = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
_RFC1123 = r"^[A-Za-z]{3}, \d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} (GMT|UTC|[+-]\d{4})$"


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse any accepted format to a UTC timestamp truncated to the second.

    Anything else (junk, empty, impossible dates) gives NULL.  Each branch is
    guarded by a shape test so that no parser sees text of another format, and
    only ``try_`` functions are used, so ANSI mode never raises.
    """
    s = F.trim(text)
    rfc_body = F.regexp_replace(F.regexp_replace(s, r"^[A-Za-z]{3}, ", ""), r" (GMT|UTC)$", " +0000")
    parsed = (
        F.when(s.rlike(_ISO_ZONED), s.try_cast("timestamp"))
        .when(s.rlike(_EPOCH_S), F.timestamp_seconds(s.cast("long")))
        .when(s.rlike(_EPOCH_MS), F.timestamp_millis(s.cast("long")))
        .when(s.rlike(_COMPACT), F.try_to_timestamp(s, F.lit("yyyyMMddHHmmss")))
        .when(s.rlike(_DMY), F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm:ss")))
        .when(s.rlike(_RFC1123), F.try_to_timestamp(rfc_body, F.lit("d MMM yyyy HH:mm:ss Z")))
    )
    return F.date_trunc("second", parsed)


def floor_epoch_millis_to_seconds(millis: Column) -> Column:
    """Epoch milliseconds floored to whole seconds, as a timestamp."""
    return F.timestamp_seconds(F.floor(millis / F.lit(1000)).cast("long"))
