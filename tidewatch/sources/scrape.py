"""Landed metric scrape text (Prometheus exposition format) into metric rows.

Each sample line is ``name{label="value",...} value [timestamp_ms]``; comment
lines (``# HELP``, ``# TYPE``) and blank lines carry no sample.  Label values
are unescaped (``\\"``, ``\\\\``, ``\\n``).  A line without its own timestamp
takes the scrape time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.attributes import last_key_wins

# Repeats are possessive, so that long label values cannot overflow Java's matcher.
_LABEL = r'([a-zA-Z_][a-zA-Z0-9_]*+)="((?:[^"\\]++|\\.)*+)"'
_LABELS = rf"(?:{_LABEL.replace('([', '(?:[', 1).replace('((?:', '(?:(?:', 1)}(?:,|(?=\}})))*+"
_VALUE = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+|[+-]?Inf|NaN"
_SAMPLE = rf"^([a-zA-Z_:][a-zA-Z0-9_:]*+)(?:\{{({_LABELS})\}})?+\s++({_VALUE})(?:\s++(-?[0-9]++))?+$"


def _unescape(c):
    """Escaped backslashes are set aside first, so that what follows them is not read as an escape."""
    aside = F.lit("\x00")
    c = F.replace(c, F.lit("\\\\"), aside)
    c = F.replace(F.replace(c, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n"))
    return F.replace(c, aside, F.lit("\\"))


def _carries_sample(text: Column) -> Column:
    return (text != "") & ~text.startswith("#")


def ingest_scraped_metrics(lines: DataFrame, text_col: str = "line", time_col: str = "scraped_at") -> DataFrame:
    """One row per sample line: name, labels (map), value (double; NaN and +Inf accepted) and time.

    Of a label that a line repeats, the last value counts.
    """
    text = F.trim(F.col(text_col))
    samples = lines.where(_carries_sample(text) & text.rlike(_SAMPLE)).select(time_col, *(
        F.regexp_extract(text, _SAMPLE, i).alias(name) for i, name in enumerate(("name", "_text", "_value", "_ms"), 1)))
    pairs = F.arrays_zip(F.regexp_extract_all("_text", F.lit(_LABEL), F.lit(1)).alias("k"),
                         F.transform(F.regexp_extract_all("_text", F.lit(_LABEL), F.lit(2)), _unescape).alias("v"))
    value = F.when(F.col("_value").endswith("Inf"), F.when(F.col("_value").startswith("-"), float("-inf")).otherwise(float("inf"))).otherwise(
        F.col("_value").try_cast("double"))
    return samples.withColumn("_labels", pairs).select(
        "name", F.map_from_entries(last_key_wins("_labels")).alias("labels"), value.alias("value"),
        F.when(F.col("_ms") != "", F.timestamp_millis(F.col("_ms").try_cast("long"))).otherwise(F.col(time_col)).alias("time"))


def rejected_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Quarantine: lines that should hold a sample and don't."""
    text = F.trim(F.col(text_col))
    return lines.where(_carries_sample(text) & ~text.rlike(_SAMPLE))
