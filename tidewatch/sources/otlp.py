"""Landed OTLP/JSON documents: logs (with the log pipeline), replay records and spans.

The log pipeline, in order: route records carrying the ``rr-web.event``
attribute to the replay table untouched; for the rest, lift a JSON object found
in a string body into the attributes (body keys win), flatten nested
attributes to dotted keys, upsert a map body (body wins, nested values as JSON
text), infer severity when unset and lower-case the severity text.  It is one
narrow stage: parse, explode and column expressions, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.attributes import (
    KEY_VALUE_LIST,
    entries_from_key_values,
    entries_from_object,
    entries_to_map,
    flatten_entries,
    flatten_nested,
    key_values_to_map,
    last_key_wins,
    leaf_entries,
    nested_json,
    nested_key_values,
    numbers_as_text,
    plain_nested,
    upsert,
)
from tidewatch.functions.severity import resolve_severity
from tidewatch.functions.text import is_one_object

REPLAY_ATTRIBUTE = "rr-web.event"
_BODY = f"struct<stringValue: string, boolValue: string, intValue: string, doubleValue: string, kvlistValue: struct<values: {KEY_VALUE_LIST}>, arrayValue: string>"
_RECORD = (
    "struct<timeUnixNano: string, observedTimeUnixNano: string, body: " + _BODY + ", attributes: " + KEY_VALUE_LIST + ", "
    "severity_text: string, severity_number: string, severityText: string, severityNumber: string, "
    "traceId: string, spanId: string>"
)
_CORRUPT = "_corrupt_record"
LOG_DOCUMENT = (
    "resourceLogs array<struct<resource: struct<attributes: " + KEY_VALUE_LIST + ">, "
    "scopeLogs: array<struct<scope: struct<name: string>, logRecords: array<" + _RECORD + ">>>>>, "
    f"{_CORRUPT} string"
)

LOG_COLUMNS = [
    "Timestamp", "time_unix_nano", "TraceId", "SpanId", "SeverityText", "SeverityNumber", "ServiceName", "Body",
    "ResourceAttributes", "LogAttributes",
]
REPLAY_COLUMNS = [
    "Timestamp", "time_unix_nano", "TraceId", "SpanId", "SeverityText", "SeverityNumber", "ServiceName", "Body", "LogAttributes",
]


def parse_log_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Parse each landed document; adds ``_doc`` and ``doc_ok`` (false for unparseable ones)."""
    parsed = docs.withColumn("_doc", F.from_json(F.col(doc_col), LOG_DOCUMENT, {"columnNameOfCorruptRecord": _CORRUPT}))
    ok = is_one_object(F.col(doc_col)) & F.col(f"_doc.{_CORRUPT}").isNull()
    return parsed.withColumn("doc_ok", ok)


def log_records(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per log record of each parseable document, still raw: resource
    attributes as a text map, record attributes as entries, body, severity as sent."""
    parsed = parse_log_documents(docs, doc_col).filter("doc_ok")
    rl = parsed.select(F.explode("_doc.resourceLogs").alias("rl"))
    res = rl.select(key_values_to_map("rl.resource.attributes").alias("ResourceAttributes"), F.explode("rl.scopeLogs").alias("sl"))
    rec = res.select("ResourceAttributes", F.explode("sl.logRecords").alias("r"))
    nanos = F.col("r.timeUnixNano").try_cast("long")
    attrs = F.coalesce(F.col("r.attributes"), F.array().cast(KEY_VALUE_LIST))
    return rec.select(
        F.timestamp_micros(F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("long")).alias("Timestamp"),
        nanos.alias("time_unix_nano"),
        F.coalesce(F.col("r.traceId"), F.lit("")).alias("TraceId"),
        F.coalesce(F.col("r.spanId"), F.lit("")).alias("SpanId"),
        F.coalesce(F.col("r.severity_text"), F.col("r.severityText")).alias("_sev_text"),
        F.coalesce(F.col("r.severity_number"), F.col("r.severityNumber")).try_cast("int").alias("_sev_number"),
        F.coalesce(F.element_at(F.col("ResourceAttributes"), F.lit("service.name")), F.lit("")).alias("ServiceName"),
        F.col("r.body").alias("_body"),
        attrs.alias("_attrs"),
        "ResourceAttributes",
        F.expr(f"exists(coalesce(r.attributes, array()), e -> e.key = '{REPLAY_ATTRIBUTE}')").alias("is_replay"),
    )


def _body_text(body: Column) -> Column:
    return F.when(body["stringValue"].isNotNull(), body["stringValue"]).otherwise(
        F.when(body.isNotNull(), F.to_json(body))
    )


def _json_span_items(text: Column) -> Column:
    """The span from the first ``{`` to the last ``}`` wrapped in ``[...]`` and parsed:
    an array with exactly one object item when the span is one JSON object."""
    span = F.regexp_extract(text, r"(?s)\{.*\}", 0)
    return F.when(span != "", F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), numbers_as_text(span), F.lit("]"))), "$", "array<variant>"))


def process_logs(records: DataFrame) -> DataFrame:
    """The log pipeline over non-replay records (see the module docstring).  ``_attrs`` holds the attributes as a tagged
    key/value list, or ``_entries`` holds them as entries.

    Written as a few consecutive projections so that each intermediate (the
    parsed JSON span, the merged entries) is computed once per record.
    """
    body = F.col("_body")
    staged = records.filter(~F.col("is_replay")).select(
        "*", _json_span_items(body["stringValue"]).alias("_items")
    ).withColumn("_obj", F.when(F.size("_items") == 1, F.col("_items")[0]))
    one = F.try_variant_get(F.col("_obj"), "$", "map<string,variant>").isNotNull()
    attr_entries = F.col("_entries") if "_entries" in records.columns else entries_from_key_values("_attrs")
    staged = staged.select(
        "*", F.when(one, F.concat(attr_entries, entries_from_object("_obj"))).otherwise(attr_entries).alias("_merged")
    )
    staged = staged.select("*", last_key_wins("_merged").alias("_unique"))
    staged = staged.select(*[c for c in staged.columns if c not in ("_merged",)], flatten_entries("_unique").alias("_flat"))
    staged = staged.select("*", leaf_entries("_flat").alias("_leaves"), flatten_nested(nested_json("_flat")).alias("_deep"))
    staged = staged.select("*", entries_to_map("_leaves").alias("_shallow"), key_values_to_map("_body.kvlistValue.values").alias("_plain_map"),
                           plain_nested(nested_key_values("_body.kvlistValue.values")).alias("_nested_map"))
    staged = staged.withColumn("_map_body", F.when(F.col("_nested_map").isNull(), F.col("_plain_map")).otherwise(upsert("_plain_map", "_nested_map")))
    staged = staged.withColumn("_flat_map", F.when(F.col("_deep").isNull(), F.col("_shallow")).otherwise(upsert("_shallow", "_deep")))
    attributes = F.when(body["kvlistValue"].isNotNull(), upsert("_flat_map", "_map_body")).otherwise(F.col("_flat_map"))
    sev_text, sev_number = resolve_severity(F.col("_sev_text"), F.col("_sev_number"), body["stringValue"])
    return staged.select(
        "Timestamp", "time_unix_nano", "TraceId", "SpanId",
        sev_text.alias("SeverityText"), sev_number.alias("SeverityNumber"),
        "ServiceName", _body_text(body).alias("Body"), "ResourceAttributes", attributes.alias("LogAttributes"),
    )


def ingest_otlp_logs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Log rows of every parseable document, replay records excluded."""
    return process_logs(log_records(docs, doc_col))


def replay_records(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Records with the replay attribute, untransformed: severity as sent (empty and 0 when absent)."""
    recs = log_records(docs, doc_col).filter("is_replay")
    attrs = key_values_to_map("_attrs")
    return recs.select(
        "Timestamp", "time_unix_nano", "TraceId", "SpanId",
        F.coalesce(F.col("_sev_text"), F.lit("")).alias("SeverityText"),
        F.coalesce(F.col("_sev_number"), F.lit(0)).cast("int").alias("SeverityNumber"),
        "ServiceName", _body_text(F.col("_body")).alias("Body"), attrs.alias("LogAttributes"),
    )


def rejected_documents(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Quarantine: landed documents that do not parse."""
    return parse_log_documents(docs, doc_col).filter(~F.col("doc_ok")).drop("_doc", "doc_ok")


_SPAN = (
    "struct<traceId: string, spanId: string, parentSpanId: string, name: string, kind: string, "
    "startTimeUnixNano: string, endTimeUnixNano: string, attributes: " + KEY_VALUE_LIST + ", "
    "status: struct<code: string, message: string>>"
)
TRACE_DOCUMENT = (
    "resourceSpans array<struct<resource: struct<attributes: " + KEY_VALUE_LIST + ">, "
    "scopeSpans: array<struct<scope: struct<name: string>, spans: array<" + _SPAN + ">>>>>, "
    f"{_CORRUPT} string"
)
# OTLP enum numbers and the names stored in the trace table.
SPAN_KINDS = ("SPAN_KIND_UNSPECIFIED", "SPAN_KIND_INTERNAL", "SPAN_KIND_SERVER", "SPAN_KIND_CLIENT", "SPAN_KIND_PRODUCER", "SPAN_KIND_CONSUMER")
STATUS_CODES = ("STATUS_CODE_UNSET", "STATUS_CODE_OK", "STATUS_CODE_ERROR")


def _enum_name(value: Column, names: tuple[str, ...]) -> Column:
    by_number = F.coalesce(F.get(F.array(*[F.lit(n) for n in names]), value.try_cast("int")), value)
    return F.when(value.rlike(r"^\d+$"), by_number).otherwise(value)


def trace_spans(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per span of each parseable OTLP/JSON trace document, with ``reject_reason``: a span needs both ids and both times."""
    parsed = docs.withColumn("_doc", F.from_json(F.col(doc_col), TRACE_DOCUMENT, {"columnNameOfCorruptRecord": _CORRUPT}))
    ok = is_one_object(F.col(doc_col)) & F.col(f"_doc.{_CORRUPT}").isNull()
    rs = parsed.filter(ok).select(F.explode("_doc.resourceSpans").alias("rs"))
    res = rs.select(key_values_to_map("rs.resource.attributes").alias("ResourceAttributes"), F.explode("rs.scopeSpans").alias("ss"))
    spans = res.select("ResourceAttributes", F.explode("ss.spans").alias("s"))
    start = F.col("s.startTimeUnixNano").try_cast("long")
    end = F.col("s.endTimeUnixNano").try_cast("long")
    no_id = (F.coalesce(F.col("s.traceId"), F.lit("")) == "") | (F.coalesce(F.col("s.spanId"), F.lit("")) == "")
    return spans.select(
        F.timestamp_micros(F.floor(start.cast("decimal(20,0)") / F.lit(1000)).cast("long")).alias("Timestamp"),
        start.alias("time_unix_nano"),
        F.coalesce(F.col("s.traceId"), F.lit("")).alias("TraceId"),
        F.coalesce(F.col("s.spanId"), F.lit("")).alias("SpanId"),
        F.coalesce(F.col("s.parentSpanId"), F.lit("")).alias("ParentSpanId"),
        F.coalesce(F.col("s.name"), F.lit("")).alias("SpanName"),
        _enum_name(F.coalesce(F.col("s.kind"), F.lit("0")), SPAN_KINDS).alias("SpanKind"),
        F.coalesce(F.element_at(F.col("ResourceAttributes"), F.lit("service.name")), F.lit("")).alias("ServiceName"),
        (end - start).alias("Duration"),
        _enum_name(F.coalesce(F.col("s.status.code"), F.lit("0")), STATUS_CODES).alias("StatusCode"),
        F.coalesce(F.col("s.status.message"), F.lit("")).alias("StatusMessage"),
        "ResourceAttributes",
        key_values_to_map("s.attributes").alias("SpanAttributes"),
        F.when(no_id, "no_id").when(start.isNull() | end.isNull(), "bad_time").alias("reject_reason"),
    )


def ingest_otlp_traces(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """The trace table's rows: Duration is end - start in nanoseconds, and no other transform is applied."""
    return trace_spans(docs, doc_col).where("reject_reason IS NULL").drop("reject_reason")
