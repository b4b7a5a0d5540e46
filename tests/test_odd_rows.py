"""Single odd rows that once gave wrong values or ended a job; the rows are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from tidewatch.plans.books import thin
from tidewatch.sources.otlp import ingest_otlp_traces
from tidewatch.sources.scrape import _unescape


def test_span_times_are_exact_and_unknown_kinds_stay(spark):
    start = 1770000000123457999
    span = {"traceId": "t", "spanId": "s", "name": "n", "kind": "9", "startTimeUnixNano": str(start), "endTimeUnixNano": str(start + 5)}
    doc = json.dumps({"resourceSpans": [{"resource": {"attributes": []}, "scopeSpans": [{"spans": [span]}]}]})
    row = ingest_otlp_traces(spark.createDataFrame([(doc,)], "doc string")).select(F.unix_micros("Timestamp").alias("t"), "SpanKind").first()
    assert tuple(row) == (start // 1000, "9")


def test_escaped_backslash_before_n_stays(spark):
    row = spark.createDataFrame([(r'C:\\new \"x\" \n',)], "v string").select(_unescape(F.col("v"))).first()
    assert row[0] == 'C:\\new "x" \n'


def test_snapshot_with_an_empty_side_is_kept(spark):
    level = "array<struct<price: double, qty: double>>"
    book = spark.createDataFrame([(datetime(2026, 2, 1), "ZEPUSDT", 1, [], [(2.0, 1.0)], "snapshot", "")],
                                 f"event_time timestamp, symbol string, seq long, bids {level}, asks {level}, update_type string, metadata string")
    assert thin(book).count() == 1


def test_long_and_repeated_parts_do_not_overflow_patterns(spark):
    from tidewatch.functions.text import redact, statement_shape
    from tidewatch.sources.scrape import ingest_scraped_metrics

    n = 50_000
    texts = {"a@" + "b." * n + "com": "[email]", "1" * n: "[phone]", "x" * n: "x" * n, "me@b.co, you@c.org": "[email], [email]"}
    for text, clean in texts.items():
        (row,) = spark.createDataFrame([(text,)], "t string").select(redact(F.col("t"))[0].alias("c")).collect()
        assert row.c == clean
    shapes = {"SELECT '" + "a''" * n + "' , 12": "SELECT ? , ?", "f('a''b', 'c": "f(?, 'c", "'abc''": "?'"}
    for text, shape in shapes.items():
        (row,) = spark.createDataFrame([(text,)], "t string").select(statement_shape(F.col("t")).alias("s")).collect()
        assert row.s == shape
    lines = spark.createDataFrame([('m{a="1",a="2",b="' + 'x\\"' * n + '"} 3',)], "line string").withColumn("scraped_at", F.lit(None).cast("timestamp"))
    (row,) = ingest_scraped_metrics(lines).collect()
    assert row.labels == {"a": "2", "b": 'x"' * n} and row.value == 3


def test_numbers_stay_as_written_at_every_depth(spark):
    from tests.otlp_docs import document, record
    from tidewatch.sources.otlp import ingest_otlp_logs

    numbers = ["0.0005", "12345678.9", "1e3", "-0", "1.50", "12345678901234567890123", "7"]
    for depth in (1, 2, 3, 4, 6):
        inner = ",".join(f'"k{i}":{x}' for i, x in enumerate(numbers)) + ',"s":"1.0 and 2"'
        body = 'n {"a":' * 1 + '{"a":' * (depth - 1) + "{" + inner + "}" + "}" * depth
        (row,) = ingest_otlp_logs(spark.createDataFrame([(document([record(body)]),)], "doc string")).collect()
        prefix = "a." * depth
        assert row.LogAttributes == {f"{prefix}k{i}": x for i, x in enumerate(numbers)} | {f"{prefix}s": "1.0 and 2"}


def test_nested_values_of_a_map_body_are_plain_json(spark):
    from tests.otlp_docs import document, record
    from tidewatch.sources.otlp import ingest_otlp_logs

    (row,) = ingest_otlp_logs(spark.createDataFrame([(document([record({"a": {"b": "x", "c": {"d": True}}, "e": "f"})]),)], "doc string")).collect()
    assert row.LogAttributes == {"a": '{"b":"x","c":{"d":true}}', "e": "f"}
