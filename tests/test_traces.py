"""Span trees with cycles, calls between services, own times and session timelines, on made-up spans and against plain Python."""

from __future__ import annotations

import random

from tidewatch.plans import telemetry
from tidewatch.plans.logs import session_timeline
from tidewatch.sources.tables import read_table

SPANS = "TraceId string, SpanId string, ParentSpanId string, time_unix_nano long, Duration long, ServiceName string, SpanName string, StatusCode string"


def _frame(spark, edges):
    return spark.createDataFrame([("t", n, p, 0, 1, "", "", "") for n, p in edges.items()], SPANS)


def _trees(spark, edges):
    return {r.SpanId: (r.parent_exists, r.depth, r.root_span_id) for r in telemetry.trace_trees(_frame(spark, edges)).collect()}


def test_cycles_become_roots_and_spans_below_them_do_not(spark):
    edges = {"r": "", "x": "r", "a": "b", "b": "c", "c": "a", "self": "self", "d": "b", "e": "d", "f": "e", "g": "self", "lost": "gone"}
    found = _trees(spark, edges)
    assert all(found[n] == (False, 0, n) for n in ("r", "a", "b", "c", "self", "lost"))
    assert found["x"] == (True, 1, "r") and found["g"] == (True, 1, "self")
    assert [found[n] for n in "def"] == [(True, 1, "b"), (True, 2, "b"), (True, 3, "b")]


def test_random_forests_and_a_long_chain(spark):
    draw = random.Random(4)
    edges = {str(i): "" if i % 40 == 0 else str(draw.randrange(i)) for i in range(300)} | {f"c{i}": f"c{i - 1}" if i else "" for i in range(70)}

    def up(n):
        depth = 0
        while edges[n]:
            n, depth = edges[n], depth + 1
        return depth, n

    assert _trees(spark, edges) == {n: (bool(edges[n]), *up(n)) for n in edges}


def test_own_time_is_what_no_child_covers(spark):
    draw = random.Random(6)
    rows = [("t", "p", "", 0, 10, "A", "p", "")] + [("t", f"c{i}", "p", a, b - a, "B", "c", "") for i, (a, b) in enumerate([(2, 5), (4, 6), (9, 15)])]
    rows += [("u", "p", "", 100, 1000, "A", "p", "")] + [("u", f"c{i}", "p", draw.randrange(50, 1200), draw.randrange(60), "B", "c", "") for i in range(60)]
    want = {}
    for trace, span, _, start, duration, *_ in rows:
        busy = {t for r in rows if r[0] == trace and r[2] == span for t in range(r[3], r[3] + r[4])}
        want[trace, span] = sum(t not in busy for t in range(start, start + duration))
    for at_once in (7, 10_000):
        assert {(r.TraceId, r.SpanId): r.self_ns for r in telemetry.self_times(spark.createDataFrame(rows, SPANS), at_once).collect()} == want
    assert want["t", "p"] == 5


def test_service_map_equals_plain_python(spark, sf001):
    spans = {(r.TraceId, r.SpanId): r for r in read_table(spark, sf001, "otel_spans").collect()}
    calls = {}
    for r in spans.values():
        parent = spans.get((r.TraceId, r.ParentSpanId))
        if parent and parent.ServiceName != r.ServiceName:
            calls.setdefault((parent.ServiceName, r.ServiceName), []).append(r)
    found = telemetry.service_map(spark, sf001).collect()
    assert len(found) == len(calls) > 0
    for r in found:
        own = calls[r.caller, r.callee]
        assert (r.calls, r.errors) == (len(own), sum(s.StatusCode == "STATUS_CODE_ERROR" for s in own))
        ms = sorted(s.Duration / 1e6 for s in own)
        at = 0.95 * (len(ms) - 1)
        assert abs(r.avg_ms - sum(ms) / len(ms)) < 1e-6
        assert abs(r.p95_ms - (ms[int(at)] + (at % 1) * (ms[min(int(at) + 1, len(ms) - 1)] - ms[int(at)]))) < 1e-6


def test_timeline_of_replayed_traces_only(spark):
    log = "TraceId string, time_unix_nano long, SpanId string, ServiceName string, SeverityText string, Body string"
    replay = spark.createDataFrame([("a", 5, "", "web", "", "r"), ("a", 5, "", "web", "", "r"), ("b", 1, "", "web", "", "alone"), ("", 1, "", "web", "", "none")], log)
    logs = spark.createDataFrame([("a", 9, "", "api", "info", "late"), ("a", 2, "", "api", "info", "early"), ("c", 2, "", "api", "info", "other"), ("", 2, "", "", "", "")], log)
    spans = spark.createDataFrame([("a", "s", "", 5, 1, "api", "GET", "OK")], SPANS)
    found = sorted((r.TraceId, r.position, r.kind, r.label) for r in session_timeline(replay, logs, spans).collect())
    assert found == [("a", 1, "log", "early"), ("a", 2, "replay", "r"), ("a", 2, "replay", "r"), ("a", 2, "span", "GET"), ("a", 5, "log", "late"), ("b", 1, "replay", "alone")]
