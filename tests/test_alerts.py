"""Alert jobs: stable ids, rerun safety, incident folding, and error bounds of the approximate queries."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import alerts, risk, telemetry
from tidewatch.session import scratch_path


@pytest.fixture(scope="module")
def union(spark, sf001):
    from tidewatch.session import checkpoint_root

    checkpoint_root(spark)
    return alerts.union_alerts(spark, sf001).checkpoint()


def test_union_alerts_one_row_per_key_with_stable_ids(spark, union):
    rows = union.collect()
    keys = [(r.rule, r.entity_type, r.entity_id, r.window_start) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r.rule for r in rows} >= {"new_ip_withdrawal", "negative_buzz_spike", "self_match", "system_warning", "aggressive_cancels"}
    ids = {r.alert_id for r in rows}
    assert len(ids) == len(rows) and all(len(i) == 64 for i in ids)
    same = alerts.merge_alerts(union.select("rule", "entity_type", "entity_id", "window_start", "value"))
    assert {r.alert_id for r in same.collect()} == ids


def test_suppress_matches_sequential_folding(spark, union):
    got = {(r.rule, r.entity_type, r.entity_id, r.incident_no): (r.first_window, r.last_window, r.repeats, r.escalated, r.max_value)
           for r in alerts.incidents(union).collect()}
    groups = {}
    for r in union.collect():
        groups.setdefault((r.rule, r.entity_type, r.entity_id), []).append((r.window_start, r.value))
    want = {}
    for key, items in groups.items():
        items.sort()
        n, cur = 0, None
        for t, v in items:
            if cur is None or (t - cur[1]).total_seconds() > 3600:
                if cur:
                    want[(*key, n)] = (cur[0], cur[1], cur[2], cur[2] >= 3, cur[3])
                n += 1
                cur = [t, t, 0, v]
            cur[1], cur[2], cur[3] = t, cur[2] + 1, max(cur[3], v)
        want[(*key, n)] = (cur[0], cur[1], cur[2], cur[2] >= 3, cur[3])
    assert got == want


def test_scheduled_alerts_rerun_adds_nothing(spark, sf001):
    table = scratch_path(spark, "alerts-test")
    first = alerts.run_scheduled(spark, sf001, table, "2026-02-15 00:00:00").count()
    assert alerts.run_scheduled(spark, sf001, table, "2026-02-15 00:00:00").count() == 0
    later = alerts.run_scheduled(spark, sf001, table, "2026-02-20 00:00:00")
    assert later.filter(F.col("window_start") < F.lit("2026-02-14 23:00:00").cast("timestamp")).count() == 0
    total = spark.read.parquet(table).count()
    assert total == first + later.count()
    assert total == alerts.scheduled_findings(spark, sf001, "2026-02-20 00:00:00").count()


def test_approximate_distinct_traders_within_bound(spark, sf001):
    approx = risk.approx_distinct_traders(spark, sf001)
    exact = risk.order_events(spark, sf001, distinct=False).groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("userId").alias("exact"), F.count("*").alias("n")
    )
    for r in approx.join(exact, ["symbol", "day"]).collect():
        assert r.orders == r.n
        assert abs(r.approx_users - r.exact) <= 0.05 * r.exact


def test_approximate_latency_ranks_within_bound(spark, sf001):
    spans = telemetry.distinct_spans(spark.read.parquet(f"{sf001}/otel_spans.parquet"))
    approx = {r.ServiceName: r for r in telemetry.approx_latency(spans).collect()}
    values = {}
    for r in spans.select("ServiceName", (F.col("Duration") / F.lit(1e6)).alias("ms"), "TraceId").collect():
        values.setdefault(r.ServiceName, []).append((r.ms, r.TraceId))
    for svc, items in values.items():
        ms = sorted(v for v, _ in items)
        n = len(ms)
        a = approx[svc]
        assert a.requests == n
        for q, got in ((0.5, a.p50_ms), (0.95, a.p95_ms), (0.99, a.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ms) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
        exact_traces = len({t for _, t in items})
        assert abs(a.approx_traces - exact_traces) <= 0.05 * exact_traces


def test_non_log_alerts_match_reference_sql(spark, sf001, union):
    from tests.duck import connect, mismatches, normalized
    from tidewatch.sqlfiles import load_sql

    got = normalized(union.filter(F.col("rule") != "system_warning").collect())
    want = normalized(connect(sf001).execute(load_sql("order_and_market_alerts")).fetchall())
    assert len(got) > 0
    assert not mismatches(got, want)


def test_scheduled_non_log_alerts_match_reference_sql(spark, data_root):
    from tests.duck import connect, mismatches, normalized
    from tidewatch.sqlfiles import load_sql

    path = f"{data_root}/sf0.1"
    found = alerts.scheduled_findings(spark, path, "2026-02-20 00:00:00").filter(F.col("rule") != "system_warning")
    got = normalized(found.collect())
    want = normalized(connect(path).execute(load_sql("scheduled_order_and_buzz_alerts")).fetchall())
    assert len(got) > 0
    assert not mismatches(got, want)


def test_history_stores_one_payload_per_destination_once(spark):
    findings = spark.sql(
        "SELECT rule, 'user' AS entity_type, '7' AS entity_id, timestamp'2026-02-01' AS window_start, 1.0D AS value "
        "FROM VALUES ('self_match'), ('order_velocity') AS t(rule)"
    )
    history, stored = scratch_path(spark, "history-test"), scratch_path(spark, "outbox-test")
    rows = alerts.merge_alerts(findings)
    sent = {(r.alert_id, r.destination) for r in alerts.record_history(spark, rows, history, stored).collect()}
    assert sorted(d for _, d in sent) == ["chat:compliance", "webhook:surveillance", "webhook:surveillance"]
    assert alerts.record_history(spark, rows, history, stored).count() == 0
    assert sorted((r.alert_id, r.destination) for r in spark.read.parquet(stored).collect()) == sorted(sent)


def test_only_one_whole_json_object_is_a_message(spark):
    from tidewatch.functions.text import is_one_object

    # Corrupted messages, made up for the test.
    texts = ['{"a": 1}', ' \n{"a": {"b": [1]}} ', '{"a": 1, "a": 2}', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', "[{}]", '{"a": ', "", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").where(is_one_object(F.col("t"))).collect()
    assert sorted(r.i for r in got) == [0, 1, 2]
