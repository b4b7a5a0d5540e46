"""The OTLP log pipeline: routing, JSON lifting, flattening, map bodies and severity rules.

Every document here is made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.otlp_docs import document, record
from tidewatch.plans import logs
from tidewatch.sources.otlp import ingest_otlp_logs, rejected_documents, replay_records


def run(spark, records, **kw):
    docs = spark.createDataFrame([(document(records, **kw),)], "doc string")
    return sorted(ingest_otlp_logs(docs).collect(), key=lambda r: r.time_unix_nano)


def one(spark, rec, **kw):
    rows = run(spark, [rec], **kw)
    assert len(rows) == 1
    return rows[0]


def test_json_in_string_body_is_lifted_and_flattened(spark):
    r = one(spark, record('User logged in {"user": {"id": 7, "name": "ana"}, "ok": true, "ms": 151.0} done',
                          attributes={"prior": "kept"}))
    assert r.LogAttributes == {"prior": "kept", "user.id": "7", "user.name": "ana", "ok": "true", "ms": "151.0"}
    assert r.Body.startswith("User logged in")


def test_body_keys_win_over_attributes(spark):
    r = one(spark, record('got {"a":"new"}', attributes={"a": "old", "b": "stays"}))
    assert r.LogAttributes == {"a": "new", "b": "stays"}


@pytest.mark.parametrize("body", ['{"a":1} and {"b":2}', "plain text", "[1, 2, 3]", "{not json}", "} backwards {"])
def test_no_single_object_adds_nothing(spark, body):
    r = one(spark, record(body, attributes={"x": "1"}))
    assert r.LogAttributes == {"x": "1"}


def test_nested_arrays_get_indexed_keys(spark):
    r = one(spark, record('{"a":{"b":[true,{"c":2}]}}'))
    assert r.LogAttributes == {"a.b.0": "true", "a.b.1.c": "2"}


def test_deep_bodies_nested_attributes_and_repeated_keys(spark):
    deep = '{"a":' * 12 + "1.5" + "}" * 12
    r = one(spark, record(f"deep {deep}", attributes={"u": {"id": 7, "tags": {"x": True}}, "plain": "p"}))
    assert r.LogAttributes == {".".join("a" * 12): "1.5", "u.id": "7", "u.tags.x": "true", "plain": "p"}
    assert one(spark, record('twice {"a":1,"a":2}')).LogAttributes == {"a": "2"}


def test_documents_with_trailing_text_are_rejected(spark):
    good = document([record("fine")])
    # Text after the document, made up for the test.
    docs = spark.createDataFrame([(good,), (f"{good} junk",), (good + good,), (None,)], "doc string")
    assert ingest_otlp_logs(docs).count() == 1
    assert rejected_documents(docs).count() == 3


def test_map_body_merges_after_flattening(spark):
    r = one(spark, record({"event": "order.fill", "qty": "2622", "sym": "ABCUSDT"}, attributes={"event": "old"}))
    assert r.LogAttributes == {"event": "order.fill", "qty": "2622", "sym": "ABCUSDT"}
    assert (r.SeverityText, r.SeverityNumber) == ("info", 9)


@pytest.mark.parametrize(
    "body, expected",
    [
        ("alert: hot wallet low", ("fatal", 21)),
        ("CRIT disk", ("fatal", 21)),
        ("emergency stop", ("fatal", 21)),
        ("fatal then error", ("fatal", 21)),
        ("Error talking to db", ("error", 17)),
        ("ERR broker", ("error", 17)),
        ("user interrupt", ("error", 17)),
        ("INFO retry after error", ("error", 17)),
        ("WARN then FATAL", ("warn", 13)),
        ("notice: reloaded", ("warn", 13)),
        ("debug dump", ("debug", 5)),
        ("DBUG x", ("debug", 5)),
        ("span trace id", ("trace", 1)),
        ("all good", ("info", 9)),
        ("x" * 251 + "fatal", ("fatal", 21)),
        ("x" * 252 + "fatal", ("info", 9)),
    ],
)
def test_severity_inferred_from_leftmost_keyword(spark, body, expected):
    r = one(spark, record(body))
    assert (r.SeverityText, r.SeverityNumber) == expected


def test_half_set_severity_is_not_completed(spark):
    rows = run(spark, [record("error here", 0, severity_text="Info"), record("error here", 1, severity_number=13)])
    assert [(r.SeverityText, r.SeverityNumber) for r in rows] == [("info", 0), ("", 13)]


@pytest.mark.parametrize("camel", [False, True])
def test_severity_text_is_lower_cased_in_either_spelling(spark, camel):
    names = ["WARNING", "Critical", "ERROR", "Info", "dEbUg", "TRACE", "fatal", "Notice"]
    rows = run(spark, [record("msg", i, severity_text=t, severity_number=9, camel=camel) for i, t in enumerate(names)])
    assert [r.SeverityText for r in rows] == [t.lower() for t in names]


def test_replay_records_are_routed_untransformed(spark):
    recs = [
        record("rrweb snapshot error", 0, attributes={"rr-web.event": ""}, severity_text="INFO"),
        record('body {"rr-web.event": "x"}', 1),
    ]
    docs = spark.createDataFrame([(document(recs),)], "doc string")
    logs = ingest_otlp_logs(docs).collect()
    replay = replay_records(docs).collect()
    assert [r.time_unix_nano for r in logs] == [int(recs[1]["timeUnixNano"])]
    assert len(replay) == 1
    assert (replay[0].SeverityText, replay[0].SeverityNumber) == ("INFO", 0)
    assert replay[0].LogAttributes == {"rr-web.event": ""}


def test_columns_from_envelope(spark):
    r = one(spark, record("hello", 5, trace_id="abc", span_id="def"), service="wallet", resource={"deployment.environment": "prod"})
    assert r.ServiceName == "wallet"
    assert r.ResourceAttributes == {"service.name": "wallet", "deployment.environment": "prod"}
    assert (r.TraceId, r.SpanId) == ("abc", "def")
    assert r.time_unix_nano == 1_901_999_580_000_000_005


def test_pretty_printed_and_truncated_documents(spark):
    good = document([record("fine")], indent=2)
    # Deliberately truncated document, made up for the test.
    bad = document([record("cut")])[:-7]
    docs = spark.createDataFrame([(good,), (bad,)], "doc string")
    assert ingest_otlp_logs(docs).count() == 1
    assert rejected_documents(docs).count() == 1


_KEYWORDS = [("alert", "fatal", 21), ("crit", "fatal", 21), ("emerg", "fatal", 21), ("fatal", "fatal", 21),
             ("error", "error", 17), ("err", "error", 17), ("warn", "warn", 13), ("notice", "warn", 13),
             ("debug", "debug", 5), ("dbug", "debug", 5), ("trace", "trace", 1)]


def _text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, (dict, list)):
        return None
    return None if v is None else str(v)


def _tagged(v):
    for k in ("stringValue", "boolValue", "intValue", "doubleValue"):
        if k in v:
            x = v[k]
            return ("true" if x else "false") if k == "boolValue" else str(x)
    return None


def _flatten(prefix, v, out):
    if isinstance(v, dict):
        for k, x in v.items():
            _flatten(f"{prefix}.{k}" if prefix else k, x, out)
    elif isinstance(v, list):
        for i, x in enumerate(v):
            _flatten(f"{prefix}.{i}", x, out)
    else:
        out[prefix] = _text(v)


def python_pipeline(doc_text):
    """A second, plain-Python reading of the log pipeline, used to cross-check Spark."""
    import json

    try:
        doc = json.loads(doc_text)
    except ValueError:
        return []
    rows = []
    for rl in doc.get("resourceLogs") or []:
        res = {a["key"]: _tagged(a["value"]) for a in (rl.get("resource") or {}).get("attributes") or []}
        for sl in rl.get("scopeLogs") or []:
            for r in sl.get("logRecords") or []:
                attrs_list = r.get("attributes") or []
                if any(a["key"] == "rr-web.event" for a in attrs_list):
                    continue
                body = r.get("body") or {}
                merged = {a["key"]: _tagged(a["value"]) for a in attrs_list}
                sbody = body.get("stringValue")
                if sbody is not None and "{" in sbody and "}" in sbody:
                    span = sbody[sbody.find("{"): sbody.rfind("}") + 1]
                    try:
                        obj = json.loads(span)
                    except ValueError:
                        obj = None
                    if isinstance(obj, dict):
                        merged.update(obj)
                flat = {}
                for k, v in merged.items():
                    _flatten(k, v, flat) if isinstance(v, (dict, list)) else flat.__setitem__(k, v if isinstance(v, str) or v is None else _text(v))
                if "kvlistValue" in body:
                    for e in body["kvlistValue"].get("values") or []:
                        flat[e["key"]] = _tagged(e["value"])
                text = r.get("severity_text", r.get("severityText")) or ""
                number = int(r.get("severity_number", r.get("severityNumber")) or 0)
                if number == 0 and text == "":
                    head = (sbody or "")[:256].lower()
                    best = None
                    for word, t, n in _KEYWORDS:
                        pos = head.find(word)
                        if pos >= 0 and (best is None or pos < best[0]):
                            best = (pos, t, n)
                    text, number = (best[1], best[2]) if best else ("info", 9)
                rows.append((int(r["timeUnixNano"]), r.get("traceId") or "", r.get("spanId") or "", text.lower(), number,
                             res.get("service.name") or "", sbody, tuple(sorted(res.items())), tuple(sorted(flat.items()))))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_matches_python_reading(spark, data_root, folder):
    from tidewatch.sources.tables import read_table

    docs = read_table(spark, f"{data_root}/{folder}", "otel_log_docs")
    want = sorted((r for d in docs.select("doc").collect() for r in python_pipeline(d.doc)), key=repr)
    got = sorted(
        ((r.time_unix_nano, r.TraceId, r.SpanId, r.SeverityText, r.SeverityNumber, r.ServiceName,
          r.Body if not (r.Body or "").startswith('{"kvlistValue"') else None,
          tuple(sorted(r.ResourceAttributes.items())), tuple(sorted(r.LogAttributes.items())))
         for r in ingest_otlp_logs(docs).collect()),
        key=repr,
    )
    assert len(got) == len(want)
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:3]
    assert ingest_otlp_logs(docs).where("unix_micros(Timestamp) != time_unix_nano div 1000").count() == 0


def test_log_searches_and_listings_match_python_reading(spark, sf001):
    import datetime as dt
    from collections import Counter

    from tidewatch.plans import logs as jobs
    from tidewatch.sources.tables import read_table

    docs = read_table(spark, sf001, "otel_log_docs")
    rows = [r for d in docs.select("doc").collect() for r in python_pipeline(d.doc)]
    # (nanos, trace, span, sev_text, sev_number, service, string body, resource, attributes)

    def body_of(r):
        return r[6]

    want_text = sorted(
        (r[0], r[5], r[3], body_of(r), r[1]) for r in rows
        if body_of(r) and "mismatch" in body_of(r).lower()
        and ("ledger" in body_of(r).lower() or "fatal" in body_of(r).lower()) and "retry after" not in body_of(r).lower()
    )
    got_text = sorted(tuple(r) for r in jobs.search_log_text(spark, sf001).collect())
    assert got_text == want_text

    def prop(r):
        a = dict(r[8])
        try:
            lat = float(a.get("latency_ms"))
        except (TypeError, ValueError):
            return None
        if "err" in r[3].lower() and a.get("user.tier") == "vip" and 100 <= lat <= 500 and r[5] != "notifier":
            return (r[0], r[5], r[3], lat, a.get("user.id"))
        return None

    want_props = sorted(p for p in map(prop, rows) if p)
    assert sorted(tuple(r) for r in jobs.search_log_properties(spark, sf001).collect()) == want_props

    warn = {"warn", "warning", "notice", "error", "err", "critical", "crit", "fatal", "alert", "emerg"}
    counts = Counter(
        (r[5], dt.datetime.fromtimestamp(r[0] // 1_000_000_000 // 3600 * 3600, dt.timezone.utc).replace(tzinfo=None))
        for r in rows if r[4] >= 13 or r[3] in warn
    )
    want_warn = sorted((s, h, n) for (s, h), n in counts.items() if n > 10)
    assert sorted(tuple(r) for r in jobs.system_warnings(spark, sf001).collect()) == want_warn

    listing = sorted(jobs.default_log_view(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in listing] == list(range(1, len(rows) + 1))
    keys = [(-r[0], r[5], r[6] or "", r[3]) for r in rows]
    assert [(r.ServiceName, r.SeverityText) for r in listing] == [(k[1], k[3]) for k in sorted(keys)]


def _replay_trace_ids(doc_texts):
    import json

    ids = set()
    for text in doc_texts:
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        for rl in doc.get("resourceLogs") or []:
            for sl in rl.get("scopeLogs") or []:
                for r in sl.get("logRecords") or []:
                    if any(a["key"] == "rr-web.event" for a in r.get("attributes") or []) and r.get("traceId"):
                        ids.add(r["traceId"])
    return ids


def test_correlations_match_python_and_duckdb(spark, sf001):
    import datetime as dt
    from collections import Counter

    from tests.duck import connect, mismatches, normalized
    from tidewatch.plans import logs as jobs
    from tidewatch.plans import telemetry
    from tidewatch.sources.tables import read_table

    texts = [d.doc for d in read_table(spark, sf001, "otel_log_docs").select("doc").collect()]
    replay = _replay_trace_ids(texts)
    con = connect(sf001)
    spans = con.execute("SELECT TraceId, SpanId, ServiceName, SpanName FROM otel_spans").fetchall()
    want_sessions = normalized([(t, s, svc, name, t in replay) for t, s, svc, name in spans])
    assert normalized(jobs.correlate_sessions(spark, sf001).collect()) == want_sessions
    assert any(m for *_, m in want_sessions)

    rows = [r for t in texts for r in python_pipeline(t)]

    def hour(nanos):
        return dt.datetime.fromtimestamp(nanos // 1_000_000_000 // 3600 * 3600, dt.timezone.utc).replace(tzinfo=None)

    logs_side = Counter()
    errors = Counter()
    for r in rows:
        key = (r[5], hour(r[0]))
        logs_side[key] += 0
        errors[key] += 1 if r[4] >= 17 else 0
    cpu = {
        (svc, h.replace(tzinfo=None) if h.tzinfo is None else h.astimezone(dt.timezone.utc).replace(tzinfo=None)): v
        for svc, h, v in con.execute(
            "SELECT ServiceName, date_trunc('hour', TimeUnix), avg(Value) FROM (SELECT * FROM metric_points "
            "WHERE MetricType = 'gauge' AND MetricName = 'system.cpu.utilization' "
            "QUALIFY row_number() OVER (PARTITION BY MetricName, ServiceName, list_sort(map_entries(ResourceAttributes))::VARCHAR, "
            "list_sort(map_entries(Attributes))::VARCHAR, TimeUnix, MetricType) = 1) GROUP BY 1, 2"
        ).fetchall()
    }
    keys = set(logs_side) | set(cpu)
    want = normalized([(s, h, errors[(s, h)] if (s, h) in logs_side else None, cpu.get((s, h))) for s, h in keys])
    got = normalized(telemetry.correlate_metrics(spark, sf001).collect())
    assert not mismatches(got, want)


def test_export_writes_ordered_part_files(spark, tmp_path, monkeypatch):
    rows = spark.range(500).selectExpr("499 - id AS seq_no", "499 - id AS n")
    monkeypatch.setattr(logs, "log_attribute_query", lambda spark, data_dir: rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        logs.export_attribute_query(spark, "", str(tmp_path / "out"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert len(parts) > 1
    assert [int(line) for part in parts for line in part.read_text().split()] == list(range(500))
