"""Daily features and case files against plain Python over the same accepted rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from tidewatch.plans import accounts, alerts, frontend, market, risk, users
from tidewatch.sources.market import ingest_transfers
from tidewatch.sources.tables import read_table


def test_features_equal_plain_python(spark, sf0001):
    want = defaultdict(Counter)
    for r in risk.daily_user_risk_profile(spark, sf0001).collect():
        want[r.userId, r.day] += Counter(order_events=r.creates + r.cancels, notional=r.notional)
    for r in market.owned_legs(read_table(spark, sf0001, "trades"), read_table(spark, sf0001, "user_orders"), "inner").collect():
        want[r.user_id, r.event_time.date()]["fills"] += 1
    logins = {r.event_id: r for r in read_table(spark, sf0001, "logins").collect()}.values()
    seen = {(r.user_id, r.event_time.date(), r.ip.strip().lower()) for r in logins if (r.ip or "").strip()}
    for r in logins:
        want[r.user_id, r.event_time.date()]["logins"] += 1
    for user, day, _ in seen:
        want[user, day]["ips"] += 1
    for r in accounts.first_seen_ips(spark, sf0001).where("is_new").collect():
        want[r.user_id, r.first_seen.date()]["new_ips"] += 1
    for r in ingest_transfers(read_table(spark, sf0001, "transfers")).collect():
        want[r.user_id, r.event_time.date()]["deposited" if r.kind == "deposit" else "withdrawn"] += r.amount
    for r in frontend.actions(spark, sf0001).where("user_id IS NOT NULL").collect():
        want[r.user_id, r.event_time.date()] += Counter(actions=1, page_errors=r.event_type == "error")
    found = users.build_feature_store(spark, sf0001).collect()
    assert len(found) == len(want)
    for r in found:
        own = want[r.user_id, r.day]
        assert all(abs(r[c] - own[c]) < 1e-6 * max(1, own[c]) for c in (*users._COUNTS, *users._SUMS)), (r, own)
        assert r.available_at == dt.datetime.combine(r.day, dt.time()) + dt.timedelta(days=1)
        assert (r.cancel_ratio is None) == (r.order_events == 0)


def test_case_files_hold_whole_days_with_alerts_only(spark, sf0001):
    found = [r for r in alerts.union_alerts(spark, sf0001).collect() if r.entity_type == "user"]
    cases = {(int(r.entity_id), r.window_start.date()) for r in found}
    events = [tuple(r) for r in users.user_events(spark, sf0001).collect() if (r.user_id, r.event_time.date()) in cases]
    events += [(int(r.entity_id), r.window_start, "alert", r.rule, r.value) for r in found]
    times = defaultdict(list)
    for user, time, *_ in events:
        times[user, time.date()].append(time)
    want = Counter((u, t.date(), 1 + sum(x < t for x in times[u, t.date()]), t, *rest) for u, t, *rest in events)
    assert Counter(map(tuple, users.alert_case_files(spark, sf0001).collect())) == want and cases


def test_case_files_decode_each_order_once(spark, sf0001, monkeypatch):
    decoded, read = spark.sparkContext.accumulator(0), risk.read_table

    def counted(batches):
        for batch in batches:
            decoded.add(batch.num_rows)
            yield batch

    def read_counted(spark, data_dir, name):
        rows = read(spark, data_dir, name)
        return rows.mapInArrow(counted, rows.schema) if name == "order_messages" else rows

    monkeypatch.setattr(risk, "read_table", read_counted)
    assert users.alert_case_files(spark, sf0001).count()
    assert decoded.value == read(spark, sf0001, "order_messages").count()
