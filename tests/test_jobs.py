"""Jobs without reference SQL: brute-force replays, boundary vectors and laws.

Rows built inline are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tidewatch.plans import accounts, books, scoring, social
from tidewatch.sources.tables import read_table


def _replay(updates, depth=10):
    out = {}
    state = {}
    for u in sorted(updates, key=lambda r: (r.symbol, r.event_time, r.seq)):
        b, a = state.setdefault(u.symbol, ({}, {}))
        if u.update_type == "snapshot":
            b.clear()
            a.clear()
        for book, levels in ((b, u.bids or []), (a, u.asks or [])):
            for lv in levels:
                if lv.qty > 0:
                    book[lv.price] = lv.qty
                else:
                    book.pop(lv.price, None)
        out[u.seq] = (
            [(p, b[p]) for p in sorted(b, reverse=True)[:depth]],
            [(p, a[p]) for p in sorted(a)[:depth]],
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_book_equals_sequential_replay(spark, data_root, folder):
    src = read_table(spark, f"{data_root}/{folder}", "book_updates")
    want = _replay(src.filter(F.col("update_type").isin("snapshot", "delta")).collect())
    got = {r.seq: ([(l.price, l.qty) for l in r.bids], [(l.price, l.qty) for l in r.asks]) for r in books.rebuild(src).collect()}
    assert got == want


def test_rebuild_book_delete_reveals_next_level(spark):
    lv = "array<struct<price:double,qty:double>>"
    t = dt.datetime(2026, 2, 1)
    rows = [
        (t, "AAAUSDT", 1, [(10.0, 1.0), (9.0, 1.0), (8.0, 1.0)], [], "snapshot"),
        (t + dt.timedelta(seconds=1), "AAAUSDT", 2, [(10.0, 0.0)], [], "delta"),
    ]
    df = spark.createDataFrame(rows, f"event_time timestamp, symbol string, seq bigint, bids {lv}, asks {lv}, update_type string")
    got = {r.seq: [l.price for l in r.bids] for r in books.rebuild(df, depth=2).collect()}
    assert got == {1: [10.0, 9.0], 2: [9.0, 8.0]}


def _py_redact(text):
    masks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "[email]"),
        (r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", "[ip]"),
        (r"\+?\d(?:[ -]*\d){8,}", "[phone]"),
        (r"@[^\W]+", "[user]"),
    ]
    n = 0
    for pat, rep in masks:
        text, k = re.subn(pat, rep, text, flags=re.ASCII if rep != "[user]" else 0)
        n += k
    return " ".join(text.split()), n


def test_redaction_matches_python_regex_and_is_idempotent(spark, sf001):
    out = social.redact_posts(spark, sf001)
    raw = read_table(spark, sf001, "sentiment_messages").dropDuplicates(["kafka_offset"]).select(
        "kafka_offset", F.from_json("value", "post_id string, text string").alias("j")
    ).filter(F.col("j.text").isNotNull())
    texts = {r.kafka_offset: r.j.text for r in raw.collect()}
    got = {r.kafka_offset: (r.clean_text, r.n_masked) for r in out.collect()}
    assert any(n > 0 for _, n in got.values())
    for off, (clean, n) in got.items():
        assert (clean, n) == _py_redact(texts[off])
        again, n2 = _py_redact(clean)
        assert (again, n2) == (clean, 0)


def test_redaction_examples(spark):
    # Made-up post text with fake contact details.
    df = spark.createDataFrame([(1, '{"post_id": "p1", "text": "mail  a.b+c@ex.co.uk, call +84 912 345 678 from 10.0.0.1 cc @whale_01 "}')],
                               "kafka_offset bigint, value string")
    r = social.redacted(df).first()
    assert r.clean_text == "mail [email], call [phone] from [ip] cc [user]"
    assert r.n_masked == 4


def test_negative_buzz_spike_vectors(spark):
    t = dt.datetime(2026, 2, 1)
    half = dt.timedelta(minutes=30)
    rows = [("AAA", t, 10), ("AAA", t + half, 30), ("BBB", t, 10), ("BBB", t + half, 31), ("CCC", t, 0), ("CCC", t + half, 50),
            ("DDD", t, 10), ("DDD", t + 2 * half + half, 99)]
    df = spark.createDataFrame(rows, "token_symbol string, bucket timestamp, neg_buzz bigint")
    got = [(r.token_symbol, r.previous_neg_buzz, r.neg_buzz) for r in social.buzz_spikes(df).collect()]
    assert got == [("BBB", 10, 31)]


def test_new_ip_withdrawal_window_boundaries(spark):
    t = dt.datetime(2026, 2, 1, 12)
    logins = spark.createDataFrame(
        [(1, t - dt.timedelta(days=1), 7, "1.1.1.1", "ua"), (2, t, 7, " 2.2.2.2 ", "ua"), (3, t, 8, "3.3.3.3", "ua")],
        "event_id bigint, event_time timestamp, user_id bigint, ip string, user_agent string",
    )
    transfers = spark.createDataFrame(
        [
            (10, t + dt.timedelta(minutes=59, seconds=59), 7, "withdrawal", "USDT", 5000.0, "backend"),
            (11, t + dt.timedelta(hours=1), 7, " Withdraw ", "USDT", 5000.0, "backend"),
            (12, t + dt.timedelta(minutes=5), 7, "withdrawal", "USDT", 999.0, "backend"),
            (13, t + dt.timedelta(minutes=5), 8, "withdrawal", "USDT", 5000.0, "backend"),
        ],
        "event_id bigint, event_time timestamp, user_id bigint, kind string, asset string, amount double, origin string",
    )
    got = [(r.login_event_id, r.withdrawal_event_id, r.ip) for r in accounts.new_ip_large_withdrawals(logins, transfers).collect()]
    assert got == [(2, 10, "2.2.2.2")]


def test_sample_is_repeatable_and_split_independent(spark, sf001):
    posts = social.distinct_posts(spark, sf001)
    whole = {r.post_id for r in social.hash_sample(posts, "post_id", 0.1).collect()}
    parts = set()
    for piece in posts.randomSplit([0.3, 0.7], seed=3):
        parts |= {r.post_id for r in social.hash_sample(piece, "post_id", 0.1).collect()}
    assert whole == parts
    n = posts.count()
    assert abs(len(whole) - 0.1 * n) < 0.3 * 0.1 * n


def test_scorer_holdout_accuracy(spark, sf001):
    posts = social.distinct_posts(spark, sf001)
    model = scoring.train_scorer(posts.filter(~scoring.is_holdout("post_id")))
    held = scoring.apply_scorer(model, posts.filter(scoring.is_holdout("post_id") & F.col("sentiment_label").isin("NEG", "NEU", "POS")))
    acc = held.agg(F.avg((F.col("label") == F.col("sentiment_label")).cast("double"))).first()[0]
    assert acc >= 0.7
    out = scoring.score_sentiment(spark, sf001)
    again = scoring.score_sentiment(spark, sf001)
    assert sorted((r.post_id, r.label) for r in out.collect()) == sorted((r.post_id, r.label) for r in again.collect())
    assert out.filter(((F.col("label") == "NEG") & (F.col("score") >= 0)) | ((F.col("label") == "POS") & (F.col("score") <= 0))).count() == 0
    assert out.count() == posts.count()


def test_round_trips_match_brute_force(spark):
    import random

    from tidewatch.plans.market import round_trips

    rng = random.Random(11)
    t0 = dt.datetime(2026, 2, 1)
    legs, orders = [], []
    for i in range(600):
        user = 1 if rng.random() < 0.7 else rng.randint(2, 4)
        order_id = 10_000 + i
        q = rng.choice([1.0, 1.005, 0.995, 1.0101, 2.0, 0.0, 1.0 * (1 + rng.random() / 50)])
        side = rng.choice(["BUY", "SELL", " buy ", "x"])
        legs.append((t0 + dt.timedelta(seconds=rng.randint(0, 3600)), "AAAUSDT", i // 2, 1.0, q, side, i % 2 == 0, order_id, None))
        orders.append((t0, user, order_id, "AAAUSDT", "BUY", "LIMIT", 1.0, 1.0, 0.0, "NEW", None))
    trades = spark.createDataFrame(legs, "event_time timestamp, symbol string, trade_id bigint, price double, quantity double, side string, taker boolean, order_id bigint, metadata string")
    uo = spark.createDataFrame(orders, "event_time timestamp, user_id bigint, order_id bigint, symbol string, side string, type string, price double, quantity double, filled_quantity double, status string, metadata string")
    got = sorted((r.buy_order_id, r.sell_order_id) for r in round_trips(trades, uo).collect())
    owner = {o[2]: o[1] for o in orders}
    norm = [(t, s.strip().upper(), q, tid, oid) for t, _, tid, _, q, s, _, oid, _ in legs]
    want = sorted(
        (b[4], s[4]) for b in norm for s in norm
        if b[1] == "BUY" and s[1] == "SELL" and owner[b[4]] == owner[s[4]] and b[3] != s[3]
        and abs((s[0] - b[0]).total_seconds()) <= 300 and abs(b[2] - s[2]) <= 0.01 * max(b[2], s[2])
    )
    assert got == want and len(want) > 10


def test_latest_by_key_and_event_kinds(spark, sf001):
    from tidewatch.operators.latest import latest_by_key
    from tidewatch.sources.orders import classify_order_events, decode_order_messages

    uo = read_table(spark, sf001, "user_orders")
    latest = latest_by_key(uo, ["order_id"], ["event_time", "filled_quantity"])
    assert latest.count() == uo.select("order_id").distinct().count()
    best = {r.order_id: (r.event_time, r.filled_quantity) for r in latest.collect()}
    for r in uo.collect():
        assert (r.event_time, r.filled_quantity) <= best[r.order_id]
    decoded = decode_order_messages(read_table(spark, sf001, "order_messages")).filter("reject_reason IS NULL")
    kinds = classify_order_events(decoded)
    assert kinds.filter("(topic LIKE '%create%') != (event_kind = 'create')").count() == 0
    by_fields = classify_order_events(decoded.withColumn("_t", F.col("topic")).drop("topic"))
    agree = by_fields.join(kinds.select(F.col("topic").alias("_t"), "kafka_offset", "kafka_partition", F.col("event_kind").alias("k2")),
                           ["_t", "kafka_offset", "kafka_partition"])
    assert agree.filter("event_kind != k2").count() == 0
