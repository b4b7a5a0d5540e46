"""The social pipeline, vectors of top posts, alerts with account data, token scores and the risk model."""

from __future__ import annotations

import math

from tidewatch.plans import alerts, risk, scoring, social, users
from tidewatch.session import scratch_path
from tidewatch.sources.tables import read_table


def test_social_pipeline_adds_each_post_once(spark, sf0001):
    path = scratch_path(spark, "social-test")
    first = {r.post_id: r for r in scoring.run_social_pipeline(spark, sf0001, path).collect()}
    assert scoring.run_social_pipeline(spark, sf0001, path).count() == len(first) == spark.read.json(f"{path}/topic").count()
    clean = {r.post_id: r.clean_text for r in social.redact_posts(spark, sf0001).collect()}
    top = {r.post_id for r in social.prioritize_posts(spark, sf0001).collect()}
    posts = {r.post_id: r for r in social.distinct_posts(spark, sf0001).collect()}
    assert first.keys() == posts.keys()
    for post_id, r in first.items():
        given = posts[post_id]
        assert r.text == clean.get(post_id, "") and r.tokens_count == len(r.text.split())
        assert bool(r.embedding) == (post_id in top)
        assert r.sentiment_label in ("negative", "neutral", "positive") and -1 <= r.sentiment_score <= 1
        if given.sentiment_label and abs(given.sentiment_score) <= 1:
            assert r.sentiment_score == given.sentiment_score and r.sentiment_label.startswith(given.sentiment_label.lower())


def test_top_posts_have_unit_vectors_in_the_side_table(spark, sf0001):
    found = scoring.embed_top_posts(spark, sf0001).collect()
    top = {r.post_id for r in social.prioritize_posts(spark, sf0001).collect()}
    assert {r.post_id for r in found if r.vec_id} == top and len({r.vec_id for r in found if r.vec_id}) == len(top)
    assert all(math.isclose(sum(x * x for x in r.embedding), 1, abs_tol=1e-5) for r in found if r.vec_id)


def test_alerts_keep_unknown_users(spark, sf0001):
    accounts = {str(r.user_id): r for r in read_table(spark, sf0001, "user_accounts").collect()}
    found, plain = alerts.enrich_alerts(spark, sf0001).collect(), alerts.union_alerts(spark, sf0001).collect()
    assert sorted(r.alert_id for r in found) == sorted(r.alert_id for r in plain)
    for r in found:
        account = accounts.get(r.entity_id) if r.entity_type == "user" else None
        assert (r.name, r.segment, r.balance) == ((account.name, account.segment, account.balance) if account else (None, None, None))


def test_token_score_of_made_up_days(spark):
    trades = spark.createDataFrame([("2026-02-01 10:00:00", "AUSDT", i, p, 1.0, True, i) for i, p in enumerate([100.0, 110.0])],
                                   "event_time string, symbol string, trade_id long, price double, quantity double, taker boolean, order_id long").selectExpr("* EXCEPT (event_time)", "timestamp(event_time) AS event_time")
    posts = spark.createDataFrame([("A", "NEG", -0.5, 3), ("A", "POS", 0.5, 1)], "token_symbol string, sentiment_label string, sentiment_score float, buzz int").selectExpr(
        "*", "timestamp'2026-02-01 11:00:00' AS event_time")
    level = "array(named_struct('price', double({}), 'qty', 1D))"
    books = spark.range(1).selectExpr("timestamp'2026-02-01 12:00:00' AS event_time", "'AUSDT' AS symbol", "id AS seq", "'snapshot' AS update_type",
                                      f"{level.format(99.9)} AS bids", f"{level.format(100.1)} AS asks")
    (row,) = risk.token_scores(trades, posts, books).collect()
    assert math.isclose(row.price_range, 0.1) and row.neg_share == 0.75 and math.isclose(row.rel_spread, 0.002)
    assert math.isclose(row.score, 100 * (0.5 + 0.75 + 0.2) / 3)


def test_risk_model_finds_users_that_it_did_not_learn_from(spark):
    rows = spark.range(4000).selectExpr("id AS user_id", "date'2026-02-01' AS day", "double(id % 7 = 0) AS risky", "if(id % 7 = 0, 50 + id % 9, id % 9) AS order_events",
                                        *(f"id % 3 AS {c}" for c in users.MODEL_FEATURES if c != "order_events"))
    held_out = [r for r in users.scored_user_days(rows).collect() if r.held_out]
    assert len(held_out) > 500 and all((r.risk > 0.5) == (r.risky == 1) for r in held_out)
