"""Physical plan checks: no cartesian products or nested-loop joins, Python only where a
pandas fold is the design, and predicates pushed into the Parquet scans."""

from __future__ import annotations

import re

import pytest

from tidewatch.plans import accounts, alerts, books, frontend, logs, market, risk, social, telemetry
from tidewatch.sources.tables import read_table
from pyspark.sql import functions as F

JOBS = [
    risk.daily_user_risk_profile, risk.apply_risk_policies, risk.user_risk_score, risk.point_in_time_features,
    risk.token_risk_score, market.market_bars, market.self_matches, market.wash_round_trips, market.latest_order_state,
    accounts.first_seen_ips, accounts.new_ip_withdrawals, accounts.rolling_withdrawal_zscores, social.sentiment_buzz,
    social.negative_buzz_spikes, social.bars_with_buzz, social.batch_posts, books.liquidity_drops, books.thin_book_snapshots,
    books.conflate_l2, frontend.session_summary, logs.correlate_logs_traces, logs.system_warnings, telemetry.span_tree,
    telemetry.event_timeseries, telemetry.counter_rates, telemetry.histogram_quantiles, alerts.union_alerts,
]


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_book_rebuild_is_the_only_pandas_fold(spark, sf0001):
    assert "FlatMapGroupsInPandas" in _plan(books.rebuild_book(spark, sf0001))


def test_filters_and_projection_reach_the_scan(spark, sf0001):
    trades = read_table(spark, sf0001, "trades").filter(F.col("symbol") == "ZEPUSDT").select("price", "quantity")
    plan = _plan(trades)
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,ZEPUSDT)]" in plan
    assert "ReadSchema: struct<symbol:string,price:double,quantity:double>" in plan
