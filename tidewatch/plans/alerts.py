"""Alerting: one alert table from all rule outputs, scheduled evaluation, incident
folding, enrichment with account data and the history/outbox writer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored
from tidewatch.operators.sessions import gap_parts
from tidewatch.plans import accounts, logs, market, risk, social
from tidewatch.session import checkpoint_root, scratch_path
from tidewatch.sources import sinks
from tidewatch.sources.tables import CONTRACTS, read_table

ALERT_KEY = ["rule", "entity_type", "entity_id", "window_start"]
ALERT_COLUMNS = ["alert_id", *ALERT_KEY, "value"]


def alert_id(rule: Column, entity_type: Column, entity_id: Column, window_start: Column) -> Column:
    """A stable id determined by rule, entity and window alone (SHA-256 hex)."""
    return F.sha2(F.concat_ws("|", rule, entity_type, entity_id, F.date_format(window_start, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)


def as_alerts(df: DataFrame, rule, entity_type: str, entity_id: str, window_start: str, value: str) -> DataFrame:
    """Project one rule's findings onto the alert layout."""
    rule_col = F.col(rule) if rule in df.columns else F.lit(rule)
    return df.select(
        rule_col.alias("rule"), F.lit(entity_type).alias("entity_type"), F.col(entity_id).cast("string").alias("entity_id"),
        F.col(window_start).cast("timestamp").alias("window_start"), F.col(value).cast("double").alias("value"),
    )


def merge_alerts(*findings: DataFrame) -> DataFrame:
    """Union of rule outputs, one row per key keeping the largest value, with its alert id."""
    allf = findings[0]
    for f in findings[1:]:
        allf = allf.unionByName(f)
    merged = allf.groupBy(*ALERT_KEY).agg(F.max("value").alias("value"))
    return merged.select(alert_id(*[F.col(c) for c in ALERT_KEY]).alias("alert_id"), *ALERT_KEY, "value")


def decoded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order events, decoded once and stored with the columns that rules and case files read."""
    return stored(risk.order_events(spark, data_dir).select(
        "topic", "userId", "timestamp", "symbol", "enginePrice", "engineAmount", "fee", "marginAmount", "leverage"), "orders")


def rule_findings(spark: SparkSession, data_dir: str, orders: DataFrame | None = None) -> list[DataFrame]:
    """Findings of every alert rule, in the alert layout; ``orders`` may bring the :func:`decoded_orders`.

    Orders feed four rules and their daily profile three, so both are stored once.
    """
    orders = orders or decoded_orders(spark, data_dir)
    profile = stored(risk.risk_profile(orders), "profile")
    trades, user_orders = read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "user_orders")
    per_trade = market.self_trading(trades, user_orders).groupBy("trade_id", "user_id").agg(
        F.min("event_time").alias("event_time"), F.max("quantity").alias("quantity")
    )
    policies = risk.breaches(profile, risk.policy_frame(spark))
    return [
        as_alerts(accounts.new_ip_large_withdrawals(read_table(spark, data_dir, "logins"), read_table(spark, data_dir, "transfers")),
                  "new_ip_withdrawal", "user", "user_id", "login_time", "amount"),
        as_alerts(social.buzz_spikes(social.buzz(social.scored_posts(spark, data_dir))), "negative_buzz_spike", "token", "token_symbol", "bucket", "neg_buzz"),
        as_alerts(per_trade, "self_match", "user", "user_id", "event_time", "quantity"),
        as_alerts(policies, "rule", "user", "user_id", "day", "value"),
        as_alerts(risk.velocity(orders), "order_velocity", "user", "userId", "window_start", "events"),
        as_alerts(risk.cancel_heavy(profile), "aggressive_cancels", "user", "userId", "day", "cancel_ratio"),
        as_alerts(logs.warnings_per_window(logs.logs(spark, data_dir)), "system_warning", "service", "ServiceName", "window_start", "warnings"),
    ]


def union_alerts(spark: SparkSession, data_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """All rule outputs merged into one alert table."""
    return merge_alerts(*rule_findings(spark, data_dir, orders))


def scheduled_findings(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Saved rules evaluated on input before ``as_of``, reporting only windows closed by then."""
    cut = F.lit(as_of).cast("timestamp")
    orders = risk.order_events(spark, data_dir).filter(F.col("timestamp") < cut)
    posts = social.scored_posts(spark, data_dir).filter(F.col("event_time") < cut)
    log_rows = logs.logs(spark, data_dir).filter(F.col("Timestamp") < cut)
    found = [
        as_alerts(risk.velocity(orders), "order_velocity", "user", "userId", "window_start", "events")
        .filter(F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= cut),
        as_alerts(social.buzz_spikes(social.buzz(posts)), "negative_buzz_spike", "token", "token_symbol", "bucket", "neg_buzz")
        .filter(F.col("window_start") + F.expr("INTERVAL 30 MINUTES") <= cut),
        as_alerts(logs.warnings_per_window(log_rows), "system_warning", "service", "ServiceName", "window_start", "warnings")
        .filter(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= cut),
    ]
    return merge_alerts(*found)


def run_scheduled(spark: SparkSession, data_dir: str, alert_table: str, as_of: str) -> DataFrame:
    """Append to the alert table the scheduled alerts it lacks; returns the appended rows."""
    return sinks.append_missing(spark, alert_table, scheduled_findings(spark, data_dir, as_of), ALERT_KEY, CONTRACTS["alerts"])


SCHEDULE_AS_OF = "2026-02-20 00:00:00"


def scheduled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the scheduled run at 2026-02-20 00:00 UTC appended to a fresh alert table."""
    appended = run_scheduled(spark, data_dir, scratch_path(spark, "alerts"), SCHEDULE_AS_OF)
    return appended.select(*ALERT_COLUMNS)


def incidents(alerts: DataFrame, quiet_s: int = 3600, escalate_after: int = 3) -> DataFrame:
    """Repeats of a rule and entity folded into incidents separated by more than ``quiet_s``."""
    keys = ["rule", "entity_type", "entity_id"]
    parts = gap_parts(alerts, keys, "window_start", quiet_s, name="incident_no")
    return parts.groupBy(*keys, "incident_no").agg(
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
        F.count("*").alias("repeats"), F.max("value").alias("max_value"),
    ).withColumn("escalated", F.col("repeats") >= escalate_after).select(
        *keys, "incident_no", "first_window", "last_window", "repeats", "escalated", "max_value"
    )


def suppress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert incidents: repeats within an hour folded, escalated from three repeats.

    The alert table is materialized in the shared checkpoint folder first: the
    folding reads it twice, and alerts are few compared with the feeds they
    come from.
    """
    checkpoint_root(spark)
    return incidents(union_alerts(spark, data_dir).checkpoint())


def enrich(alerts: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Alerts with name, segment and balance of their user's account; alerts of users without one, and of others, keep NULLs."""
    users = accounts_df.select(F.lit("user").alias("entity_type"), F.col("user_id").cast("string").alias("entity_id"), "name", "segment", "balance")
    return alerts.join(users, ["entity_type", "entity_id"], "left").select(*alerts.columns, "name", "segment", "balance")


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts with the account data of their user."""
    return enrich(union_alerts(spark, data_dir), read_table(spark, data_dir, "user_accounts"))


# Destinations per alert rule; "*" applies to every rule.
ALERT_ROUTES = (
    ("*", "webhook:surveillance"),
    ("new_ip_withdrawal", "chat:security"),
    ("self_match", "chat:compliance"),
    ("negative_buzz_spike", "chat:market-ops"),
    ("system_warning", "webhook:oncall"),
)


def outbox(alerts: DataFrame, routes=ALERT_ROUTES) -> DataFrame:
    """One payload per alert and destination.

    Routes are configuration, so they become a literal rule -> destinations map
    evaluated per row (no join); ``*`` destinations apply to every rule.
    """
    everyone = [d for r, d in routes if r == "*"]
    by_rule: dict[str, list[str]] = {}
    for r, d in routes:
        if r != "*":
            by_rule.setdefault(r, []).append(d)
    specific = F.create_map(*[x for r, ds in by_rule.items() for x in (F.lit(r), F.array(*[F.lit(d) for d in ds]))])
    dests = F.concat(F.array(*[F.lit(d) for d in everyone]), F.coalesce(F.element_at(specific, F.col("rule")), F.array().cast("array<string>")))
    return alerts.select(
        "alert_id", F.explode(dests).alias("destination"), F.to_json(F.struct(*[F.col(c) for c in alerts.columns])).alias("payload")
    )


def record_history(spark: SparkSession, enriched: DataFrame, history_path: str, outbox_path: str, routes=ALERT_ROUTES) -> DataFrame:
    """Append new enriched alerts to the history table and return their outbox payloads.

    Payloads are stored at ``outbox_path`` before the alerts enter the history, so a
    job that stops in between stores them again and loses none; senders tell repeats
    by ``alert_id`` and ``destination``.  Otherwise a rerun appends and sends nothing.
    """
    new = sinks.append_missing(
        spark, history_path, enriched, ["alert_id"], CONTRACTS["alerts"],
        deliver=lambda alerts: outbox(alerts, routes).write.mode("append").parquet(outbox_path),
    )
    return outbox(new, routes)


def record_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox payloads of the enriched alerts written to a fresh alert history table."""
    return record_history(spark, enrich_alerts(spark, data_dir), scratch_path(spark, "alerts-history"), scratch_path(spark, "outbox"))
