"""User risk analytics over futures order events and transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.sources.orders import CANCEL_TOPIC, CREATE_TOPIC, decode_order_messages, message_identity
from tidewatch.operators.asof import asof_join
from tidewatch.sources import market as m
from tidewatch.sources.tables import read_table


def order_events(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Accepted order messages with their topic; redeliveries counted once when ``distinct``.

    Messages are decoded first and deduplicated afterwards on a SHA-256 of
    (topic, value), so the deduplication shuffle carries the hash and the
    decoded columns later steps use, not the JSON payload.
    """
    raw = read_table(spark, data_dir, "order_messages").select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")
    decoded = decode_order_messages(raw).filter(F.col("reject_reason").isNull())
    if not distinct:
        return decoded
    return decoded.withColumn("_msg", message_identity(F.col("topic"), F.col("value"))).dropDuplicates(["_msg"]).drop("_msg")


def risk_profile(orders: DataFrame) -> DataFrame:
    """Per user and UTC day: creates, cancels, cancel ratio, created notional, fees, margin,
    maximum leverage and distinct symbols.

    ``orders`` needs ``topic`` plus the decoded order columns.  One aggregate
    with partial (map-side) aggregation, so a hot user only sends one partial
    row per task and day through the shuffle.  Distinct symbols are a set per
    user-day (bounded by the symbols listed), which keeps the aggregate a single
    hash aggregate instead of Spark's two-shuffle distinct rewrite.
    """
    is_create = F.col("topic") == F.lit(CREATE_TOPIC)
    is_cancel = F.col("topic") == F.lit(CANCEL_TOPIC)
    creates = F.count_if(is_create)
    cancels = F.count_if(is_cancel)
    return (
        orders.withColumn("day", F.to_date("timestamp"))
        .groupBy("userId", "day")
        .agg(
            creates.alias("creates"),
            cancels.alias("cancels"),
            F.coalesce(F.sum(F.when(is_create, F.col("enginePrice") * F.col("engineAmount"))), F.lit(0.0)).alias("notional"),
            F.sum("fee").alias("fees"),
            F.sum(F.when(is_create, F.col("marginAmount"))).alias("margin"),
            F.max(F.when(is_create, F.col("leverage"))).alias("max_leverage"),
            F.size(F.collect_set("symbol")).cast("bigint").alias("symbols"),
        )
        .withColumn("cancel_ratio", F.try_divide(F.col("cancels").cast("double"), (F.col("creates") + F.col("cancels")).cast("double")))
        .select("userId", "day", "creates", "cancels", "cancel_ratio", "notional", "fees", "margin", "max_leverage", "symbols")
    )


def daily_user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order risk profile of every user (see :func:`risk_profile`)."""
    return risk_profile(order_events(spark, data_dir))


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed orders table: every accepted message of both topics, no dedupe."""
    from tidewatch.sources.orders import ingest_orders as decode

    return decode(read_table(spark, data_dir, "order_messages"))


def cancel_heavy(profile: DataFrame, min_events: int = 3, max_ratio: float = 0.5) -> DataFrame:
    """User-days with at least ``min_events`` order events and a cancel share above ``max_ratio``."""
    events = F.col("creates") + F.col("cancels")
    return profile.filter((events >= min_events) & (F.col("cancel_ratio") > max_ratio)).select(
        "userId", "day", events.alias("events"), "cancel_ratio"
    )


def aggressive_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with three or more order events in a day, more than half of them cancels."""
    return cancel_heavy(risk_profile(order_events(spark, data_dir)))


# Risk policies: (rule, metric, op, threshold, severity).  The metric names are
# columns of the daily risk profile.
DEFAULT_POLICIES = (
    ("high_cancel_ratio", "cancel_ratio", ">", 0.8, "medium"),
    ("high_leverage", "max_leverage", ">=", 100.0, "high"),
    ("large_notional", "notional", ">", 1_000_000.0, "high"),
    ("many_symbols", "symbols", ">", 10.0, "low"),
)


def policy_frame(spark: SparkSession, policies=DEFAULT_POLICIES) -> DataFrame:
    return spark.createDataFrame(list(policies), "rule string, metric string, op string, threshold double, severity string")


def breaches(profile: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per (rule, user, day) whose metric breaches the rule's threshold.

    The profile is unpivoted to (metric, value) rows and joined with the policy
    table on the metric name.  Policies are configuration, a handful of rows,
    so the join broadcasts them; the comparison operator is evaluated as a
    ``CASE`` over the op column.  A NULL metric never breaches.
    """
    metrics = [c for c in ("cancel_ratio", "max_leverage", "notional", "symbols", "creates", "cancels", "fees", "margin") if c in profile.columns]
    long = profile.select(
        F.col("userId").alias("user_id"), "day",
        F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in metrics])).alias("mv"),
    ).select("user_id", "day", "mv.metric", "mv.value")
    v, t = F.col("value"), F.col("threshold")
    op = F.col("op")
    test = F.when(op == ">", v > t).when(op == ">=", v >= t).when(op == "<", v < t).when(op == "<=", v <= t).when(op == "=", v == t)
    return (
        long.join(F.broadcast(policies), "metric")
        .filter(v.isNotNull() & test)
        .select("rule", "user_id", "day", "metric", "value", "threshold", "severity")
    )


def apply_risk_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily user risk metrics with the configured thresholds; one alert per breach."""
    return breaches(risk_profile(order_events(spark, data_dir)), policy_frame(spark))


def distinct_traders(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct users (HyperLogLog++) per symbol and day."""
    return orders.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("orders"), F.approx_count_distinct("userId", rsd).alias("approx_users")
    )


def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users placing futures orders per symbol and day."""
    return distinct_traders(order_events(spark, data_dir, distinct=False))


def velocity(orders: DataFrame, window: str = "1 minute", slide: str | None = None, threshold: int = 3) -> DataFrame:
    """Users whose order events in a tumbling (or sliding) window exceed ``threshold``."""
    win = F.window("timestamp", window, slide) if slide else F.window("timestamp", window)
    return (
        orders.groupBy("userId", win.start.alias("window_start"))
        .agg(F.count("*").alias("events"))
        .filter(F.col("events") > threshold)
    )


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than three order events in a one-minute window."""
    return velocity(order_events(spark, data_dir))


def health(raw: DataFrame) -> DataFrame:
    """Rows, rejects and arrival lag per topic and day, with per-topic and overall totals (a rollup)."""
    decoded = decode_order_messages(raw)
    ok = F.col("reject_reason").isNull()
    lag = F.when(ok, (F.unix_micros("kafka_ts") - F.unix_micros("timestamp")) / F.lit(1e6))
    return (
        decoded.select("topic", F.to_date("kafka_ts").alias("day"), ok.alias("ok"), lag.alias("lag_s"))
        .rollup("topic", "day")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(~F.col("ok")).alias("rejects"),
            F.avg("lag_s").alias("avg_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest health of the order topics: rows, rejects and lag per topic and day, with totals."""
    raw = read_table(spark, data_dir, "order_messages").select("topic", "kafka_ts", "value")
    return health(raw)


def dedupe_messages(raw: DataFrame) -> DataFrame:
    """One row per (topic, value) with the earliest broker time, smallest offset and copy count."""
    key = F.sha2(F.concat_ws("\u0001", F.col("topic"), F.col("value")), 256)
    return (
        raw.groupBy(key.alias("_msg"))
        .agg(
            F.first("topic").alias("topic"),
            F.first("value").alias("value"),
            F.min("kafka_offset").alias("kafka_offset"),
            F.min("kafka_ts").alias("kafka_ts"),
            F.count("*").alias("n_copies"),
        )
        .drop("_msg")
    )


def dedupe_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages with redeliveries and re-sends removed."""
    return dedupe_messages(read_table(spark, data_dir, "order_messages").select("topic", "value", "kafka_offset", "kafka_ts"))


# Feature caps and weights of the user risk score.
USER_SCORE_CAPS = {"cancel_ratio": 1.0, "max_leverage": 125.0, "notional": 1_000_000.0, "withdrawn": 100_000.0}
USER_SCORE_WEIGHTS = {"cancel_ratio": 1.0, "max_leverage": 1.0, "notional": 1.0, "withdrawn": 1.0}


def capped_score(features: dict, caps: dict, weights: dict):
    """100 x weighted mean of ``least(feature / cap, 1)``; NULL features count as 0."""
    total = sum(weights.values())
    parts = [F.lit(weights[k]) * F.least(F.coalesce(F.try_divide(col.cast("double"), F.lit(caps[k])), F.lit(0.0)), F.lit(1.0)) for k, col in features.items()]
    acc = parts[0]
    for p in parts[1:]:
        acc = acc + p
    return F.lit(100.0) * acc / F.lit(total)


def user_scores(profile: DataFrame, transfers: DataFrame, caps=USER_SCORE_CAPS, weights=USER_SCORE_WEIGHTS) -> DataFrame:
    """Score each user-day from 0 to 100; user-days with only withdrawals score on withdrawals alone."""
    withdrawn = (
        m.withdrawals(transfers)
        .groupBy(F.col("user_id"), F.to_date("event_time").alias("day"))
        .agg(F.sum("amount").alias("withdrawn"))
    )
    orders = profile.select(F.col("userId").alias("user_id"), "day", "cancel_ratio", "max_leverage", "notional", F.lit(True).alias("_has_orders"))
    joined = orders.join(withdrawn, ["user_id", "day"], "full")
    has = F.col("_has_orders").isNotNull()
    scored = joined.select(
        "user_id", "day",
        F.when(has, F.col("cancel_ratio")).otherwise(F.lit(0.0)).alias("cancel_ratio"),
        F.when(has, F.col("max_leverage")).otherwise(F.lit(0).cast("bigint")).alias("max_leverage"),
        F.when(has, F.col("notional")).otherwise(F.lit(0.0)).alias("notional"),
        F.coalesce(F.col("withdrawn"), F.lit(0.0)).alias("withdrawn"),
    )
    feats = {k: F.col(k) for k in ("cancel_ratio", "max_leverage", "notional", "withdrawn")}
    return scored.withColumn("score", capped_score(feats, caps, weights))


def user_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 0-100 user risk score from cancel ratio, leverage, notional and withdrawals."""
    return user_scores(risk_profile(order_events(spark, data_dir)), read_table(spark, data_dir, "transfers"))


def features_as_of(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """For each withdrawal, the user's latest daily profile row already available
    (a day's row becomes available at the next midnight UTC).

    Availability is day-grained, so the as-of search runs over the distinct
    (user, day) points of the spine rather than over every event: its window
    holds at most two rows per user and day, however busy the user.  The
    result is joined back to the spine on (user, day), which spreads a hot user
    over its days.
    """
    points = spine.select("user_id", F.to_date("event_time").alias("spine_day")).distinct()
    features = ["feature_day", "cancel_ratio", "notional", "max_leverage"]
    avail = profile.select(
        F.col("userId").alias("user_id"), F.col("day").alias("feature_day"), *features[1:],
        F.date_add(F.col("day"), 1).cast("timestamp").alias("available_at"),
    )
    matched = asof_join(
        points.withColumn("_at", F.col("spine_day").cast("timestamp") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND")),
        avail, ["user_id"], "_at", "available_at", features,
    ).drop("_at")
    return spine.withColumn("spine_day", F.to_date("event_time")).join(matched, ["user_id", "spine_day"], "left").select(
        "event_id", "user_id", "event_time", "amount", *features)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each withdrawal with the user's risk features as known at its time."""
    spine = m.withdrawals(read_table(spark, data_dir, "transfers")).select("event_id", "user_id", "event_time", "amount")
    return features_as_of(spine, risk_profile(order_events(spark, data_dir)))


# Feature caps and weights of the token risk score.
TOKEN_SCORE_CAPS = {"price_range": 0.2, "neg_share": 1.0, "rel_spread": 0.01}
TOKEN_SCORE_WEIGHTS = {"price_range": 1.0, "neg_share": 1.0, "rel_spread": 1.0}


def token_scores(trades: DataFrame, sentiment: DataFrame, books: DataFrame, caps=TOKEN_SCORE_CAPS, weights=TOKEN_SCORE_WEIGHTS, quote: str = "USDT") -> DataFrame:
    """Score each symbol-day from 0 to 100 from three daily rollups joined after aggregation:
    price range (high - low) / low of taker legs, the negative share of buzz and the mean
    relative spread of book snapshots; each feature is capped before the weighted mean."""
    from tidewatch.plans.books import daily_spread
    from tidewatch.plans.market import bars
    from tidewatch.plans.social import buzz

    daily = bars(trades, "1 day").select(
        "symbol", F.to_date("bucket").alias("day"), F.try_divide(F.col("high") - F.col("low"), F.col("low")).alias("price_range")
    )
    b = buzz(sentiment, "1 day").select(
        F.concat(F.col("token_symbol"), F.lit(quote)).alias("symbol"), F.to_date("bucket").alias("day"),
        F.try_divide(F.col("neg_buzz").cast("double"), (F.col("neg_buzz") + F.col("neu_buzz") + F.col("pos_buzz")).cast("double")).alias("neg_share"),
    )
    joined = daily.join(b, ["symbol", "day"], "full").join(daily_spread(books), ["symbol", "day"], "full")
    feats = {k: F.col(k) for k in ("price_range", "neg_share", "rel_spread")}
    return joined.withColumn("score", capped_score(feats, caps, weights)).select("symbol", "day", "price_range", "neg_share", "rel_spread", "score")


def token_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 0-100 token risk score from price range, negative buzz share and spread."""
    from tidewatch.plans.social import scored_posts

    return token_scores(read_table(spark, data_dir, "trades"), scored_posts(spark, data_dir), read_table(spark, data_dir, "book_updates"))
