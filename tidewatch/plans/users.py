"""What users do, day by day: features for risk models, and case files for the risk team."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored
from tidewatch.operators.ranking import position_within
from tidewatch.plans import accounts, alerts, frontend, market, risk
from tidewatch.session import scratch_path
from tidewatch.sources.market import ingest_transfers
from tidewatch.sources.orders import CREATE_TOPIC
from tidewatch.sources.tables import TableContract, read_table
from tidewatch.sources.warehouse import Warehouse

FEATURES = TableContract("user_features", "day", "day", ("user_id",), None)
_COUNTS = ("order_events", "fills", "logins", "ips", "new_ips", "actions", "page_errors")
_SUMS = ("notional", "deposited", "withdrawn")


def daily_features(profile: DataFrame, legs: DataFrame, logins: DataFrame, transfers: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per user and UTC day with anything to tell; ``available_at`` is the earliest time at which a model may use it.

    Each source is reduced to user-days first, so one more small shuffle brings them together.
    """
    def per_day(rows: DataFrame, time: str, *columns: Column) -> DataFrame:
        return rows.groupBy("user_id", F.to_date(time).alias("day")).agg(*columns)

    amount = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")))
    parts = [
        profile.select(F.col("userId").alias("user_id"), "day", (F.col("creates") + F.col("cancels")).alias("order_events"), "cancel_ratio", "notional", "max_leverage"),
        per_day(legs, "event_time", F.count("*").alias("fills")),
        per_day(logins.dropDuplicates(["event_id"]), "event_time", F.count("*").alias("logins")),
        per_day(accounts.clean_logins(logins), "event_time", F.count_distinct("ip").alias("ips")),
        per_day(accounts.first_seen(logins).where("is_new"), "first_seen", F.count("*").alias("new_ips")),
        per_day(ingest_transfers(transfers), "event_time", amount("deposit").alias("deposited"), amount("withdrawal").alias("withdrawn")),
        per_day(actions.where("user_id IS NOT NULL"), "event_time", F.count("*").alias("actions"), F.count_if(F.col("event_type") == "error").alias("page_errors")),
    ]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).groupBy("user_id", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _COUNTS), *(F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in _SUMS),
        F.max("cancel_ratio").alias("cancel_ratio"), F.max("max_leverage").alias("max_leverage"))
    return rows.select("user_id", "day", "order_events", "cancel_ratio", "notional", "max_leverage", "fills", "logins", "ips", "new_ips", "deposited", "withdrawn",
                       "actions", "page_errors", F.date_add("day", 1).cast("timestamp").alias("available_at"))


def _landed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = market.owned_legs(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "user_orders"), "inner")
    return daily_features(risk.daily_user_risk_profile(spark, data_dir), legs, read_table(spark, data_dir, "logins"),
                          read_table(spark, data_dir, "transfers"), frontend.actions(spark, data_dir))


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily features of all users; days that are built again replace their earlier rows."""
    store = Warehouse(spark, scratch_path(spark, "features"), {FEATURES.name: FEATURES})
    store.replace(FEATURES.name, _landed_features(spark, data_dir))
    return store.read(FEATURES.name)


def case_files(found: DataFrame, events: DataFrame) -> DataFrame:
    """All ``events`` (``user_id, event_time, kind, subject, amount``) of users on days with an alert in ``found``, alerts included, by time."""
    told = found.where("entity_type = 'user'").select(
        F.col("entity_id").try_cast("long").alias("user_id"), F.col("window_start").alias("event_time"), F.lit("alert").alias("kind"), F.col("rule").alias("subject"),
        F.col("value").alias("amount")).withColumn("day", F.to_date("event_time"))
    days = events.withColumn("day", F.to_date("event_time")).join(told.select("user_id", "day").distinct(), ["user_id", "day"], "left_semi")
    return position_within(told.unionByName(days), ["user_id", "day"], "event_time").select("user_id", "day", "position", "event_time", "kind", "subject", "amount")


def user_events(spark: SparkSession, data_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Orders, fills, logins, transfers and browser actions of all users in one layout; ``orders`` may bring decoded ones."""
    def events(rows: DataFrame, kind: str | Column, subject: str, amount: str | None, user: str = "user_id", time: str = "event_time") -> DataFrame:
        return rows.select(F.col(user).alias("user_id"), F.col(time).alias("event_time"), (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                           F.col(subject).alias("subject"), (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"))

    legs = market.owned_legs(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "user_orders"), "inner")
    return reduce(DataFrame.unionByName, [
        events(orders or risk.order_events(spark, data_dir), F.when(F.col("topic") == CREATE_TOPIC, "create").otherwise("cancel"), "symbol", "engineAmount", "userId", "timestamp"),
        events(legs, "fill", "symbol", "quantity"),
        events(read_table(spark, data_dir, "logins").dropDuplicates(["event_id"]), "login", "ip", None),
        events(ingest_transfers(read_table(spark, data_dir, "transfers")), F.col("kind"), "asset", "amount"),
        events(frontend.actions(spark, data_dir), "action", "event_type", None),
    ])


def alert_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything that a user did on a day with an alert, in order of time."""
    orders = alerts.decoded_orders(spark, data_dir)
    return case_files(stored(alerts.union_alerts(spark, data_dir, orders), "alerts"), user_events(spark, data_dir, orders))


#: Features of the risk model; counts and sums enter by their logarithm.
MODEL_FEATURES = ("order_events", "notional", "fills", "logins", "ips", "new_ips", "deposited", "withdrawn", "actions", "page_errors", "max_leverage", "cancel_ratio")


def with_outcome(features: DataFrame, found: DataFrame, within_days: int = 7) -> DataFrame:
    """``features`` with ``risky``: whether the user has an alert in the ``within_days`` days from ``available_at`` on.

    The last days, whose outcome the alerts cannot show yet, get a null.
    """
    days = found.where("entity_type = 'user'").select(F.col("entity_id").try_cast("long").alias("user_id"), F.to_date("window_start").alias("alert_day"))
    before = days.distinct().withColumn("day", F.explode(F.sequence(F.date_sub("alert_day", within_days), F.date_sub("alert_day", 1)))).select("user_id", "day").distinct()
    last = features.agg(F.date_sub(F.max("day"), within_days)).first()[0]
    known = F.when(F.col("day") <= F.lit(last), F.coalesce("risky", F.lit(0.0)))
    return features.join(before.withColumn("risky", F.lit(1.0)), ["user_id", "day"], "left").withColumn("risky", known)


def scored_user_days(rows: DataFrame) -> DataFrame:
    """``rows`` with ``risk``, the chance of an alert by a logistic regression, and ``held_out``, a fifth of the users that it did not learn from."""
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    named = [F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in MODEL_FEATURES]
    table = VectorAssembler(inputCols=[f"_{c}" for c in MODEL_FEATURES], outputCol="_features").transform(rows.select("*", held_out.alias("held_out"), *named))
    learned = table.where("risky IS NOT NULL AND NOT held_out")
    model = LogisticRegression(featuresCol="_features", labelCol="risky", regParam=0.01, probabilityCol="_chance").fit(learned)
    return model.transform(table).withColumn("risk", F.element_at(vector_to_array("_chance"), -1)).select("user_id", "day", "risky", "risk", "held_out")


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user-day with the chance of an alert within a week, learned from the feature store and the alerts that followed."""
    return scored_user_days(with_outcome(build_feature_store(spark, data_dir), alerts.union_alerts(spark, data_dir)).checkpoint())
