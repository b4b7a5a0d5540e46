"""Critical alert rules run continuously over live streams, with the same alerts as the batch rules over the same rows.

Rules that count within time windows are evaluated anew for the windows that new rows touch.  Withdrawals after a
login from a new IP come from a join of the login and the transfer stream, which remembers either side for as long as
the other may still match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewatch.plans.accounts import first_seen
from tidewatch.plans.alerts import ALERT_COLUMNS, ALERT_KEY, as_alerts, merge_alerts
from tidewatch.plans.logs import warn_or_worse, warnings_per_window
from tidewatch.plans.risk import velocity
from tidewatch.plans.social import buzz, buzz_spikes
from tidewatch.session import few_state_partitions, scratch_path
from tidewatch.sources import social
from tidewatch.sources.orders import stored_orders
from tidewatch.sources.otlp import ingest_otlp_logs
from tidewatch.streaming.results import between, keep_results, read_results
from tidewatch.streaming.views import landed_stream

Rule = tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame, DataFrame], DataFrame]]


def _posts(raw: DataFrame) -> DataFrame:
    return social.decode_sentiment_messages(raw).where("status = 'scored'").select("kafka_offset", "event_time", "token_symbol", "sentiment_label", "sentiment_score", "buzz")


def _velocity(new: DataFrame, seen: DataFrame) -> DataFrame:
    users = between(seen, "timestamp", new, "1 minute", "1 minute").join(new.select("userId").distinct(), "userId", "left_semi")
    return as_alerts(velocity(users.dropDuplicates(["message"])), "order_velocity", "user", "userId", "window_start", "events")


def _spikes(new: DataFrame, seen: DataFrame) -> DataFrame:
    """Buckets that are no spike any more, after late posts in the bucket before, get a null value."""
    tokens = between(seen, "event_time", new, "1 hour", "1 hour").join(new.select("token_symbol").distinct(), "token_symbol", "left_semi")
    buckets = buzz(tokens.dropDuplicates(["kafka_offset"]))
    whole = between(buckets, "bucket", new.select(F.window("event_time", "30 minutes").start.alias("bucket")), after="30 minutes")
    spikes = buzz_spikes(buckets).select("token_symbol", "bucket", F.col("neg_buzz").alias("value"))
    return as_alerts(whole.join(spikes, ["token_symbol", "bucket"], "left"), "negative_buzz_spike", "token", "token_symbol", "bucket", "value")


def _warnings(new: DataFrame, seen: DataFrame) -> DataFrame:
    services = between(seen, "Timestamp", new, "1 hour", "1 hour").join(new.select("ServiceName").distinct(), "ServiceName", "left_semi")
    return as_alerts(warnings_per_window(services), "system_warning", "service", "ServiceName", "window_start", "warnings")


#: Landed feed, decoder and evaluation of each rule over time windows.
WINDOW_RULES: dict[str, Rule] = {
    "order_velocity": ("order_messages", lambda raw: stored_orders(raw).select("userId", "timestamp", "message"), _velocity),
    "negative_buzz_spike": ("sentiment_messages", _posts, _spikes),
    "system_warning": ("otel_log_docs", lambda raw: ingest_otlp_logs(raw).where(warn_or_worse()).select("Timestamp", "ServiceName", "SeverityText", "SeverityNumber"), _warnings),
}


def withdrawals_after_login(logins: DataFrame, transfers: DataFrame, min_amount: float = 1000.0, within: str = "1 hour", late: str = "1 day") -> DataFrame:
    """Each login with each withdrawal of ``min_amount`` or more by its user in [login, login + ``within``), as a stream.

    Rows more than ``late`` behind the newest of their stream may miss their partner.
    """
    left = logins.select("user_id", F.col("event_id").alias("login_event_id"), F.col("event_time").alias("login_time")).withWatermark("login_time", late)
    kind = F.lower(F.trim("kind"))
    right = transfers.where(kind.isin("withdrawal", "withdraw") & (F.col("amount") >= min_amount)).select(
        F.col("user_id").alias("by_user"), F.col("event_id").alias("withdrawal_event_id"), F.col("event_time").alias("withdrawal_time"), "amount").withWatermark("withdrawal_time", late)
    return left.join(right, (F.col("user_id") == F.col("by_user")) & (F.col("withdrawal_time") >= F.col("login_time"))
                     & (F.col("withdrawal_time") < F.col("login_time") + F.expr(f"INTERVAL {within}")))


def start_new_ip_alerts(spark: SparkSession, landing: str, path: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep alerts of large withdrawals within an hour after a login from a new IP; whether it is new, all landed logins decide."""
    def handle(pairs: DataFrame, number: int) -> None:
        new = first_seen(spark.read.parquet(f"{landing}/logins*.parquet")).where("is_new").select(F.col("event_id").alias("login_event_id"))
        found = as_alerts(pairs.join(new, "login_event_id", "left_semi"), "new_ip_withdrawal", "user", "user_id", "login_time", "amount")
        found.write.mode("overwrite").parquet(f"{path}/batch={number}")

    pairs = withdrawals_after_login(landed_stream(spark, landing, "logins"), landed_stream(spark, landing, "transfers"))
    writer = pairs.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    with few_state_partitions(spark):
        return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def start_alert_streams(spark: SparkSession, landing: str, path: str, checkpoint: str, every: str | None = None) -> list[StreamingQuery]:
    """Start one streaming query per rule; :func:`read_alerts` has the alerts so far."""
    queries = [keep_results(landed_stream(spark, landing, feed), prepare, evaluate, f"{path}/{rule}", f"{checkpoint}/{rule}", every)
               for rule, (feed, prepare, evaluate) in WINDOW_RULES.items()]
    return [*queries, start_new_ip_alerts(spark, landing, f"{path}/new_ip_withdrawal", f"{checkpoint}/new_ip_withdrawal", every)]


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """One row per alert, as in the batch alert table."""
    found = [read_results(spark, f"{path}/{rule}", ALERT_KEY).where("value IS NOT NULL") for rule in WINDOW_RULES]
    return merge_alerts(*found, spark.read.parquet(f"{path}/new_ip_withdrawal").drop("batch")).select(*ALERT_COLUMNS)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the critical rules, run as streams over everything that has landed."""
    path = scratch_path(spark, "stream-alerts")
    for query in start_alert_streams(spark, data_dir, path, scratch_path(spark, "stream-alerts-checkpoint")):
        query.awaitTermination()
    return read_alerts(spark, path)
