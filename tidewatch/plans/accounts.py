"""Account jobs over logins and transfers: new-IP logins, risky withdrawals, rolling statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.text import strip
from tidewatch.operators.intervals import band_join
from tidewatch.operators.windows import chunk_partition, own_rows, with_lookback_chunks
from tidewatch.sources import market as m
from tidewatch.sources.tables import read_table

DAY_S = 86_400


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logins")


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfers")


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backend and on-chain deposits and withdrawals conformed into one table."""
    return m.ingest_transfers(_transfers(spark, data_dir))


def clean_logins(logins: DataFrame) -> DataFrame:
    """Logins counted once per event_id, with a trimmed lower-case IP; NULL or blank IPs dropped."""
    ip = F.lower(strip(F.col("ip")))
    return logins.dropDuplicates(["event_id"]).withColumn("ip", ip).filter(F.col("ip").isNotNull() & (F.col("ip") != ""))


def first_seen(logins: DataFrame) -> DataFrame:
    """First login per (user, IP); ``is_new`` is false only for the user's very first login.

    Two aggregates with partial aggregation (per user and IP, then per user over
    those few rows) and one join on the user; no window over a user's history.
    """
    clean = clean_logins(logins)
    per_ip = clean.groupBy("user_id", "ip").agg(F.min(F.struct("event_time", "event_id")).alias("f"))
    per_user = per_ip.groupBy("user_id").agg(F.min("f").alias("baseline"))
    return per_ip.join(per_user, "user_id").select(
        "user_id", "ip", F.col("f.event_id").alias("event_id"), F.col("f.event_time").alias("first_seen"),
        (F.col("f") != F.col("baseline")).alias("is_new"),
    )


def first_seen_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first login for each user and IP, marking IPs that are new after the baseline login."""
    return first_seen(_logins(spark, data_dir))


def new_ip_large_withdrawals(logins: DataFrame, transfers: DataFrame, min_amount: float = 1000.0, within_s: int = 3600) -> DataFrame:
    """A login from a new IP, then a withdrawal of at least ``min_amount`` by the same
    user in [login, login + within_s)."""
    new_ips = first_seen(logins).filter("is_new").select(
        "user_id", F.col("event_id").alias("login_event_id"), "ip", F.col("first_seen").alias("login_time")
    )
    big = m.withdrawals(transfers).filter(F.col("amount") >= min_amount).select(
        "user_id", F.col("event_id").alias("withdrawal_event_id"), F.col("event_time").alias("withdrawal_time"), "amount", "asset"
    )
    return band_join(new_ips, big, ["user_id"], "login_time", "withdrawal_time", 0, within_s, within_s).select(
        "user_id", "login_event_id", "ip", "login_time", "withdrawal_event_id", "withdrawal_time", "amount", "asset"
    )


def new_ip_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-IP login followed within an hour by a withdrawal of 1,000 or more."""
    return new_ip_large_withdrawals(_logins(spark, data_dir), _transfers(spark, data_dir))


def trailing_withdrawal_stats(transfers: DataFrame, lookback_s: int = 7 * DAY_S) -> DataFrame:
    """Per withdrawal: count, mean and population deviation of the same user's withdrawals
    in [t - lookback, t) excluding rows at the same instant, and a z-score.

    The window runs per (user, time chunk) so a busy user is split by time.
    """
    w = m.withdrawals(transfers).select("event_id", "user_id", "event_time", "amount")
    chunked = with_lookback_chunks(w.withColumn("_us", F.unix_micros("event_time")), "event_time", lookback_s)
    win = Window.partitionBy(*chunk_partition(["user_id"])).orderBy("_us").rangeBetween(-lookback_s * 1_000_000, -1)
    stats = chunked.select(
        "*",
        F.count("amount").over(win).alias("n_prev"),
        F.avg("amount").over(win).alias("mean_prev"),
        F.stddev_pop("amount").over(win).alias("std_prev"),
    )
    out = own_rows(stats).withColumn(
        "zscore",
        F.when((F.col("n_prev") >= 2) & (F.col("std_prev") > 0), (F.col("amount") - F.col("mean_prev")) / F.col("std_prev")),
    )
    return out.select(
        "event_id", "user_id", "event_time", "amount", "n_prev",
        F.when(F.col("n_prev") > 0, F.col("mean_prev")).alias("mean_prev"),
        F.when(F.col("n_prev") > 0, F.col("std_prev")).alias("std_prev"),
        "zscore",
    )


def rolling_withdrawal_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing withdrawal statistics and z-score for every withdrawal."""
    return trailing_withdrawal_stats(_transfers(spark, data_dir))


PSEUDONYM_SALT = "rotate-2026-q1"


def pseudonym(user_id, salt: str = PSEUDONYM_SALT):
    """A 64-hex-character SHA-256 of the salt and the user id: stable, joinable, not reversible without the salt."""
    return F.sha2(F.concat_ws(":", F.lit(salt), F.col(user_id).cast("string") if isinstance(user_id, str) else user_id.cast("string")), 256)


def pseudonymize(logins: DataFrame, salt: str = PSEUDONYM_SALT) -> DataFrame:
    return logins.select("event_id", "event_time", pseudonym("user_id", salt).alias("pseudo_user"), "ip", "user_agent")


def pseudonymize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins with user ids replaced by salted pseudonyms (the same function applies to transfers)."""
    return pseudonymize(_logins(spark, data_dir))
