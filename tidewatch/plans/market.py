"""Spot market jobs: trade and order-state loading, bars, self-trading and fills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import strip
from tidewatch.operators.intervals import band_join
from tidewatch.sources import market as m
from tidewatch.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def _user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_orders")


def ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade legs with a valid side; invalid legs go to the quarantine (``trade_rejects``)."""
    return m.ingest_trades(_trades(spark, data_dir))


def ingest_user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot order state events with a valid side, status and fill."""
    return m.ingest_user_orders(_user_orders(spark, data_dir))


def bars(trades: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """Open, high, low, close, volume, quote volume, VWAP and trade count per symbol and bucket.

    Each trade counts once through its taker leg; repeated legs count once.
    Open and close are the prices of the first and last leg by
    (event_time, trade_id): ``min_by``/``max_by`` are ordinary aggregates, so
    they combine map-side like the sums.
    """
    legs = m.distinct_legs(trades.filter(F.col("taker")))
    order = F.struct("event_time", "trade_id")
    return (
        legs.groupBy("symbol", F.window("event_time", bucket).start.alias("bucket"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quantity").alias("volume"),
            F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
            F.count_distinct("trade_id").alias("trades"),
        )
        .withColumn("vwap", F.try_divide(F.col("quote_volume"), F.col("volume")))
        .select("symbol", "bucket", "open", "high", "low", "close", "volume", "quote_volume", "vwap", "trades")
    )


def market_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars per symbol from taker legs."""
    return bars(_trades(spark, data_dir), "1 minute")


def owned_legs(trades: DataFrame, user_orders: DataFrame, how: str = "left") -> DataFrame:
    """Distinct trade legs with the owner of their order (NULL owner when unknown with ``how='left'``)."""
    return m.distinct_legs(trades).join(m.order_owners(user_orders), "order_id", how)


def self_trading(trades: DataFrame, user_orders: DataFrame) -> DataFrame:
    """Legs of trades whose two legs have different orders but the same owner."""
    legs = owned_legs(trades, user_orders, "left")
    hits = (
        legs.filter(F.col("user_id").isNotNull())
        .groupBy("trade_id", "user_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
        .filter(F.col("n_orders") >= 2)
        .select("trade_id")
        .distinct()
    )
    return legs.join(hits, "trade_id", "left_semi").select(
        "trade_id", "order_id", "symbol", "event_time", "user_id",
        m.normalized_side(F.col("side")).alias("side"), "price", "quantity",
    )


def self_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose buy and sell legs belong to the same owner, one row per leg."""
    return self_trading(_trades(spark, data_dir), _user_orders(spark, data_dir))


def _log_qty_bucket(q, width: float):
    """Bucket of ln(quantity) of the given width; zero quantities share one bucket, negatives none."""
    return F.when(q > 0, F.floor(F.log(q) / F.lit(width))).when(q == 0, F.lit(-(1 << 40))).cast("long")


def round_trips(trades: DataFrame, user_orders: DataFrame, within_s: int = 300, qty_tol: float = 0.01) -> DataFrame:
    """BUY and SELL legs of one owner and symbol in different trades within ``within_s``
    seconds of each other and with quantities within ``qty_tol`` of the larger.

    Quantities within ``qty_tol`` of each other have logarithms within
    w = -ln(1 - qty_tol), so the join key is (owner, symbol, ln-quantity bucket
    of width w) and each sell is also offered to the two neighbouring buckets;
    on top, a band join on five-minute time buckets.  A busy market maker is
    thus split by time and size, only near-equal quantities are ever compared,
    and the exact conditions are checked after the join.
    """
    width = -math.log(1.0 - qty_tol)
    legs = owned_legs(trades, user_orders, "inner").withColumn("side", m.normalized_side(F.col("side")))
    buys = legs.filter(F.col("side") == "BUY").select(
        "user_id", "symbol", F.col("trade_id").alias("buy_trade_id"), F.col("order_id").alias("buy_order_id"),
        F.col("event_time").alias("buy_time"), F.col("quantity").alias("buy_qty"),
    ).withColumn("_qb", _log_qty_bucket(F.col("buy_qty"), width))
    sells = legs.filter(F.col("side") == "SELL").select(
        "user_id", "symbol", F.col("trade_id").alias("sell_trade_id"), F.col("order_id").alias("sell_order_id"),
        F.col("event_time").alias("sell_time"), F.col("quantity").alias("sell_qty"),
    ).withColumn("_qb", F.explode(F.array(*[_log_qty_bucket(F.col("sell_qty"), width) + F.lit(d) for d in (-1, 0, 1)])))
    cond = (F.col("buy_trade_id") != F.col("sell_trade_id")) & (
        F.abs(F.col("buy_qty") - F.col("sell_qty")) <= F.lit(qty_tol) * F.greatest("buy_qty", "sell_qty")
    )
    pairs = band_join(
        buys.filter(F.col("_qb").isNotNull()), sells.filter(F.col("_qb").isNotNull()), ["user_id", "symbol", "_qb"],
        "buy_time", "sell_time", -within_s, within_s, within_s, condition=cond, include_lower=True, include_upper=True,
    )
    return pairs.select(
        "user_id", "symbol", "buy_trade_id", "buy_order_id", "sell_trade_id", "sell_order_id",
        "buy_time", "sell_time", "buy_qty", "sell_qty",
    )


def wash_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell of nearly the same quantity by one user within five minutes."""
    return round_trips(_trades(spark, data_dir), _user_orders(spark, data_dir))


def fills_per_window(trades: DataFrame, user_orders: DataFrame, window: str = "1 hour", threshold: int = 10) -> DataFrame:
    """Users whose filled legs in a tumbling window exceed ``threshold``."""
    legs = owned_legs(trades, user_orders, "inner")
    return (
        legs.groupBy("user_id", F.window("event_time", window).start.alias("window_start"))
        .agg(F.count("*").alias("fills"), F.sum("quantity").alias("quantity"))
        .filter(F.col("fills") > threshold)
    )


def excessive_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than ten fills in an hour."""
    return fills_per_window(_trades(spark, data_dir), _user_orders(spark, data_dir))


def latest_state(user_orders: DataFrame) -> DataFrame:
    """Latest event per order: by event_time, then larger fill, then later lifecycle state.

    A single ``max`` over a struct whose leading fields are the ordering keys;
    it aggregates partially before the shuffle.
    """
    status = F.upper(strip(F.col("status")))
    rank = F.array_position(F.array(*[F.lit(s) for s in m.ORDER_STATUSES]), status)
    latest = F.max(
        F.struct(
            F.col("event_time").alias("event_time"), F.col("filled_quantity").alias("filled_quantity"),
            rank.alias("rank"), status.alias("status"), F.col("user_id").alias("user_id"),
            F.col("symbol").alias("symbol"), F.col("side").alias("side"), F.col("quantity").alias("quantity"),
        )
    )
    return (
        user_orders.groupBy("order_id").agg(latest.alias("s"))
        .select(
            "order_id", "s.user_id", "s.symbol", "s.side", "s.status", "s.filled_quantity", "s.quantity", "s.event_time",
            F.col("s.status").isin(*m.TERMINAL_STATUSES).alias("terminal"),
        )
    )


def latest_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each spot order."""
    return latest_state(_user_orders(spark, data_dir))
