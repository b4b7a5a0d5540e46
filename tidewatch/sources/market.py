"""Spot trades, spot order states, transfers and order-book messages into typed tables.

Every loader returns the accepted rows; a ``*_rejects`` twin returns the
quarantined rows with a reason.  Checks are plain column predicates, so the
whole load is one narrow, code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import strip

# Trade side names and their stored codes.
SIDE_CODES = {"BUY": 1, "SELL": 2}
# Order states in lifecycle order; a later state wins ties between events.
ORDER_STATUSES = ("NEW", "PARTIALLY_FILLED", "FILLED", "CANCELED", "REJECTED", "EXPIRED")
TERMINAL_STATUSES = ("FILLED", "CANCELED", "REJECTED", "EXPIRED")
TRANSFER_KINDS = ("deposit", "withdrawal")

TRADE_COLUMNS = ["event_time", "symbol", "trade_id", "price", "quantity", "side", "taker", "order_id", "metadata"]
USER_ORDER_COLUMNS = [
    "event_time", "user_id", "order_id", "symbol", "side", "type", "price", "quantity",
    "filled_quantity", "status", "metadata",
]


def normalized_side(side: Column) -> Column:
    return F.upper(strip(side))


def _trade_reason(df: DataFrame) -> Column:
    side = normalized_side(F.col("side"))
    return (
        F.when(side.isNull() | ~side.isin(*SIDE_CODES), F.lit("unknown_side"))
        .when(~(F.col("price") > 0), F.lit("bad_price"))
        .when(~(F.col("quantity") > 0), F.lit("bad_quantity"))
    )


def ingest_trades(trades: DataFrame) -> DataFrame:
    """Trade legs with a BUY or SELL side (after trim and upper-case) and positive price and quantity."""
    side = normalized_side(F.col("side"))
    code = F.when(side == "BUY", F.lit(1)).when(side == "SELL", F.lit(2))
    return trades.filter(_trade_reason(trades).isNull()).select(
        "event_time", "symbol", "trade_id", "price", "quantity", side.alias("side"),
        code.alias("side_code"), "taker", "order_id", "metadata",
    )


def trade_rejects(trades: DataFrame) -> DataFrame:
    return trades.withColumn("reject_reason", _trade_reason(trades)).filter(F.col("reject_reason").isNotNull())


def _user_order_reason(df: DataFrame) -> Column:
    status = F.upper(strip(F.col("status")))
    return (
        F.when(F.col("side").isNull() | ~F.col("side").isin(*SIDE_CODES), F.lit("unknown_side"))
        .when(status.isNull() | ~status.isin(*ORDER_STATUSES), F.lit("unknown_status"))
        .when(~((F.col("filled_quantity") >= 0) & (F.col("filled_quantity") <= F.col("quantity"))), F.lit("bad_fill"))
    )


def ingest_user_orders(orders: DataFrame) -> DataFrame:
    """Order state events with a known side and status (status upper-cased) and a fill within [0, quantity]."""
    return orders.filter(_user_order_reason(orders).isNull()).withColumn(
        "status", F.upper(strip(F.col("status")))
    ).select(*USER_ORDER_COLUMNS)


def user_order_rejects(orders: DataFrame) -> DataFrame:
    return orders.withColumn("reject_reason", _user_order_reason(orders)).filter(F.col("reject_reason").isNotNull())


def _kind(kind: Column) -> Column:
    k = F.lower(strip(kind))
    return F.when(k == "withdraw", F.lit("withdrawal")).otherwise(k)


def _transfer_reason(df: DataFrame) -> Column:
    return F.when(~_kind(F.col("kind")).isin(*TRANSFER_KINDS) | _kind(F.col("kind")).isNull(), F.lit("unknown_kind")).when(
        ~(F.col("amount") > 0), F.lit("bad_amount")
    )


def ingest_transfers(transfers: DataFrame) -> DataFrame:
    """One row per event_id with kind normalized to deposit or withdrawal and a positive amount."""
    distinct = transfers.dropDuplicates(["event_id"])
    return distinct.filter(_transfer_reason(distinct).isNull()).select(
        "event_id", "event_time", "user_id", _kind(F.col("kind")).alias("kind"), "asset", "amount", "origin"
    )


def transfer_rejects(transfers: DataFrame) -> DataFrame:
    distinct = transfers.dropDuplicates(["event_id"])
    return distinct.withColumn("reject_reason", _transfer_reason(distinct)).filter(F.col("reject_reason").isNotNull())


def withdrawals(transfers: DataFrame) -> DataFrame:
    return ingest_transfers(transfers).filter(F.col("kind") == "withdrawal")


def distinct_legs(trades: DataFrame) -> DataFrame:
    """Trade legs with repeated (trade_id, order_id) counted once."""
    return trades.dropDuplicates(["trade_id", "order_id"])


def order_owners(user_orders: DataFrame) -> DataFrame:
    """order_id -> user_id, one row per order (an order has one owner)."""
    return user_orders.groupBy("order_id").agg(F.max("user_id").alias("user_id"))
