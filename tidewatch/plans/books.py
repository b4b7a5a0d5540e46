"""Order-book jobs: loading, top-N levels, L2 conflation, book rebuild, liquidity drops and thinning."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.series import previous_point
from tidewatch.sources import books as b
from tidewatch.sources.tables import read_table


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_updates")


def ingest_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book snapshots and deltas with levels ordered best first."""
    return b.ingest_book_snapshots(_books(spark, data_dir))


def top_levels(books: DataFrame, n: int = 10) -> DataFrame:
    """The best ``n`` positive levels of each message: bids by falling, asks by rising price."""
    return books.select(
        "seq", "symbol", "event_time", "update_type", b.best_levels("bids", True, n).alias("bids"), b.best_levels("asks", False, n).alias("asks")
    )


def top_n_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten levels of every book message."""
    return top_levels(_books(spark, data_dir))


def level_changes(books: DataFrame, types=("delta",)) -> DataFrame:
    """One row per listed level of each message: (symbol, event_time, seq, side, pos, price, qty)."""
    rows = books.filter(F.col("update_type").isin(*types))
    sides = F.array(
        F.struct(F.lit("bid").alias("side"), F.coalesce("bids", F.array().cast(f"array<{b.LEVEL}>")).alias("levels")),
        F.struct(F.lit("ask").alias("side"), F.coalesce("asks", F.array().cast(f"array<{b.LEVEL}>")).alias("levels")),
    )
    per_side = rows.select("symbol", "event_time", "seq", F.explode(sides).alias("s"))
    return per_side.select(
        "symbol", "event_time", "seq", F.col("s.side").alias("side"), F.posexplode("s.levels").alias("pos", "level")
    ).select("symbol", "event_time", "seq", "side", "pos", F.col("level.price").alias("price"), F.col("level.qty").alias("qty"))


def conflate(books: DataFrame, window: str = "100 milliseconds") -> DataFrame:
    """Last quantity per symbol, side and price in each window of deltas, and how many changes merged."""
    changes = level_changes(books, ("delta",))
    return (
        changes.groupBy("symbol", F.window("event_time", window).start.alias("window_start"), "side", "price")
        .agg(
            F.max_by("qty", F.struct("seq", "pos")).alias("qty"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("changes"),
        )
    )


def conflate_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book deltas conflated to 100-millisecond windows."""
    return conflate(_books(spark, data_dir))


BOOK_OUT = "symbol string, seq bigint, event_time timestamp, bids array<struct<price:double,qty:double>>, asks array<struct<price:double,qty:double>>"


def _replay_epoch(pdf: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Apply one epoch's updates in order and emit the top ``depth`` levels after each."""
    pdf = pdf.sort_values(["event_time", "seq"], kind="mergesort")
    bids: dict[float, float] = {}
    asks: dict[float, float] = {}
    out_bids, out_asks = [], []
    for kind, bl, al in zip(pdf["update_type"], pdf["bids"], pdf["asks"]):
        if kind == "snapshot":
            bids.clear()
            asks.clear()
        for book, levels in ((bids, bl), (asks, al)):
            if levels is None:
                continue
            for lv in levels:
                price, qty = lv["price"], lv["qty"]
                if qty is None or price is None:
                    continue
                if qty > 0:
                    book[price] = qty
                else:
                    book.pop(price, None)
        out_bids.append([{"price": p, "qty": bids[p]} for p in sorted(bids, reverse=True)[:depth]])
        out_asks.append([{"price": p, "qty": asks[p]} for p in sorted(asks)[:depth]])
    return pd.DataFrame(
        {"symbol": pdf["symbol"].values, "seq": pdf["seq"].values, "event_time": pdf["event_time"].values, "bids": out_bids, "asks": out_asks}
    )


def rebuild(books: DataFrame, depth: int = 10) -> DataFrame:
    """The book after every update, per symbol in (event_time, seq) order.

    A snapshot resets the book, so the replay is split into epochs: the
    updates from one snapshot up to the next.  Each (symbol, epoch) is an
    independent group replayed by a small pandas fold (``applyInPandas``), so a
    busy symbol is spread over its snapshots instead of forming one group.
    Epoch numbers come from a running count of snapshots, computed per (symbol,
    day) with a carried offset so that no window holds a symbol's whole
    history.
    """
    rows = books.filter(F.col("update_type").isin(*b.UPDATE_TYPES)).select("symbol", "seq", "event_time", "update_type", "bids", "asks")
    is_snap = (F.col("update_type") == "snapshot").cast("long")
    day = F.date_trunc("day", F.col("event_time"))
    with_day = rows.withColumn("_day", day).withColumn("_snap", is_snap)
    w = Window.partitionBy("symbol", "_day").orderBy("event_time", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = with_day.withColumn("_local", F.sum("_snap").over(w))
    per_day = with_day.groupBy("symbol", "_day").agg(F.sum("_snap").alias("_n"))
    offsets = per_day.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("symbol", "_day", "_offset")
    epochs = local.join(offsets, ["symbol", "_day"]).withColumn("epoch", F.col("_offset") + F.col("_local")).drop("_day", "_snap", "_local", "_offset")
    return epochs.groupBy("symbol", "epoch").applyInPandas(lambda pdf: _replay_epoch(pdf, depth), BOOK_OUT)


def rebuild_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten levels of each symbol's book after every update."""
    return rebuild(_books(spark, data_dir))


def _spread_depth(df: DataFrame, n: int = 10) -> DataFrame:
    best_b = b.best_levels("bids", True, n)
    best_a = b.best_levels("asks", False, n)
    lv = df.select("*", best_b.alias("_b"), best_a.alias("_a"))
    bid, ask = F.col("_b")[0]["price"], F.col("_a")[0]["price"]
    mid = (bid + ask) / 2
    return lv.filter((F.size("_b") > 0) & (F.size("_a") > 0)).select(
        "*", F.expr("aggregate(_b, 0D, (acc, l) -> acc + l.qty) + aggregate(_a, 0D, (acc, l) -> acc + l.qty)").alias("depth"), F.try_divide(ask - bid, mid).alias("spread"),
        bid.alias("best_bid"), ask.alias("best_ask"),
    ).drop("_b", "_a")


def liquidity(books: DataFrame, pct: float = 0.5, n: int = 10) -> DataFrame:
    """Minutes whose last usable snapshot shows top-``n`` depth below (1 - pct) x, or
    spread above (1 + pct) x, that of the symbol's previous minute with one."""
    snaps = _spread_depth(books.filter(F.col("update_type") == "snapshot"), n)
    last = snaps.groupBy("symbol", F.date_trunc("minute", "event_time").alias("window_start")).agg(
        F.max_by(F.struct("depth", "spread"), F.struct("event_time", "seq")).alias("m")
    )
    prev = previous_point(last, ["symbol"], "window_start", "m")
    cur = prev.filter(F.col("prev_value").isNotNull())
    drop = cur.filter(F.col("m.depth") < F.lit(1 - pct) * F.col("prev_value.depth")).select(
        "symbol", "window_start", F.lit("depth_drop").alias("reason"), F.col("m.depth").alias("value"), F.col("prev_value.depth").alias("previous")
    )
    widen = cur.filter(F.col("m.spread") > F.lit(1 + pct) * F.col("prev_value.spread")).select(
        "symbol", "window_start", F.lit("spread_widen").alias("reason"), F.col("m.spread").alias("value"), F.col("prev_value.spread").alias("previous")
    )
    return drop.unionByName(widen)


def liquidity_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute liquidity drops: depth halved or spread widened by half."""
    return liquidity(_books(spark, data_dir))


def thin(books: DataFrame, min_change: float = 0.001) -> DataFrame:
    """Snapshots kept: the first of each symbol and minute, or one whose best bid or ask
    moved by more than ``min_change`` (relative) since the symbol's previous snapshot."""
    snaps = books.filter(F.col("update_type") == "snapshot").select(
        "seq", "symbol", "event_time",
        F.get(b.best_levels("bids", True, 1), 0)["price"].alias("best_bid"),
        F.get(b.best_levels("asks", False, 1), 0)["price"].alias("best_ask"),
    )
    minute = F.date_trunc("minute", "event_time")
    first_in_minute = F.row_number().over(Window.partitionBy("symbol", minute).orderBy("event_time", "seq")) == 1
    ordered = snaps.withColumn("_ord", F.struct("event_time", "seq")).withColumn("_best", F.struct("best_bid", "best_ask"))
    prev = _previous_snapshot(ordered)
    is_moved = F.coalesce(_moved(F.col("best_bid"), F.col("_prev.best_bid"), min_change), F.lit(False)) | F.coalesce(
        _moved(F.col("best_ask"), F.col("_prev.best_ask"), min_change), F.lit(False)
    )
    flagged = prev.withColumn("_first", first_in_minute)
    return flagged.filter(F.col("_first") | is_moved).select(
        "seq", "symbol", "event_time", "best_bid", "best_ask",
        F.when(F.col("_first"), F.lit("first_in_minute")).otherwise(F.lit("moved")).alias("reason"),
    )


def _moved(cur: Column, old: Column, min_change: float) -> Column:
    return F.abs(cur - old) > F.lit(min_change) * F.abs(old)


def _previous_snapshot(snaps: DataFrame) -> DataFrame:
    """Each snapshot with the best prices of the symbol's previous snapshot, by (event_time, seq).

    Per (symbol, day) ``lag``, with each day's first snapshot taking the last of
    the symbol's latest earlier day from a one-row-per-day summary.
    """
    day = F.date_trunc("day", "event_time")
    w = Window.partitionBy("symbol", "_day").orderBy("event_time", "seq")
    local = snaps.withColumn("_day", day).withColumn("_lp", F.lag("_best").over(w))
    last = local.groupBy("symbol", "_day").agg(F.max_by("_best", "_ord").alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy("symbol").orderBy("_day"))).select("symbol", "_day", "_carry")
    return local.join(carry, ["symbol", "_day"], "left").withColumn(
        "_prev", F.when(F.col("_lp").isNotNull(), F.col("_lp")).otherwise(F.col("_carry"))
    ).drop("_day", "_lp", "_carry")


def thin_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots thinned to one a minute unless the best prices moved by more than 0.1%."""
    return thin(_books(spark, data_dir))


def daily_spread(books: DataFrame) -> DataFrame:
    """Mean relative spread of snapshots per symbol and day."""
    s = _spread_depth(books.filter(F.col("update_type") == "snapshot"))
    return s.groupBy("symbol", F.to_date("event_time").alias("day")).agg(F.avg("spread").alias("rel_spread"))
