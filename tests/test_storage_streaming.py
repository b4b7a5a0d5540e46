"""Stored tables and streams: idempotent appends, archives that replay, retention limits,
compacted layout, and streams that equal the batch result across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.duck import mismatches, normalized
from tidewatch.plans import storage
from tidewatch.session import scratch_path
from tidewatch.sources.orders import ORDER_TOPICS, ingest_orders
from tidewatch.sources.tables import read_table
from tidewatch.streaming.ingest import ingest_orders_stream
from tidewatch.streaming.tails import TAIL_COLUMNS, error_filter, tail_logs
from tidewatch.streaming.views import read_view
from tidewatch.sources.otlp import ingest_otlp_logs


def test_backfill_rerun_appends_nothing(spark, sf001):
    raw = read_table(spark, sf001, "order_messages")
    table = scratch_path(spark, "orders-test")
    first = storage.backfill(spark, table, raw.filter(F.col("kafka_ts") < F.lit("2026-02-10").cast("timestamp")))
    n1 = first.count()
    second = storage.backfill(spark, table, raw)
    third = storage.backfill(spark, table, raw)
    assert n1 > 0 and second.count() > 0
    assert third.count() == 0
    stored = spark.read.parquet(table)
    assert stored.count() == stored.select(*storage.ORDER_IDENTITY).distinct().count()


def test_archive_replays_through_order_ingest(spark, sf001):
    path = scratch_path(spark, "archive-test")
    archived = storage.archive_messages(spark, sf001, path)
    replayed = ingest_orders(archived.filter(F.col("topic").isin(*ORDER_TOPICS)).select("topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"))
    direct = ingest_orders(read_table(spark, sf001, "order_messages"))
    assert not mismatches(normalized(replayed.collect()), normalized(direct.collect()))


def test_compaction_sorts_files_and_keeps_rows(spark, sf001):
    out = storage.compact_trades(spark, sf001)
    files = out.withColumn("_f", F.input_file_name()).select("_f", "symbol", "event_time").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r._f, []).append((r.symbol, r.event_time))
    for rows in by_file.values():
        assert rows == sorted(rows)
    assert out.count() == read_table(spark, sf001, "trades").count()


def _land(src_file: str, folder: str, table: str, parts: int) -> list[str]:
    data = pq.read_table(src_file)
    step = (data.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = f"{folder}/{table}-{i:04d}.parquet"
        names.append(name)
        pq.write_table(data.slice(i * step, step), name)
    return names


def test_a_stream_starts_on_an_empty_folder(spark, sf0001, tmp_path):
    from tidewatch.streaming.views import read_topics

    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    for expected in (0, read_table(spark, sf0001, "order_messages").where(F.col("topic") == ORDER_TOPICS[1]).count()):
        stream = read_topics(spark, [ORDER_TOPICS[1]], str(landing), "order_messages")
        stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(str(out)).awaitTermination()
        assert spark.read.schema(stream.schema).parquet(str(out)).count() == expected
        _land(f"{sf0001}/order_messages.parquet", str(landing), "order_messages", 2)


def test_order_stream_equals_batch_across_restarts(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _land(f"{sf001}/order_messages.parquet", str(staged), "order_messages", 3)
    out = scratch_path(spark, "stream-orders")
    paths = {k: f"{out}/{k}" for k in ("table", "quarantine", "archive", "checkpoint")}
    for f in files:
        os.replace(f, landing / os.path.basename(f))
        ingest_orders_stream(spark, str(landing), paths["table"], paths["quarantine"], paths["archive"], paths["checkpoint"]).awaitTermination()
    ingest_orders_stream(spark, str(landing), paths["table"], paths["quarantine"], paths["archive"], paths["checkpoint"]).awaitTermination()
    streamed = read_view(spark, paths["table"]).drop("month")
    batch = ingest_orders(read_table(spark, sf001, "order_messages"))
    assert not mismatches(normalized(streamed.collect()), normalized(batch.select(*streamed.columns).collect()))
    raw = read_table(spark, sf001, "order_messages")
    assert read_view(spark, paths["archive"]).count() == raw.count()
    assert read_view(spark, paths["quarantine"]).count() + batch.count() == raw.count()


def test_live_tail_equals_batch_filter_and_resumes(spark, sf001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _land(f"{sf001}/otel_log_docs.parquet", str(tmp_path), "otel_log_docs", 2)
    sink, checkpoint = scratch_path(spark, "tail-test"), scratch_path(spark, "tail-test-cp")
    cond = error_filter("order-api")
    for f in files:
        os.replace(f, landing / os.path.basename(f))
        tail_logs(spark, str(landing), sink, checkpoint, cond).awaitTermination()
    tail_logs(spark, str(landing), sink, checkpoint, cond).awaitTermination()
    got = read_view(spark, sink).select(*TAIL_COLUMNS)
    want = ingest_otlp_logs(read_table(spark, sf001, "otel_log_docs")).filter(cond).select(*TAIL_COLUMNS)
    assert normalized(got.collect()) == normalized(want.collect())


def test_live_tail_reads_a_table_that_landed_as_a_folder(spark, sf0001, tmp_path):
    from tidewatch.streaming.tails import live_tail_errors

    docs = read_table(spark, sf0001, "otel_log_docs")
    docs.repartition(3).write.parquet(str(tmp_path / "otel_log_docs.parquet"))
    want = ingest_otlp_logs(docs).filter(error_filter("order-api")).select(*TAIL_COLUMNS).collect()
    assert want and normalized(live_tail_errors(spark, str(tmp_path)).collect()) == normalized(want)


def _in_pieces(source: str, landing, table: str, pieces: int, seed: int | None):
    """Land rows of ``source`` piece by piece, shuffled or, without a ``seed``, by time; yields after each piece."""
    rows = pq.read_table(f"{source}/{table}.parquet")
    order = list(range(rows.num_rows))
    if seed is None:
        rows = rows.sort_by("event_time")
    else:
        random.Random(seed).shuffle(order)
    size = -(-len(order) // pieces)
    for i in range(pieces):
        pq.write_table(rows.take(order[i * size : (i + 1) * size]), str(landing / f"{table}-{i:04d}.parquet"))
        yield


def test_streaming_book_equals_batch_for_any_order_of_arrival(spark, sf0001, tmp_path):
    from tidewatch.plans.books import rebuild
    from tidewatch.streaming.books import rebuild_stream, rebuilt_books
    from tidewatch.streaming.views import landed_stream

    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for _ in _in_pieces(sf0001, landing, "book_updates", 3, 1):
        rebuild_stream(landed_stream(spark, str(landing), "book_updates"), out, str(tmp_path / "cp")).awaitTermination()
    want = rebuild(read_table(spark, sf0001, "book_updates"))
    assert sorted(rebuilt_books(spark, out).collect()) == sorted(want.collect())


def test_streamed_alerts_equal_the_batch_rules(spark, sf0001, tmp_path):
    from tidewatch.plans import alerts
    from tidewatch.streaming.alerts import WINDOW_RULES, read_alerts, start_alert_streams

    landing = tmp_path / "landing"
    landing.mkdir()
    feeds = ["logins", "transfers", *(feed for feed, _, _ in WINDOW_RULES.values())]
    for _ in zip(*(_in_pieces(sf0001, landing, feed, 2, None if feed in feeds[:2] else 2) for feed in feeds)):
        for query in start_alert_streams(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "cp")):
            query.awaitTermination()
    rules = [*WINDOW_RULES, "new_ip_withdrawal"]
    want = alerts.union_alerts(spark, sf0001).filter(F.col("rule").isin(*rules)).collect()
    assert sorted(read_alerts(spark, str(tmp_path / "out")).collect()) == sorted(want)


def test_streamed_alerts_read_tables_that_landed_as_folders(spark, sf0001, tmp_path):
    from tidewatch.streaming.alerts import WINDOW_RULES, stream_alerts

    for feed in ("logins", "transfers", *(feed for feed, _, _ in WINDOW_RULES.values())):
        spark.read.parquet(f"{sf0001}/{feed}.parquet").repartition(2).write.parquet(str(tmp_path / f"{feed}.parquet"))
    want = stream_alerts(spark, sf0001).collect()
    assert want and sorted(stream_alerts(spark, str(tmp_path)).collect()) == sorted(want)


def test_streamed_withdrawals_up_to_an_hour_after_a_new_ip(spark, tmp_path):
    from tidewatch.streaming.alerts import start_new_ip_alerts

    noon = dt.datetime(2026, 2, 3, 12)
    login = lambda i, hours, ip: {"event_id": i, "event_time": noon + dt.timedelta(hours=hours), "user_id": 7, "ip": ip, "user_agent": ""}
    move = lambda i, seconds: {"event_id": i, "event_time": noon + dt.timedelta(seconds=seconds), "user_id": 7, "kind": "withdrawal", "asset": "X",
                               "amount": 5000.0 + i, "origin": "backend", "address": None}
    landing, times = tmp_path / "landing", {"event_time": pa.timestamp("us", tz="UTC")}
    landing.mkdir()
    # Made-up rows: the withdrawals at 59:59 and 60:00 after the login from the second IP land before the logins.
    for name, rows in (("transfers-0", [move(1, 3599), move(2, 3600)]), ("logins-0", [login(1, -5, "10.0.0.1")]), ("logins-1", [login(2, 0, "10.0.0.2")]), ("transfers-1", [move(3, -1)])):
        table = pa.Table.from_pylist(rows)
        pq.write_table(table.set_column(1, pa.field("event_time", times["event_time"]), table["event_time"].cast(times["event_time"])), str(landing / f"{name}.parquet"))
        if name != "transfers-0":
            start_new_ip_alerts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "cp")).awaitTermination()
    assert [(r.entity_id, r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [("7", 5001.0)]


def test_streamed_join_keeps_its_state_in_few_partitions(spark, sf0001, tmp_path):
    from tidewatch.streaming.alerts import start_new_ip_alerts

    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        query = start_new_ip_alerts(spark, sf0001, str(tmp_path / "out"), str(tmp_path / "cp"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert {state["numShufflePartitions"] for progress in query.recentProgress for state in progress["stateOperators"]} == {16}


def test_streaming_first_seen_ips_equal_batch(spark, sf001, tmp_path):
    from tidewatch.plans.accounts import first_seen
    from tidewatch.streaming.logins import first_seen_stream
    from tidewatch.streaming.views import landed_stream

    schema = pq.read_schema(f"{sf001}/logins.parquet")
    src = pq.read_table(f"{sf001}/logins.parquet").to_pandas().sort_values(["event_time", "event_id"]).reset_index(drop=True)
    order = []
    for start in range(0, len(src), 15):
        block = list(range(start, min(start + 15, len(src))))
        random.Random(start).shuffle(block)
        order += block
    shuffled = src.iloc[order].reset_index(drop=True)
    # A made-up login far in the future moves the watermark past every real login at the end.
    marker = shuffled.iloc[[0]].copy()
    marker["event_id"], marker["user_id"], marker["ip"] = -1, -1, "0.0.0.0"
    marker["event_time"] = marker["event_time"] + pd.Timedelta(days=365)
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "cp")
    parts = [shuffled.iloc[i: i + 150] for i in range(0, len(shuffled), 150)] + [marker]
    for i, part in enumerate(parts + [None]):
        if part is not None:
            pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), str(landing / f"logins-{i:04d}.parquet"))
        q = first_seen_stream(landed_stream(spark, str(landing), "logins"), "1 day", expire_after_days=None).writeStream.format(
            "parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink)
        q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(sink).filter("user_id >= 0").select("user_id", "ip", "event_id", "first_seen", "is_new").collect())
    want = sorted(tuple(r) for r in first_seen(read_table(spark, sf001, "logins")).select("user_id", "ip", "event_id", "first_seen", "is_new").collect())
    assert got == want


def test_dedupe_events_batch_and_stream(spark, sf001, tmp_path):
    from tidewatch.operators.dedupe import dedupe_events
    from tidewatch.streaming.views import landed_stream

    logins = read_table(spark, sf001, "logins")
    assert dedupe_events(logins, ["event_id"]).count() == logins.select("event_id").distinct().count()
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(f"{sf001}/logins.parquet", str(landing), "logins", 2)
    stream = dedupe_events(landed_stream(spark, str(landing), "logins"), ["event_id"], "event_time", "1 day")
    sink = str(tmp_path / "out")
    stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(sink).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == out.select("event_id").distinct().count() == logins.select("event_id").distinct().count()


def test_sentiment_and_ticker_streams_equal_batch(spark, sf001, tmp_path):
    from tidewatch.sources.social import ingest_social_sentiment
    from tidewatch.sources.ticks import ingest_ticks
    from tidewatch.streaming.ingest import ingest_sentiment_stream, ingest_ticks_stream

    landing = tmp_path / "landing"
    landing.mkdir()
    _land(f"{sf001}/sentiment_messages.parquet", str(landing), "sentiment_messages", 2)
    _land(f"{sf001}/ticker_frames.parquet", str(landing), "ticker_frames", 2)
    out = tmp_path / "out"
    ingest_sentiment_stream(spark, str(landing), str(out / "s"), str(out / "sq"), str(out / "scp")).awaitTermination()
    ingest_ticks_stream(spark, str(landing), str(out / "t"), str(out / "tq"), str(out / "tcp"), every=None, max_rows=200).awaitTermination()
    s_got = read_view(spark, str(out / "s"))
    s_want = ingest_social_sentiment(read_table(spark, sf001, "sentiment_messages"))
    assert not mismatches(normalized(s_got.collect()), normalized(s_want.select(*s_got.columns).collect()))
    t_got = read_view(spark, str(out / "t"))
    t_want = ingest_ticks(read_table(spark, sf001, "ticker_frames"))
    assert not mismatches(normalized(t_got.collect()), normalized(t_want.select(*t_got.columns).collect()))
    per_file = t_got.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 200


def test_sentiment_quarantine_keeps_every_rejected_message(spark, sf001):
    from tidewatch.sources.social import ingest_social_sentiment, sentiment_rejects

    raw = read_table(spark, sf001, "sentiment_messages")
    rejected = sentiment_rejects(raw)
    assert rejected.filter("reject_reason IS NULL").count() == 0
    assert rejected.count() + ingest_social_sentiment(raw).count() == raw.count()
    assert rejected.filter("reject_reason = 'bad_json'").count() > 0
