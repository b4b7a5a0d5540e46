"""Relational operators against brute-force versions on small rows built here (ties, gaps, odd keys included)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tidewatch.operators.asof import asof_join
from tidewatch.operators.intervals import band_join
from tidewatch.operators.quantiles import exact_quantiles
from tidewatch.operators.series import previous_point
from tidewatch.operators.sessions import gap_parts
from tidewatch.operators.trees import resolve_roots

T0 = dt.datetime(2026, 2, 1)


def ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(7)
    # One hot key with most rows, a few small keys, repeated instants and day boundaries.
    rows = []
    for i in range(400):
        key = 1 if rng.random() < 0.6 else rng.randint(2, 6)
        rows.append((i, key, ts(rng.choice([rng.randint(0, 5 * 86400), 86400, 86400 * 2 - 1, 3600 * 5])), float(rng.randint(1, 50))))
    return rows


def test_band_join_matches_nested_loops(spark, events):
    left = spark.createDataFrame([(i, k, t) for i, k, t, _ in events], "lid int, k int, lt timestamp")
    right = spark.createDataFrame([(i, k, t) for i, k, t, _ in events], "rid int, k int, rt timestamp")
    got = sorted(tuple(r) for r in band_join(left, right, ["k"], "lt", "rt", 0, 3600, 3600).select("lid", "rid").collect())
    want = sorted(
        (a, b) for a, ka, ta, _ in events for b, kb, tb, _ in events
        if ka == kb and ta <= tb < ta + dt.timedelta(hours=1)
    )
    assert got == want


def test_band_join_closed_symmetric(spark, events):
    left = spark.createDataFrame([(i, k, t) for i, k, t, _ in events], "lid int, k int, lt timestamp")
    right = spark.createDataFrame([(i, k, t) for i, k, t, _ in events], "rid int, k int, rt timestamp")
    got = sorted(tuple(r) for r in band_join(left, right, ["k"], "lt", "rt", -300, 300, 300, include_upper=True).select("lid", "rid").collect())
    want = sorted(
        (a, b) for a, ka, ta, _ in events for b, kb, tb, _ in events
        if ka == kb and abs((tb - ta).total_seconds()) <= 300
    )
    assert got == want


def test_asof_join_takes_latest_at_or_before(spark, events):
    left = spark.createDataFrame([(i, k, t) for i, k, t, _ in events[:200]], "id int, k int, t timestamp")
    right = spark.createDataFrame([(k, t, v) for _, k, t, v in events[200:]], "k int, rt timestamp, v double")
    got = {r.id: (r.rt, r.v) for r in asof_join(left, right, ["k"], "t", "rt", ["rt", "v"]).collect()}
    for i, k, t, _ in events[:200]:
        cands = [(rt, v) for _, kk, rt, v in events[200:] if kk == k and rt <= t]
        best = max(cands, key=lambda c: c[0]) if cands else (None, None)
        assert got[i][0] == best[0]
        if best[0] is not None:
            assert got[i][1] in {v for rt, v in cands if rt == best[0]}


def test_previous_point_crosses_chunks(spark, events):
    distinct = {(k, t): v for _, k, t, v in events}
    df = spark.createDataFrame([(k, t, v) for (k, t), v in distinct.items()], "k int, t timestamp, v double")
    got = {(r.k, r.t): (r.prev_time, r.prev_value) for r in previous_point(df, ["k"], "t", "v").collect()}
    for (k, t), _ in distinct.items():
        earlier = sorted(tt for kk, tt in distinct if kk == k and tt < t)
        want = (earlier[-1], distinct[(k, earlier[-1])]) if earlier else (None, None)
        assert got[(k, t)] == want


def test_gap_parts_match_sequential_scan(spark, events):
    df = spark.createDataFrame([(i, k, t) for i, k, t, _ in events], "id int, k int, t timestamp")
    got = {r.id: r.part_no for r in gap_parts(df, ["k"], "t", 1800, order=["id"]).collect()}
    for key in {k for _, k, _, _ in events}:
        seq = sorted((t, i) for i, k, t, _ in events if k == key)
        part, prev = 0, None
        for t, i in seq:
            if prev is None or (t - prev).total_seconds() > 1800:
                part += 1
            prev = t
            assert got[i] == part


def test_gap_parts_exact_gap_stays(spark):
    df = spark.createDataFrame([(1, ts(0)), (1, ts(1800)), (1, ts(3601))], "k int, t timestamp")
    assert sorted(r.part_no for r in gap_parts(df, ["k"], "t", 1800).collect()) == [1, 1, 2]


@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 0.99, 1.0])
def test_exact_quantiles_linear_interpolation(spark, events, q):
    df = spark.createDataFrame([(k, v) for _, k, _, v in events], "k int, v double")
    got = {r.k: (r.n, r.p) for r in exact_quantiles(df, ["k"], "v", {"p": q}).collect()}
    for key in {k for _, k, _, _ in events}:
        vals = [v for _, k, _, v in events if k == key]
        assert got[key][0] == len(vals)
        assert got[key][1] == pytest.approx(float(np.quantile(vals, q, method="linear")))


def test_resolve_roots_depths_and_missing_parents(spark):
    # Two traces: a chain 1-2-3-4, a broken parent (5 -> 99 missing) and a cycle 7 <-> 8.
    edges = [("a", "1", None), ("a", "2", "1"), ("a", "3", "2"), ("a", "4", "3"), ("a", "5", None), ("a", "6", "5"),
             ("b", "7", "8"), ("b", "8", "7"), ("b", "9", None)]
    df = spark.createDataFrame(edges, "tr string, n string, p string")
    got = {(r.tr, r.n): (r.depth, r.root) for r in resolve_roots(df, ["tr"], "n", "p").collect()}
    assert got[("a", "4")] == (3, "1")
    assert got[("a", "1")] == (0, "1")
    assert got[("a", "6")] == (1, "5")
    assert got[("b", "7")] == (0, "7") and got[("b", "8")] == (0, "8")
    assert got[("b", "9")] == (0, "9")
