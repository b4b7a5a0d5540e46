"""Run the library's reference SQL in DuckDB over the landed tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tidewatch.sources.tables import LANDED_TABLES
from tidewatch.sqlfiles import load_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", "nan" if math.isnan(v) else float(f"{v:.10g}"))
        if isinstance(v, tuple):
            return tuple(k(x) for x in v)
        return (type(v).__name__, repr(v))

    return repr(tuple(k(v) for v in row))


def normalized(records) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def same(a, b) -> bool:
    """Equal values, floats within a relative 1e-9 (NaN equal to NaN)."""
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def mismatches(got: list, expected: list) -> list:
    if len(got) != len(expected):
        return [("row counts", len(got), len(expected))]
    return [(g, e) for g, e in zip(got, expected) if not same(g, e)]


def compare(df, con, sql_name: str) -> tuple[list, list, list, list]:
    """(spark rows, duckdb rows, spark columns, duckdb columns), normalized and sorted alike."""
    rel = con.execute(load_sql(sql_name))
    dcols = [d[0] for d in rel.description]
    return normalized(df.collect()), normalized(rel.fetchall()), df.columns, dcols
