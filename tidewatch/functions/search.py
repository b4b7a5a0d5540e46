"""Structured search conditions over columns and attribute maps, and typed JSON paths.

A field is a column name, or ``map_column[key]`` for a key of a map column such
as ``LogAttributes[user.tier]``; a missing key reads as NULL, which no
condition except ``missing`` accepts.  Conditions combine with ``&``, ``|``
and ``~`` like any Column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAP_FIELD = re.compile(r"^(\w+)\[(.+)\]$")


def field(name: str) -> Column:
    m = _MAP_FIELD.match(name)
    if m:
        return F.try_element_at(F.col(m.group(1)), F.lit(m.group(2)))
    return F.col(name)


def equals(name: str, value) -> Column:
    """Exact equality on text (case and white space matter)."""
    return F.coalesce(field(name) == F.lit(value), F.lit(False))


def contains(name: str, text: str, ignore_case: bool = True) -> Column:
    f = field(name)
    return F.coalesce(F.lower(f).contains(text.lower()) if ignore_case else f.contains(text), F.lit(False))


def between(name: str, low: float | None = None, high: float | None = None) -> Column:
    """The field read as a number lies in [low, high]; missing or non-numeric values fail."""
    v = field(name).try_cast("double")
    cond = v.isNotNull()
    if low is not None:
        cond = cond & (v >= low)
    if high is not None:
        cond = cond & (v <= high)
    return F.coalesce(cond, F.lit(False))


def exists(name: str) -> Column:
    m = _MAP_FIELD.match(name)
    if m:
        return F.coalesce(F.map_contains_key(F.col(m.group(1)), F.lit(m.group(2))), F.lit(False))
    return F.col(name).isNotNull()


def missing(name: str) -> Column:
    return ~exists(name)


def all_of(*conditions: Column) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def json_path(column: str, path: str, kind: str, strict: bool = True) -> Column:
    """A typed value at ``path`` (``$.a.b``) of a JSON text column; NULL when absent.

    With ``strict`` the JSON value must already have that type (an integer path
    does not accept ``"12"`` or ``12.5``); otherwise it is cast when possible.
    """
    v = F.try_variant_get(F.try_parse_json(F.col(column)), path, "variant")
    value = F.try_variant_get(v, "$", kind)
    if not strict:
        return value
    t = F.schema_of_variant(v)
    expected = {
        "string": t == "STRING",
        "bigint": t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        "int": t.isin("INT", "SMALLINT", "TINYINT"),
        "double": t.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
        "boolean": t == "BOOLEAN",
    }.get(kind, F.lit(True))
    return F.when(expected, value)
