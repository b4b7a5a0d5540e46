"""Attribute-map expressions: tagged OTLP values to text, JSON lifting and flattening.

Entries are handled as ``array<struct<k: string, v: variant, tagged: boolean>>`` so
that nested objects and arrays can be walked with higher-order functions; only
leaves are turned into text at the end.  Spark has no recursive expression, so
the few values nested deeper than three levels go through a pandas function.
The nested higher-order expressions are generated as SQL text and parsed once
by Spark (building them lambda by lambda from Python costs thousands of round
trips); each builder takes column names.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

# OTLP tagged value as read from JSON; nested values stay raw JSON text.
TAGGED_VALUE = (
    "struct<stringValue: string, boolValue: string, intValue: string, doubleValue: string, "
    "kvlistValue: string, arrayValue: string, bytesValue: string>"
)
KEY_VALUE_LIST = f"array<struct<key: string, value: {TAGGED_VALUE}>>"


def _q(name: str) -> str:
    return name if name.startswith("`") or "(" in name else "`" + name.replace(".", "`.`") + "`"


def tagged_text_sql(v: str) -> str:
    """Text of a tagged value: strings as is, booleans true/false, numbers as written,
    nested lists and maps as JSON text."""
    return (
        f"coalesce({v}.stringValue, lower({v}.boolValue), {v}.intValue, {v}.doubleValue, "
        f"{v}.kvlistValue, {v}.arrayValue, {v}.bytesValue)"
    )


def _text_entries_sql(kvs: str) -> str:
    return f"transform(coalesce({kvs}, array()), e -> named_struct('k', e.key, 'v', {tagged_text_sql('e.value')}))"


def _last_key_wins_sql(arr: str) -> str:
    return f"filter({arr}, (e, i) -> NOT exists(slice({arr}, i + 2, greatest(size({arr}), 1)), x -> x.k = e.k))"


def key_values_to_map(kvs: str) -> Column:
    """A sorted text map from a tagged key/value list column (the last duplicate key wins)."""
    return F.expr(f"map_from_entries(array_sort({_last_key_wins_sql(_text_entries_sql(_q(kvs)))}))")


def entries_from_key_values(kvs: str) -> Column:
    """Tagged key/value list to entries with text leaves; ``tagged`` marks nested lists and maps, still as sent."""
    return F.expr(
        f"transform(coalesce({_q(kvs)}, array()), e -> named_struct('k', e.key, 'v', cast({tagged_text_sql('e.value')} AS VARIANT), "
        "'tagged', e.value.kvlistValue IS NOT NULL OR e.value.arrayValue IS NOT NULL))"
    )


def entries_from_object(obj: str) -> Column:
    """Top-level entries of a variant column holding a JSON object."""
    return F.expr(
        f"transform(map_entries(try_variant_get({_q(obj)}, '$', 'map<string,variant>')), x -> named_struct('k', x.key, 'v', x.value, 'tagged', false))"
    )


_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-])"
_BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'


def numbers_as_text(json_text: Column) -> Column:
    """JSON text with each number in quotes, so that parsing keeps its digits as they were sent.

    Every match begins where the last one ended and skips whole strings, so digits inside strings stay as they are.
    """
    return F.regexp_replace(json_text, f"(?s){_BEFORE_NUMBER}({_NUMBER})", '$1"$2"')


def last_key_wins(entries: str) -> Column:
    """Drop entries whose key appears again later in the array column ``entries``."""
    return F.expr(_last_key_wins_sql(_q(entries)))


def _flatten_once_sql(arr: str) -> str:
    as_map = "try_variant_get(e.v, '$', 'map<string,variant>')"
    as_list = "try_variant_get(e.v, '$', 'array<variant>')"
    return (
        f"flatten(transform({arr}, e -> CASE "
        f"WHEN {as_map} IS NOT NULL THEN transform(map_entries({as_map}), x -> named_struct('k', concat(e.k, '.', x.key), 'v', x.value, 'tagged', false)) "
        f"WHEN {as_list} IS NOT NULL THEN transform({as_list}, (x, i) -> named_struct('k', concat(e.k, '.', cast(i AS STRING)), 'v', x, 'tagged', false)) "
        f"ELSE array(e) END))"
    )


def flatten_entries(entries: str, levels: int = 3) -> Column:
    """Nested objects become dotted keys (``a.b``) and arrays indexed keys (``a.0``), for the
    first ``levels`` levels; :func:`nested_json` and :func:`flatten_nested` do the rest."""
    sql = _q(entries)
    for _ in range(levels):
        sql = _flatten_once_sql(sql)
    return F.expr(sql)


_IS_NESTED = "coalesce(e.tagged OR schema_of_variant(e.v) RLIKE '^(OBJECT|ARRAY)', false)"


def leaf_entries(entries: str) -> Column:
    return F.expr(f"filter({_q(entries)}, e -> NOT {_IS_NESTED})")


def nested_json(entries: str) -> Column:
    """The entries that are still nested, as JSON text; NULL for most rows, which have none."""
    nested = f"filter({_q(entries)}, e -> {_IS_NESTED})"
    return F.expr(f"CASE WHEN exists({_q(entries)}, e -> {_IS_NESTED}) THEN to_json({nested}) END")


def _leaves(key: str, value, tagged: bool) -> dict[str, str | None]:
    """Dotted keys and texts below ``value``, however deep.  Tagged lists and maps name each value's type."""
    found, waiting = {}, [(key, value)]
    while waiting:
        key, value = waiting.pop()
        if tagged and isinstance(value, dict):
            inner = value.get("values", [])
            if "values" not in value and value:
                waiting.append((key, next(iter(value.values()))))
            waiting += [(f"{key}.{x['key']}", x.get("value")) if "key" in x else (f"{key}.{i}", x) for i, x in enumerate(inner)]
        elif isinstance(value, dict):
            waiting += [(f"{key}.{k}", x) for k, x in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{key}.{i}", x) for i, x in enumerate(value)]
        else:
            found[key] = str(value).lower() if isinstance(value, bool) else value
    return found


def _plain_json(value) -> str:
    """JSON text of a tagged value, without the tags and with numbers as they were sent."""
    if isinstance(value, dict) and isinstance(value.get("values"), list):
        inner = value["values"]
        if inner and all(isinstance(x, dict) and "key" in x for x in inner):
            return "{" + ",".join(f"{json.dumps(x['key'], ensure_ascii=False)}:{_plain_json(x.get('value'))}" for x in inner) + "}"
        return "[" + ",".join(map(_plain_json, inner)) + "]"
    if not isinstance(value, dict) or not value:
        return "null"
    kind, inner = next(iter(value.items()))
    if kind in ("kvlistValue", "arrayValue"):
        return ("{}" if kind == "kvlistValue" else "[]") if not (inner or {}).get("values") else _plain_json(inner)
    return str(inner).lower() if kind == "boolValue" else str(inner) if kind in ("intValue", "doubleValue") else json.dumps(inner, ensure_ascii=False)


def _plain_nested(nested: pd.Series) -> pd.Series:
    def plain(text: str | None) -> dict[str, str] | None:
        return None if text is None else {e["key"]: _plain_json({k: json.loads(v, parse_int=str, parse_float=str) for k, v in e["value"].items()}) for e in json.loads(text)}

    return nested.map(plain)


#: Nested values of a map body by key, as plain JSON text, from :func:`nested_key_values`.
plain_nested = F.pandas_udf(_plain_nested, MapType(StringType(), StringType())).asNondeterministic()


def nested_key_values(kvs: str) -> Column:
    """The entries of a tagged key/value list whose values are lists or maps, as JSON text; NULL for most rows, which have none."""
    nested = "e -> e.value.kvlistValue IS NOT NULL OR e.value.arrayValue IS NOT NULL"
    return F.expr(f"CASE WHEN exists({_q(kvs)}, {nested}) THEN to_json(transform(filter({_q(kvs)}, {nested}), "
                  "e -> named_struct('key', e.key, 'value', named_struct('kvlistValue', e.value.kvlistValue, 'arrayValue', e.value.arrayValue)))) END")


def _flatten_nested(nested: pd.Series) -> pd.Series:
    def flat(text: str | None) -> dict[str, str | None] | None:
        if text is None:
            return None
        found = {}
        for e in json.loads(text, parse_int=str, parse_float=str):
            value = json.loads(e["v"], parse_int=str, parse_float=str) if e["tagged"] else e["v"]
            found |= _leaves(e["k"], value, e["tagged"])
        return found

    return nested.map(flat)


#: Attributes below the entries of :func:`nested_json`, to any depth.  Marked nondeterministic so that
#: later filters do not copy the call into lambda functions, where Spark cannot run it.
flatten_nested = F.pandas_udf(_flatten_nested, MapType(StringType(), StringType())).asNondeterministic()


def _variant_text_sql(v: str) -> str:
    t = f"schema_of_variant({v})"
    return (
        f"CASE WHEN {t} = 'STRING' THEN try_variant_get({v}, '$', 'string') "
        f"WHEN {t} = 'BOOLEAN' THEN lower(try_variant_get({v}, '$', 'string')) "
        f"WHEN {t} = 'NULL' THEN CAST(NULL AS STRING) "
        f"ELSE to_json({v}) END"
    )


def entries_to_map(entries: str) -> Column:
    """A ``map<string,string>`` (keys sorted) from a variant entries column, the last
    duplicate key winning.  Leaves become text: strings as is, booleans true/false and
    numbers as written (see :func:`numbers_as_text`); anything still nested as JSON text."""
    arr = _q(entries)
    return F.expr(
        f"map_from_entries(array_sort(transform({_last_key_wins_sql(arr)}, "
        f"e -> named_struct('key', e.k, 'value', {_variant_text_sql('e.v')}))))"
    )


def upsert(base: str, overrides: str) -> Column:
    """Map upsert: keys of ``overrides`` win, other keys of ``base`` survive."""
    return F.expr(f"map_zip_with({_q(base)}, {_q(overrides)}, (k, a, b) -> coalesce(b, a))")


def add_missing(base: Column, defaults: Column) -> Column:
    """Map fill: keys already in ``base`` keep their value (even empty); absent keys take the default."""
    return F.map_zip_with(base, defaults, lambda k, a, b: F.when(F.map_contains_key(base, k), a).otherwise(b))


def map_text(m: Column) -> Column:
    """A map as ``{'k':'v',...}`` text with keys sorted, as the log CSV export writes it."""
    entries = F.array_sort(F.map_entries(m))
    items = F.transform(entries, lambda e: F.concat(F.lit("'"), e["key"], F.lit("':'"), F.coalesce(e["value"], F.lit("")), F.lit("'")))
    return F.concat(F.lit("{"), F.array_join(items, ","), F.lit("}"))
