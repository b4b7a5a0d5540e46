"""Log severity inference and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords looked for in a log body, and the severity text and number each implies.
SEVERITY_KEYWORDS = (
    (("alert", "crit", "emerg", "fatal"), "fatal", 21),
    (("error", "err"), "error", 17),
    (("warn", "notice"), "warn", 13),
    (("debug", "dbug"), "debug", 5),
    (("trace",), "trace", 1),
)
DEFAULT_SEVERITY = ("info", 9)
# Only the start of the body is scanned.
SCAN_CHARS = 256

_KEYWORD_RE = "(" + "|".join(k for words, _, _ in SEVERITY_KEYWORDS for k in words) + ")"


def _lookup(kind: int) -> Column:
    pairs = []
    for words, text, number in SEVERITY_KEYWORDS:
        for w in words:
            pairs += [F.lit(w), F.lit(text if kind == 0 else number)]
    return F.create_map(*pairs)


def inferred_severity(body: Column) -> tuple[Column, Column]:
    """(text, number) of the leftmost keyword in the first 256 characters of ``body``,
    in any letter case and with no word boundary; info/9 when there is none."""
    head = F.lower(F.substring(F.coalesce(body, F.lit("")), 1, SCAN_CHARS))
    word = F.regexp_extract(head, _KEYWORD_RE, 1)
    text = F.coalesce(F.element_at(_lookup(0), word), F.lit(DEFAULT_SEVERITY[0]))
    number = F.coalesce(F.element_at(_lookup(1), word), F.lit(DEFAULT_SEVERITY[1])).cast("int")
    return text, number


def resolve_severity(text: Column, number: Column, string_body: Column) -> tuple[Column, Column]:
    """Severity after inference and lower-casing.

    Inference happens only when the number is 0 or absent and the text is empty
    or absent; a half-set pair is kept as sent.  A body that is not a string
    infers info/9.  The text is lower-cased afterwards in every case.
    """
    unset = (F.coalesce(number, F.lit(0)) == 0) & (F.coalesce(text, F.lit("")) == "")
    inf_text, inf_number = inferred_severity(string_body)
    out_text = F.when(unset, inf_text).otherwise(F.coalesce(text, F.lit("")))
    out_number = F.when(unset, inf_number).otherwise(F.coalesce(number, F.lit(0))).cast("int")
    return F.lower(out_text), out_number
