"""Text cleaning, masking and shape expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups below are possessive (``*+``): Java's matcher recurses for each repeat of others and overflows on long texts.

# Masks applied to post text, in this order: (pattern, replacement).  An address is looked for only where a run of its characters begins.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PHONE_PATTERN = r"\+?\d(?:[ -]*+\d){8,}+"
HANDLE_PATTERN = r"@[\p{L}\p{N}_]+"
MASKS = (
    (EMAIL_PATTERN, "[email]"),
    (IPV4_PATTERN, "[ip]"),
    (PHONE_PATTERN, "[phone]"),
    (HANDLE_PATTERN, "[user]"),
)
_WHITESPACE = r"(?U)\s+"


def collapse_whitespace(text: Column) -> Column:
    """Runs of (Unicode) white space become one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(text, _WHITESPACE, " "))


def redact(text: Column) -> tuple[Column, Column]:
    """(clean text, number of masks applied) for the masks above, in order."""
    current = text
    count = F.lit(0)
    for pattern, replacement in MASKS:
        count = count + F.coalesce(F.regexp_count(current, F.lit(pattern)), F.lit(0))
        current = F.regexp_replace(current, pattern, replacement)
    return collapse_whitespace(current), count.cast("int")


# Literals masked when grouping database statements by shape.  A doubled quote belongs to the literal if another quote can still close it.
SQL_STRING_LITERAL = r"'(?:[^']++|''(?=[^']*+'))*+'"
SQL_NUMBER_LITERAL = r"\b\d+(?:\.\d+)?\b"


def statement_shape(statement: Column) -> Column:
    """A statement with string and numeric literals replaced by ``?`` and white space collapsed."""
    s = F.regexp_replace(statement, SQL_STRING_LITERAL, "?")
    s = F.regexp_replace(s, SQL_NUMBER_LITERAL, "?")
    return collapse_whitespace(s)


def word_count(text: Column) -> Column:
    """Number of white-space-separated words (0 for empty or NULL text)."""
    t = collapse_whitespace(F.coalesce(text, F.lit("")))
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, " "))).cast("bigint")


def is_one_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing else: no second object, no trailing characters."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(strip(text).startswith("{") & alone, F.lit(False))


def strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
