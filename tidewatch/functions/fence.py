"""An optimization fence for expensive decoders.

Catalyst pushes a filter below the projection that computes its columns and
substitutes the column definitions into the predicate.  For a decoder that
means ``from_json(value)`` is re-evaluated once per field the predicate
touches, below the projection that evaluates it again.  Passing the decoded
columns through a one-row ``inline`` generator stops that: a predicate on
generated columns cannot move below the generator, so every row is parsed
once and then filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fenced(df: DataFrame) -> DataFrame:
    """The same rows and columns, with later filters kept above the computation of ``df``."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
