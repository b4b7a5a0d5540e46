"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.stored import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for each node of ``edges`` (columns ``a``, ``b``) that is not the smallest of its component.

    ``component`` is the smallest node that can be reached.  Each step links the neighbours of a
    node to the smallest of them, first the larger neighbours and then the smaller ones, until
    every component is a star.  A node's neighbours are only ever reduced to a minimum and joined
    back, so a node with very many links is spread over tasks like any skewed join key.
    Links with a null end and links of a node to itself count as none.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(smaller.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
