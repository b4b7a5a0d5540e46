"""Near-duplicate vectors by comparing blocks of vectors, all with all or within cells of their signs.

Equal vectors are folded into one that counts for all.  The others are compared in blocks, and a task returns one row
per vector, its number of links and a tree of them, so a group costs no row per pair, however large.  Where comparing
all would cost more, vectors meet in cells instead: a cell holds those with the same signs of some random projections,
and there are as many sets of cells as it takes for a pair at the threshold to meet in one almost surely.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.components import connected_components
from tidewatch.llm.nearest import usable
from tidewatch.llm.stored import stored

_MOST_BITS, _SAMPLE = 30, 100_000


@lru_cache(8)
def _planes(dim: int, n: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((dim, n))


def _cells(vectors: pd.Series, sets: int, bits: int) -> pd.Series:
    """The cell of each vector in each set of cells: the signs of ``bits`` random projections."""
    powers = 1 << np.arange(bits)
    return pd.Series([(np.asarray(v, float) @ _planes(len(v), sets * bits) > 0).reshape(sets, bits) @ powers for v in vectors])


def _sets(bits: int, cosine: float, missed: float) -> int:
    """How many sets of cells leave a pair at the threshold apart in all of them with a chance of at most ``missed``."""
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return 1 if together == 1 else math.ceil(math.log(missed) / math.log1p(-together))


def _roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row connected with each row, once rows ``i`` and ``j`` are linked too."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root != root[root]).any():
            root = root[root]


def _compare(task: pa.Table, cosine: float) -> pa.Table:
    """Links between two parts of a cell, or within one: per linked row their number and the smallest connected row."""
    task = task.sort_by("part")
    n, (turn, low, high) = task.num_rows, (task.column(c)[0].as_py() for c in ("turn", "low", "high"))
    node, copies, part = (task.column(c).to_numpy() for c in ("node", "copies", "part"))
    x, cells = (task.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1) for c in ("vector", "cells"))
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(float)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    end = int((part == low).sum())
    begin = 0 if low == high else end
    links, root = np.zeros(n), np.arange(n)
    for start in range(0, end, 256):
        i, j = np.nonzero(x[start : min(start + 256, end)] @ x[begin:].T >= cosine)
        i, j = i + start, j + begin
        new = i < j
        for before in range(turn):  # a pair counts in the first set of cells where it meets
            new &= cells[i, before] != cells[j, before]
        i, j = i[new], j[new]
        links += np.bincount(i, copies[j], n) + np.bincount(j, copies[i], n)
        root = _roots(root, i, j)
    linked = links > 0
    return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})


def link_vectors(rows: DataFrame, cosine: float = 0.93, missed: float = 1e-6, block: int = 4096) -> DataFrame:
    """``vec_id, n_links, component_id, kept``, one row per distinct non-null ``vec_id`` of ``rows``.

    Vectors link when their labels are equal and not null and their cosine is at least ``cosine``.  ``rows`` has
    ``vec_id``, ``embedding`` and ``label``.  Vectors that are null, zero or not finite link with nothing; of rows that
    share a vec_id the smallest counts.  Tables too large to compare all vectors miss a link with a chance of at most
    ``missed``; others miss none.  A task compares at most two blocks of about ``block`` vectors.
    """
    rows = rows.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("vector"))
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "vectors")
    valid = rows.where(F.col("label").isNotNull() & usable("vector"))
    nodes = stored(valid.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")
    members = stored(valid.join(nodes, ["label", "vector"]).select("id", "node", "copies"), "members")

    def in_cells(df: DataFrame, sets: int, bits: int) -> DataFrame:
        cells = F.pandas_udf(lambda v: _cells(v, sets, bits), "array<long>")("vector") if bits else F.array(F.lit(0).cast("long"))
        return df.withColumn("dim", F.size("vector")).withColumn("cells", cells)

    # Comparing costs the square of a cell's size, and sending a vector about as much as comparing it with a block.
    n = nodes.count()
    share = min(1.0, _SAMPLE / max(n, 1))
    sample = in_cells(nodes.sample(share, 5), 1, _MOST_BITS).withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(_MOST_BITS), F.lit(3))))
    sizes = sample.groupBy("label", "dim", "bits", F.expr("cells[0] & (shiftleft(1L, bits) - 1)").alias("cell")).agg((F.count("*") / share).alias("n"))
    costs = {r["bits"]: _sets(r["bits"], cosine, missed) * (r["pairs"] + block * n) for r in sizes.groupBy("bits").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()}
    bits = min(costs, key=lambda b: (costs[b], b), default=0)

    placed = stored(in_cells(nodes, _sets(bits, cosine, missed), bits), "cells").select("*", F.posexplode("cells").alias("turn", "cell"))
    key = ["label", "dim", "turn", "cell"]
    parts = placed.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("parts"))
    placed = placed.join(parts, key).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = placed.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    found = stored(placed.groupBy(*key, "low", "high").applyInArrow(lambda t: _compare(t, cosine), "node long, links long, root long"), "compared")

    across = found.groupBy("node").agg(F.sum("links").alias("across"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = members.join(across, "node", "left").join(components, "node", "left")
    linked = linked.select("id", (F.col("copies") - 1 + F.coalesce("across", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
