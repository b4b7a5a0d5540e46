"""Nearest neighbours through low-dimensional stable projections.

Vectors are projected with a Gaussian matrix, so squared projected distance over squared true distance follows a
chi-square law.  A kd-tree over the projections yields candidates in rising projected distance; each is verified on
the original vectors until a closer vector that far out in the projection has become improbable.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def chi_square_quantile(p: float, degrees: int) -> float:
    """The ``p`` quantile for an even number of degrees of freedom, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def kd_leaves(points: np.ndarray, size: int = 64) -> list[np.ndarray]:
    """The leaves of a kd-tree that halves its widest side, as row numbers."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        order = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        waiting += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return leaves


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(np.float64)


def _search(rows: pa.Table, queries: pa.Table, k: int, degrees: int, limit: float) -> pa.Table:
    found: list[tuple[int, int, float]] = []
    if rows.num_rows and queries.num_rows:
        points, ids, wanted = _matrix(rows), rows.column("vec_id").to_numpy(), _matrix(queries)
        project = np.random.default_rng(7).standard_normal((points.shape[1], degrees))
        low_points = points @ project
        leaves = kd_leaves(low_points)
        bottom, top = (np.array([f(low_points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
        for query, vector, at in zip(queries.column("vec_id").to_pylist(), wanted, wanted @ project):
            bound = (np.maximum(0, np.maximum(bottom - at, at - top)) ** 2).sum(axis=1)
            near, near_ids = np.zeros(0), np.zeros(0, np.int64)
            for leaf in np.argsort(bound):
                if len(near) == k and bound[leaf] > limit * near[-1] ** 2:
                    break
                inside = leaves[leaf][ids[leaves[leaf]] != query]
                near = np.append(near, np.sqrt(((points[inside] - vector) ** 2).sum(axis=1)))
                near_ids = np.append(near_ids, ids[inside])
                best = np.lexsort((near_ids, near))[:k]
                near, near_ids = near[best], near_ids[best]
            found += [(query, i, d) for i, d in zip(near_ids.tolist(), near.tolist())]
    q, i, d = zip(*found) if found else ((), (), ())
    return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()), "score": pa.array(d, pa.float64())})


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, degrees: int = 8, certainty: float = 0.99, block: int = 8192) -> DataFrame:
    """The ``k`` nearest ``rows`` of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that are null, zero or not finite take no part, a query
    is no neighbour of itself, ties go to the smaller id, and vectors of different lengths never meet.  Rows and
    queries are searched in blocks of about ``block`` each, so no task holds more, whatever the size of the tables.
    """
    def usable_rows(df: DataFrame) -> DataFrame:
        return df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("dim"))

    rows, queries = usable_rows(rows), usable_rows(queries).dropDuplicates(["vec_id"])
    n, m = rows.count() // block + 1, queries.count() // block + 1
    own = F.xxhash64("vec_id")
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    rows = rows.select("*", F.pmod(own, F.lit(n)).cast("int").alias("part"), every(m, "turn"))
    queries = queries.select("*", F.pmod(own, F.lit(m)).cast("int").alias("turn"), every(n, "part"))
    limit = chi_square_quantile(certainty, degrees)
    key = ["dim", "part", "turn"]
    found = rows.groupBy(*key).cogroup(queries.groupBy(*key)).applyInArrow(
        lambda a, b: _search(a, b, k, degrees, limit), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))
