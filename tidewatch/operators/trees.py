"""Roots and depths of parent-pointer trees by pointer doubling.

Only nodes between a root and a leaf take part in the rounds: each that has not found its root jumps to its ancestor's
ancestor, so a chain of length L takes about log2(L) rounds of one join.  One more join gives all other nodes the
result of their parent.  Every round is checkpointed to keep the lineage short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import checkpoint_root


def resolve_roots(edges: DataFrame, scope: Sequence[str], node: str, parent: str) -> DataFrame:
    """For rows (``scope``..., ``node``, ``parent``) with ``parent`` NULL for roots, return (``scope``..., ``node``, ``depth``, ``root``).

    Nodes on a cycle are roots, and nodes below one belong to the first of its nodes on their way up.
    """
    checkpoint_root(edges.sparkSession)
    rows = edges.select(*scope, F.col(node).alias("_n"), F.col(parent).alias("_p"))
    parents = rows.where("_p IS NOT NULL").select(*scope, F.col("_p").alias("_n")).distinct()
    # _a is an ancestor _d steps up, and the root once _done.
    start = [F.col("_p").alias("_a"), F.lit(1).alias("_d"), F.lit(False).alias("_done")]
    state = rows.where("_p IS NOT NULL").join(parents, [*scope, "_n"], "left_semi").select(*scope, "_n", "_p", *start).checkpoint()
    heads, before, steps = None, None, 1
    while waiting := state.where("NOT _done").count():
        if waiting == before and steps >= waiting:
            # Without a root above them, all ways up have come to a cycle by now, and lead to each of its nodes.
            found = state.where("NOT _done").select(*scope, F.col("_a").alias("_n")).distinct().withColumn("_head", F.lit(True)).checkpoint()
            heads = found if heads is None else heads.unionByName(found)
            again = state.where("NOT _done").drop("_a", "_d", "_done").join(found, [*scope, "_n"], "left").select(
                *scope, "_n", "_p", F.when(F.col("_head"), F.col("_n")).otherwise(F.col("_p")).alias("_a"),
                F.when(F.col("_head"), 0).otherwise(1).alias("_d"), F.coalesce("_head", F.lit(False)).alias("_done"))
            state, before, steps = state.where("_done").unionByName(again).checkpoint(), None, 1
            continue
        above = state.select(*scope, F.col("_n").alias("_a"), F.col("_a").alias("_a2"), F.col("_d").alias("_d2"), F.col("_done").alias("_done2"))
        moved = state.where("NOT _done").join(above, [*scope, "_a"], "left").select(
            *scope, "_n", "_p", F.coalesce("_a2", "_a").alias("_a"), (F.col("_d") + F.coalesce("_d2", F.lit(0))).alias("_d"), F.coalesce("_done2", F.lit(True)).alias("_done"))
        state, before, steps = state.where("_done").unionByName(moved).checkpoint(), waiting, steps * 2
    if heads is not None:
        rows = rows.join(heads, [*scope, "_n"], "left").withColumn("_p", F.when(F.col("_head").isNull(), F.col("_p"))).drop("_head")
    above = state.select(*scope, F.col("_n").alias("_p"), "_a", "_d")
    return rows.join(above, [*scope, "_p"], "left").select(
        *scope, F.col("_n").alias(node), F.when(F.col("_p").isNull(), 0).otherwise(F.coalesce("_d", F.lit(0)) + 1).cast("int").alias("depth"),
        F.coalesce("_a", "_p", "_n").alias("root"))
