"""Graph jobs over edge lists, by iterated joins.

Each round is one join of the current state with itself (pointer jumping), so the number of
rounds grows with the logarithm of the longest path. The state is checkpointed to the shared
checkpoint folder every round, which keeps the plan short and lets a lost executor's work be re-read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.sources.workspace import shared_checkpoint_dir


def chain_top(nodes: DataFrame, node: str, parent: str, out=("top_id", "depth")) -> DataFrame:
    """For each node, the end of its parent chain and the number of hops to it.

    A chain ends at a node whose parent is NULL (the node itself, 0 hops) or at a parent id that
    is not a node (that id, reached by the last hop). Chains that loop give NULL for both.
    `nodes` has one row per node.
    """
    spark = nodes.sparkSession
    shared_checkpoint_dir(spark)
    top, depth = out
    base = nodes.select(F.col(node).alias("_n"), F.col(parent).alias("_p"))
    known = base.select(F.col("_n").alias("_k"))
    state = (
        base.join(known, base["_p"] == known["_k"], "left")
        .select(
            "_n",
            F.when(F.col("_p").isNull(), F.col("_n")).otherwise(F.col("_p")).alias("_ptr"),
            F.when(F.col("_p").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("_d"),
            (F.col("_p").isNull() | F.col("_k").isNull()).alias("_done"),
        )
        .checkpoint(eager=True)
    )
    total = state.count()
    rounds = int(math.ceil(math.log2(max(total, 2)))) + 2
    for _ in range(rounds):
        pending = state.where(~F.col("_done")).count()
        if pending == 0:
            break
        hop = state.select(
            F.col("_n").alias("_h"), F.col("_ptr").alias("_hptr"), F.col("_d").alias("_hd"), F.col("_done").alias("_hdone")
        )
        state = (
            state.join(hop, state["_ptr"] == hop["_h"], "left")
            .select(
                "_n",
                F.when(F.col("_done"), F.col("_ptr")).otherwise(F.col("_hptr")).alias("_ptr"),
                F.when(F.col("_done"), F.col("_d")).otherwise(F.col("_d") + F.col("_hd")).alias("_d"),
                F.when(F.col("_done"), F.lit(True)).otherwise(F.col("_hdone")).alias("_done"),
            )
            .checkpoint(eager=True)
        )
    return state.select(
        F.col("_n").alias(node),
        F.when(F.col("_done"), F.col("_ptr")).alias(top),
        F.when(F.col("_done"), F.col("_d")).cast("int").alias(depth),
    )


def connected_components(edges: DataFrame, src: str, dst: str, node_out: str = "node", label_out: str = "component") -> DataFrame:
    """Labels every node with the smallest node of its connected component (edges taken undirected).

    Each round hooks every node that has a smaller neighbour to its smallest one, follows the hooks
    to their ends, and replaces the remaining edges by edges between those ends. Every round removes
    at least one end from each component that still has edges, and the work is over when no edge is
    left, so paths of any length are labelled in full. Edges with a NULL end are ignored.
    """
    spark = edges.sparkSession
    shared_checkpoint_dir(spark)
    known = edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    links = _ordered_links(known, F.col("_a"), F.col("_b"))
    labels = (
        known.select(F.explode(F.array("_a", "_b")).alias("_v")).distinct().withColumn("_l", F.col("_v")).checkpoint()
    )
    while not links.isEmpty():
        hooks = links.groupBy("_b").agg(F.min("_a").alias("_a"))
        ends = chain_top(hooks, "_b", "_a", out=("_end", "_hops")).select(F.col("_b").alias("_n"), "_end")
        labels = (
            labels.join(ends, labels["_l"] == ends["_n"], "left")
            .select("_v", F.coalesce("_end", "_l").alias("_l"))
            .checkpoint()
        )
        low = ends.select(F.col("_n").alias("_na"), F.col("_end").alias("_ea"))
        moved = links.join(ends, links["_b"] == ends["_n"]).join(low, F.col("_a") == F.col("_na"), "left")
        links = _ordered_links(moved, F.coalesce("_ea", "_a"), F.col("_end"))
    return labels.select(F.col("_v").alias(node_out), F.col("_l").alias(label_out))


def _ordered_links(df: DataFrame, a, b) -> DataFrame:
    """Distinct links between different nodes, the smaller node first."""
    return (
        df.select(F.least(a, b).alias("_a"), F.greatest(a, b).alias("_b")).where("_a < _b").distinct().checkpoint()
    )


def shortest_paths(edges: DataFrame, src: str, dst: str, length: str, out=("from", "to", "distance", "direct")) -> DataFrame:
    """The length of the shortest way between every two different nodes that edges connect, in their direction.

    Of parallel edges the shortest counts, and its length is also returned as `direct` (NULL where a pair
    has none). Edges with a NULL end or a length that is NULL, negative or not a number are ignored.
    Each round prolongs only the ways that became shorter in the last one, by one edge, and the work is
    over when none did, so there are as many rounds as edges on the longest of the ways.
    """
    shared_checkpoint_dir(edges.sparkSession)
    a, b, c = out[0], out[1], F.col(length)
    known = edges.where((F.col(src) != F.col(dst)) & (c >= 0) & ~F.isnan(c))
    roads = known.groupBy(F.col(src).alias("_a"), F.col(dst).alias("_b")).agg(F.min(c).alias("_km")).checkpoint()
    onward = roads.select(F.col("_a").alias("_b"), F.col("_b").alias("_c"), F.col("_km").alias("_more"))
    best = fresh = roads
    while not fresh.isEmpty():
        longer = (
            fresh.join(onward, "_b").where("_a != _c").groupBy("_a", F.col("_c").alias("_b")).agg(F.min(F.col("_km") + F.col("_more")).alias("_new"))
        )
        fresh = (
            longer.join(best, ["_a", "_b"], "left").where("_km IS NULL OR _new < _km").select("_a", "_b", F.col("_new").alias("_km")).checkpoint()
        )
        best = best.union(fresh).groupBy("_a", "_b").agg(F.min("_km").alias("_km")).checkpoint()
    direct = roads.withColumnRenamed("_km", "_direct")
    return best.join(direct, ["_a", "_b"], "left").select(
        F.col("_a").alias(a), F.col("_b").alias(b), F.col("_km").alias(out[2]), F.col("_direct").alias(out[3])
    )


def _loops(nodes: DataFrame) -> DataFrame:
    """`_n` and `_loop`, the smallest node of its loop, for the nodes on loops; every `_n` has its parent `_p` in `nodes`.

    Following parents for as many hops as there are nodes ends on a loop, and reaches every node on one.
    """
    state = nodes.select("_n", F.col("_p").alias("_ptr"), F.col("_n").alias("_least")).checkpoint()
    hops, total = 1, state.count()
    while hops < total:
        hop = state.select(F.col("_n").alias("_ptr"), F.col("_ptr").alias("_next"), F.col("_least").alias("_other"))
        state = state.join(hop, "_ptr").select("_n", F.col("_next").alias("_ptr"), F.least("_least", "_other").alias("_least")).checkpoint()
        hops *= 2
    reached = state.select(F.col("_ptr").alias("_n")).distinct()
    return state.join(reached, "_n").select("_n", F.col("_least").alias("_loop"))


def descendant_totals(nodes: DataFrame, node: str, parent: str, values: list[str]) -> DataFrame:
    """For each node, the sums of `values` over all nodes below it at any level, without its own.

    Sums travel up in strides that double every round, so a chain of any depth takes a logarithmic number
    of rounds, and there is never more than one row for each node. Nodes on a loop are all below each
    other: a loop is summed up as one node, of which each member then leaves out its own values. NULL
    values add nothing. `nodes` has one row per node; a parent that is no node is no parent.
    """
    shared_checkpoint_dir(nodes.sparkSession)
    base = nodes.where(F.col(node).isNotNull()).select(
        F.col(node).alias("_n"), F.col(parent).alias("_parent"), *[F.coalesce(v, F.lit(0)).alias(f"_own{i}") for i, v in enumerate(values)]
    )
    base = base.join(base.select(F.col("_n").alias("_p")), F.col("_parent") == F.col("_p"), "left").drop("_parent").checkpoint()
    endless = chain_top(base, "_n", "_p").where("top_id IS NULL").select("_n")
    loops = _loops(base.join(endless, "_n").select("_n", "_p")).checkpoint()
    above = loops.select(F.col("_n").alias("_p"), F.col("_loop").alias("_above"))
    placed = base.join(loops, "_n", "left").join(above, "_p", "left").withColumn("_id", F.coalesce("_loop", "_n")).checkpoint()
    up = F.when(F.col("_loop").isNull(), F.coalesce("_above", "_p"))
    sums = [f"_sum{i}" for i in range(len(values))]
    state = placed.groupBy("_id").agg(F.max(up).alias("_ptr"), *[F.sum(f"_own{i}").alias(s) for i, s in enumerate(sums)]).checkpoint()
    while not state.where("_ptr IS NOT NULL").isEmpty():
        passed = state.where("_ptr IS NOT NULL").groupBy(F.col("_ptr").alias("_id")).agg(*[F.sum(s).alias(f"{s}_below") for s in sums])
        hop = state.select(F.col("_id").alias("_ptr"), F.col("_ptr").alias("_next"))
        state = (
            state.join(passed, "_id", "left").join(hop, "_ptr", "left")
            .select("_id", F.col("_next").alias("_ptr"), *[(F.col(s) + F.coalesce(f"{s}_below", F.lit(0))).alias(s) for s in sums])
            .checkpoint()
        )
    return placed.join(state.drop("_ptr"), "_id").select(
        F.col("_n").alias(node), *[(F.col(s) - F.col(f"_own{i}")).alias(v) for i, (s, v) in enumerate(zip(sums, values, strict=True))]
    )
