"""Iterative graph algorithms on DataFrames.

Each iteration materializes its state, which truncates the lineage and measures whether the state is
small enough to broadcast. If it isn't, joins are salted to spread high-degree nodes across tasks.
PageRank's state is never broadcast, since it would be collected in full in each of dozens of steps.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.frames import union_all
from daybook.operators.joins import find_hot_keys, salted_join, join_with_known_size
from daybook.scratch import (
    MaterializedTable,
    materialize_and_free_shuffles,
    materialize,
)

# Number of steps chained into one query plan between materializations.
_RANK_STEPS_PER_ROUND = 5
_HOPS_PER_ROUND = 5


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, component) for edges (source, target), using the minimum node as component ID.

    The minimum node itself is omitted. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    grows, and a path graph converges in a logarithmic number of iterations.
    """
    oriented_edges = input_edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    edges = materialize(oriented_edges.filter(F.col("high") != F.col("low")).distinct())
    changed = edges.n_rows > 0
    while changed:
        updated_edges = _small_star(_large_star(edges), edges.n_bytes)
        previous = edges
        edges = materialize(updated_edges, moving=F.bool_or("moved"))
        previous.discard()
        changed = edges.metrics["moving"]
    return edges.rows.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: MaterializedTable) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = _min_neighbours(edges.rows).withColumnRenamed("high", "low")
    return (
        join_with_known_size(edges.rows, parents, ["low"], "left", edges.n_bytes)
        .groupBy("high", F.coalesce("least", "low").alias("low"))
        .agg(F.bool_or(F.isnotnull("least")).alias("moved"))
    )


def _small_star(edges: DataFrame, edges_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    needs_update = F.col("low") != F.col("least")
    return (
        join_with_known_size(
            edges, _min_neighbours(edges), ["high"], "left", edges_bytes
        )
        .select(
            F.when(needs_update, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
            (needs_update | F.col("moved")).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return (node, rank) for distinct nodes (node) and their edges (source, target, weight).

    The ranks sum to 1, and each is within the relative `tolerance` of the fixed point.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    # Use numeric IDs to avoid joining and shuffling potentially long node names in every step.
    node_ids = materialize(nodes.withColumn("number", F.monotonically_increasing_id()))
    for endpoint in ("source", "target"):
        joined_df = join_with_known_size(
            edges,
            node_ids.rows.toDF(endpoint, "number"),
            [endpoint],
            "inner",
            node_ids.n_bytes,
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("number", endpoint)
    indexed_edges = materialize_and_free_shuffles(edges)
    ranks = _compute_ranks(
        node_ids.rows.select(F.col("number").alias("node")),
        indexed_edges.rows,
        damping,
        tolerance,
    )
    indexed_edges.discard()
    return node_ids.rows.join(ranks.withColumnRenamed("node", "number"), "number").drop(
        "number"
    )


def _compute_ranks(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    state = materialize(nodes.withColumn("rank", F.lit(1.0)), total=F.sum("rank"))
    n_nodes = state.n_rows
    hot_keys = find_hot_keys(edges, ["source"])
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    normalized_edges = salted_join(
        edges, out_weights, ["source"], "inner", hot_keys
    ).select(
        F.col("source").alias("node"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    # Self-loops with a null share keep every node in the result and carry its previous rank.
    self_loops = nodes.withColumn("target", F.col("node"))
    transitions = materialize_and_free_shuffles(
        union_all([normalized_edges, self_loops])
    )

    # Solving rank = teleport + transitions * rank and normalizing the result handles dangling
    # nodes, since their rank is redistributed uniformly like any other teleport.
    def update_ranks(ranks: DataFrame, teleport: float) -> DataFrame:
        return (
            salted_join(
                transitions.rows,
                ranks.select("node", "rank"),
                ["node"],
                "inner",
                hot_keys,
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                F.expr(f"coalesce(sum(share * rank), 0) + {teleport!r}D AS rank"),
                F.expr("sum(if(share IS NULL, rank, 0)) AS before"),
            )
        )

    # A relative change of c in one step bounds the relative error by c * error_factor, and
    # normalizing the ranks at most doubles it.
    error_factor = math.log(max(n_nodes, 1) / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    teleport, max_change = 1 - damping, math.inf if n_nodes else 0.0
    while 2 * max_change * error_factor > tolerance:
        previous, ranks = state, state.rows
        for _ in range(_RANK_STEPS_PER_ROUND):
            ranks = update_ranks(ranks, teleport)
        state = materialize_and_free_shuffles(
            ranks,
            total=F.sum("rank"),
            lost=F.expr("avg(before - rank)"),
            change=F.expr("max(abs(1 - before / rank))"),
        )
        previous.discard()
        # Any teleport value gives the same normalized result. The one that keeps the total rank
        # constant converges in far fewer steps.
        teleport += state.metrics["lost"]
        max_change = state.metrics["change"]
    transitions.discard()
    return state.rows.select(
        "node", (F.col("rank") / F.lit(state.metrics["total"])).alias("rank")
    )


def hop_distances(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, distance) for all nodes reachable from `start_nodes` (node), using BFS.

    `edges` (source, target) is read once per hop, so it should be materialized.
    """
    out_edges = edges.select(F.col("source").alias("node"), "target")
    targets = materialize(edges.select(F.col("target").alias("node")).distinct())
    max_distance = F.max("distance")
    visited = materialize(
        start_nodes.select("node", F.lit(0).alias("distance")).distinct(),
        farthest=max_distance,
    )
    frontier_bytes = max(targets.n_bytes, visited.n_bytes)
    targets.discard()

    distance = 0
    while visited.metrics["farthest"] == distance:
        frontier = visited.rows.filter(F.col("distance") == distance).select("node")
        levels = [visited.rows]
        for _ in range(_HOPS_PER_ROUND):
            distance += 1
            frontier = (
                join_with_known_size(
                    out_edges, frontier, ["node"], "left_semi", frontier_bytes
                )
                .select(F.col("target").alias("node"))
                .distinct()
            )
            levels.append(frontier.withColumn("distance", F.lit(distance)))
        min_distances = (
            union_all(levels).groupBy("node").agg(F.min("distance").alias("distance"))
        )
        previous = visited
        visited = materialize(min_distances, farthest=max_distance)
        previous.discard()
    return visited.rows
