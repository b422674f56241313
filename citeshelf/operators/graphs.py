"""Iterative graph algorithms built on joins and aggregations. Each pass is materialized to truncate the lineage."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeshelf.functions.numbers import coalesce_zero, total
from citeshelf.operators.joins import (
    MAX_HASHED_ROWS_PER_TASK,
    hot_keys,
    lookup_join,
    union_tables,
)
from citeshelf.sources.scratch import materialize

ITERATIONS_PER_PASS = 7
MIN_NODES_PER_TASK = 1_000
POOL_NODE_ID = 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter("node != other")
    return non_loop_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has the columns `node` and `other`. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) never add edges and shorten a chain geometrically.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        neighbours = _symmetrize_edges(edges)
        nodes = neighbours.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return edges.withColumnRenamed("other", "root")
        hot_nodes = hot_keys(neighbours, "node")

        # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        min_nodes = nodes.select("node", F.least("node", "lowest").alias("lowest"))
        large_star = lookup_join(
            neighbours.filter("other > node"), min_nodes, "node", hot=hot_nodes
        )
        edges = large_star.select(
            F.col("other").alias("node"), F.col("lowest").alias("other")
        )

        # Small star: connect each node and its smaller neighbours to the smallest of them.
        small_star = lookup_join(
            edges,
            edges.groupBy("node").agg(F.min("other").alias("lowest")),
            "node",
            hot=hot_nodes,
        )
        source_node = F.when(
            F.col("other") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("other"))
        edges = materialize(
            small_star.select(
                source_node.alias("node"), F.col("lowest").alias("other")
            ).distinct()
        )


def find_terminal_nodes(links: DataFrame) -> DataFrame:
    """Map each `node` to the `end` of its path, where `links` gives each `node` exactly one `next`.

    A path that enters a cycle ends at the cycle's smallest node. Uses pointer jumping: each pass doubles the
    distance that `next` spans, while `lowest` tracks the smallest node visited.
    """
    paths = materialize(links.select("node", "next", F.col("node").alias("lowest")))
    previous_target_count = None
    while True:
        successors = paths.toDF("next", "next_after", "lowest_after")
        joined = materialize(lookup_join(paths, successors, "next", "left"))
        unresolved = joined.dropna(subset="next_after")
        target_count, updated_count = unresolved.agg(
            F.count_distinct("next"), F.count_if(F.expr("lowest_after < lowest"))
        ).first()
        # Once the set of targets stops shrinking, every unresolved path has entered a cycle.
        if target_count == 0 or (
            target_count == previous_target_count and updated_count == 0
        ):
            return joined.select(
                "node", F.coalesce("lowest_after", "next").alias("end")
            )
        previous_target_count = target_count
        paths = joined.select(
            "node",
            F.coalesce("next_after", "next").alias("next"),
            F.least("lowest", "lowest_after").alias("lowest"),
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add a weighted PageRank `score` to each node, iterating until the L1 change falls below `tolerance`.

    `nodes` has one row per `node` and `edges` has `node`, `target` and `weight`; both are read several times.
    Teleport and dangling-node mass goes to a virtual pool node, which redistributes it uniformly. An iteration is
    therefore one join and one sum with no total to collect in between, and several iterations share one materialized
    pass and one shuffle of the transitions.
    Scores are shuffled too: a broadcast would send all of them through the driver on every iteration.
    """
    hash_node, size = _build_node_hasher(nodes)
    hashed_edges = edges.select(hash_node("node"), hash_node("target"), "weight")
    transitions = _build_transitions(
        nodes.select(hash_node("node")), hashed_edges, damping, size
    )
    hot_nodes = hot_keys(transitions, "node")
    # Each task shuffles its own partial sum per target, so use no more tasks than the core or node count requires.
    num_tasks = max(
        nodes.sparkSession.sparkContext.defaultParallelism,
        size // MAX_HASHED_ROWS_PER_TASK + 1,
    )
    num_tasks = min(num_tasks, size // MIN_NODES_PER_TASK + 1)

    def propagate(ranks: DataFrame) -> DataFrame:
        joined = lookup_join(
            transitions,
            ranks.hint("shuffle_hash"),
            "node",
            hot=hot_nodes,
            tasks=num_tasks,
        )
        return joined.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(share * mass) AS mass")
        )

    def propagate_with_previous(ranks: DataFrame) -> DataFrame:
        combined = union_tables(
            [propagate(ranks), ranks.withColumnRenamed("mass", "earlier")]
        )
        return combined.groupBy("node").agg(
            *[total(name).alias(name) for name in ("mass", "earlier")]
        )

    ranks = (
        transitions.filter(F.col("node") == POOL_NODE_ID)
        .select("target", "share")
        .toDF("node", "mass")
    )
    # Each iteration shrinks the residual by at least the damping factor, which bounds the number of passes.
    for _ in range(math.ceil(math.log(tolerance / 2, damping) / ITERATIONS_PER_PASS)):
        for _ in range(ITERATIONS_PER_PASS - 1):
            ranks = propagate(ranks)
        ranks = materialize(propagate_with_previous(ranks.select("node", "mass")))
        residual, pool_mass = ranks.agg(
            total(F.expr("abs(mass - earlier)")),
            total("mass", F.col("node") == POOL_NODE_ID),
        ).first()
        if residual < tolerance:
            break
    scored = nodes.join(
        ranks.select(F.col("node").alias("number"), "mass"),
        hash_node("node") == F.col("number"),
        "left",
    )
    return scored.select(
        *nodes.columns, (coalesce_zero("mass") + pool_mass / size).alias("score")
    )


def _build_node_hasher(nodes: DataFrame) -> tuple[Callable[[str], Column], int]:
    """Return a node hash function and the node count (at least 1).

    Nodes are hashed because numeric join keys are faster. The hash is checked for collisions, including with the pool.
    """
    for seed in itertools.count():

        def hash_node(column: str, seed: int = seed) -> Column:
            return F.xxhash64(F.lit(seed), column).alias(column)

        hashes = nodes.select(hash_node("node"))
        size, distinct_count = hashes.agg(
            F.count("*"), F.count_distinct(F.nullif("node", F.lit(POOL_NODE_ID)))
        ).first()
        if size == distinct_count:
            return hash_node, max(size, 1)


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, size: int
) -> DataFrame:
    """Compute the transition probability, `share`, per `node` and `target`. The pool uses the mean over all nodes."""
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = lookup_join(edges, out_weights, "node").withColumn(
        "share", damping * F.expr("weight / outgoing")
    )
    teleport_share = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    to_pool = nodes.join(out_weights, "node", "left").withColumns(
        {"target": F.lit(POOL_NODE_ID), "share": teleport_share}
    )
    transitions = materialize(
        union_tables([edge_transitions, to_pool]).select("node", "target", "share")
    )
    from_pool = (
        transitions.groupBy("target")
        .agg((F.sum("share") / size).alias("share"))
        .withColumn("node", F.lit(POOL_NODE_ID))
    )
    return union_tables([transitions, materialize(from_pool)]).filter(
        "node IS NOT NULL AND target IS NOT NULL"
    )
