"""Graph jobs: connected components of people and stage-flow ranking.

Connected components use the alternating large-star / small-star edge
rewriting of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014): every round is a pair of grouped aggregations and joins over the
edge list, the number of rounds grows like log(n), and the result is a star
around the smallest id of every component. Lineage is cut with reliable
checkpoints in the session's checkpoint folder.

Stage-flow ranking is the damped stationary distribution (PageRank) of the
stage transition graph, by power iteration over the sparse transitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a < b), without self-loops or repeats."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's smallest neighbour-or-self."""
    adj = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    low = adj.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = adj.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lower neighbours to the smallest of them."""
    low = edges.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
    lower = edges.select(F.col("b").alias("u"), F.col("a").alias("v")).join(low, "u")
    out = lower.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _canonical(out)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component id (smallest member id) of every node of an undirected edge list.

    ``edges`` has columns ``src`` and ``dst``; self-loops still make their
    node a member. Returns ``node`` and ``component``.
    """
    nodes = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    current = _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = not (nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty())
        current = nxt
        if not changed:
            break
    # Converged edges form stars (root, member) with the root the smallest id.
    roots = current.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def person_graph_components(messages: DataFrame) -> DataFrame:
    """People grouped into components of who messaged whom, with sizes."""
    edges = messages.where(F.col("fromId").isNotNull() & F.col("toId").isNotNull()).select(
        F.col("fromId").alias("src"), F.col("toId").alias("dst")
    )
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("component_id"), "component_size"
    )


# Steps of the power iteration between two checkpoints.
STEPS_PER_CHECKPOINT = 10


def stage_flow_rank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Damped stationary distribution of the stage transition graph.

    ``transitions`` has ``from_stage``, ``to_stage`` and ``transitions``. Stages
    without outgoing transitions jump uniformly; ``w = d * w P + (1 - d) / n``.

    Uniform jumps add the same amount to every stage, so they only scale the
    vector that ``x = d * x P + 1 / n`` gives without them. That vector is
    iterated, and its sum made 1 at the end; no step needs a result on the
    driver.
    """
    edges = transitions.select("from_stage", "to_stage", F.col("transitions").cast("double").alias("c"))
    out = edges.groupBy("from_stage").agg(F.sum("c").alias("out"))
    moves = (
        edges.join(out, "from_stage")
        .select("from_stage", "to_stage", (F.lit(damping) * F.col("c") / F.col("out")).alias("p"))
        .checkpoint()
    )
    stages = (
        moves.select(F.col("from_stage").alias("stage")).unionByName(moves.select(F.col("to_stage").alias("stage"))).distinct()
    )
    n = stages.count()
    start = stages.select("stage", F.lit(1.0 / max(n, 1)).alias("x")).checkpoint()
    weights = start
    # The error shrinks by the damping factor every step.
    steps = max(1, math.ceil(math.log(tolerance / 2.0) / math.log(damping)))
    for step in range(1, steps + 1):
        flow = weights.join(moves, F.col("stage") == F.col("from_stage")).select(
            F.col("to_stage").alias("stage"), (F.col("x") * F.col("p")).alias("x")
        )
        weights = start.unionByName(flow).groupBy("stage").agg(F.sum("x").alias("x"))
        if step % STEPS_PER_CHECKPOINT == 0:
            weights = weights.checkpoint()
    total = weights.checkpoint()
    whole = total.agg(F.sum("x")).first()[0]
    return total.select(F.col("stage").alias("orderStage"), (F.col("x") / F.lit(whole)).alias("weight"))


