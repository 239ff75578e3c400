"""Weighted PageRank by power iteration.

Teleportation is routed through a virtual hub node that redistributes its score evenly to all
nodes. This preserves the ranks and avoids a global sum per iteration, so each iteration is one
join and one aggregation, and several fit into a single Spark job.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from landfall.operators.joins import join_lookup, union_all
from landfall.session import materialize

_HUB_NODE_ID = -1
_ITERATIONS_PER_JOB = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the `score` of each `node` from edges with `source`, `target` and positive `weight`.

    Teleportation and dangling nodes distribute score evenly over all nodes. Scores sum to 1.
    Iteration stops when the estimated remaining L1 error is within `tolerance`.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping factor must lie between 0 and 1.")
    endpoints = edges.select("source", "weight").union(edges.select("target", lit(0)))
    nodes = materialize(
        endpoints.groupBy(col("source").alias("node"))
        .agg(F.sum("weight").alias("outflow"))
        .withColumn("id", monotonically_increasing_id())
    )
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("score"))

    transitions = materialize(
        _build_transitions(edges, nodes, node_count, damping).hint("rebalance", "id")
    )
    scores = nodes.select("id", lit(1 / node_count).alias("score"))
    delta, error = 0.0, math.inf
    while error > tolerance:
        previous_scores, previous_delta = scores, delta
        for _ in range(_ITERATIONS_PER_JOB):
            scores = _propagate_scores(scores, transitions)
        scores = materialize(scores)
        delta = _l1_distance(previous_scores, scores)
        # Deltas shrink geometrically, at worst by the damping factor per iteration.
        ratio = min(
            delta / previous_delta if previous_delta else 1,
            damping**_ITERATIONS_PER_JOB,
        )
        error = delta * ratio / (1 - ratio)

    total = scores.filter(col("id") != _HUB_NODE_ID).agg(F.sum("score")).scalar()
    return nodes.join(scores, "id").select(
        "node", (col("score") / total).alias("score")
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return transition probabilities (`chance`) from `id` to `next_id`, including the hub."""
    sources = nodes.toDF("source", "outflow", "id")
    targets = nodes.select(col("node").alias("target"), col("id").alias("next_id"))
    indexed_edges = join_lookup(
        join_lookup(edges, sources, ["source"]), targets, ["target"]
    )

    hub = lit(_HUB_NODE_ID).cast("bigint")
    teleport_probability = when(col("outflow") > 0, 1 - damping).otherwise(1.0)
    transition_dfs = (
        indexed_edges.select("id", "next_id", damping * col("weight") / col("outflow")),
        nodes.select("id", hub, teleport_probability),
        nodes.select(hub, "id", lit(damping / node_count)),
        nodes.sparkSession.range(1, numPartitions=1).select(hub, hub, lit(1 - damping)),
    )
    return union_all(df.toDF("id", "next_id", "chance") for df in transition_dfs)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    # Each iteration leaves the scores partitioned by the join key, so the join adds no shuffle.
    joined = transitions.join(scores.hint("shuffle_hash"), "id")
    incoming_score = F.sum(col("score") * col("chance"))
    return joined.groupBy("next_id").agg(incoming_score).toDF("id", "score")


def _l1_distance(before: DataFrame, after: DataFrame) -> float:
    signed_scores = after.union(before.select("id", -col("score")))
    deltas = signed_scores.groupBy("id").agg(F.sum("score").alias("change"))
    return deltas.agg(F.sum(F.abs("change"))).first()[0]
