"""Resolve successor chains by pointer doubling, using about log n joins for n hops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from landfall.operators.joins import join_lookup
from landfall.session import materialize

RESOLVED = "resolved"
DANGLING = "dangling"
LOOP = "loop"


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal node by following `successor` links.

    Returns `node`, the terminal `target`, the number of `hops` and an `outcome`. A chain is
    dangling if it reaches an unknown node, and a loop if it enters a cycle. In both cases `target`
    and `hops` are null.
    """
    state = materialize(
        nodes.select(
            "node",
            coalesce("successor", "node").alias("target"),
            isnotnull("successor").cast("bigint").alias("hops"),
            when(isnull("successor"), RESOLVED).alias("outcome"),
        )
    )
    # Each iteration finishes at least one chain if any can terminate. The remainder are loops.
    previous_count = None
    while (pending_count := state.filter("outcome IS NULL").count()) not in (
        0,
        previous_count,
    ):
        state = materialize(_jump_pointers(state))
        previous_count = pending_count

    is_resolved = col("outcome") == RESOLVED
    return state.withColumns(
        {name: when(is_resolved, col(name)) for name in ("target", "hops")}
    ).fillna({"outcome": LOOP})


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each pending chain to its target's current target."""
    next_state = state.toDF("target", "next_target", "next_hops", "next_outcome")
    advanced = join_lookup(
        state.filter("outcome IS NULL"), next_state, ["target"]
    ).select(
        "node",
        "next_target",
        col("hops") + col("next_hops"),
        when(isnull("next_target"), DANGLING).otherwise(col("next_outcome")),
    )
    finished = state.filter("outcome IS NOT NULL")
    return finished.union(advanced).hint("rebalance", "node")
