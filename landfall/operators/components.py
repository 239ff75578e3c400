"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a leader, the node with the lowest hash in its neighbourhood, and
rewrites the edges between leaders. Reseeding the hash each time shrinks any graph by a constant
factor on average, so a path of n nodes takes about log n iterations. The edge count never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from landfall.operators.joins import join_lookup
from landfall.session import materialize, materialize_to_files

# A checkpoint inherits its plan's size estimate, whose digit count triples with each iteration.
# Only writing to files resets the estimate.
_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in a two-column edge list.

    A component is identified by one of its nodes. Nodes with only self-loops are excluded.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings = [materialize(_elect_leaders(edges, seed=0))]
    while not (
        edges := materialize(_contract_edges(edges, leader_mappings[-1]))
    ).isEmpty():
        if len(leader_mappings) % _ITERATIONS_PER_CHECKPOINT == 0:
            edges = materialize_to_files(edges)
        leader_mappings.append(
            materialize(_elect_leaders(edges, seed=len(leader_mappings)))
        )

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = join_lookup(leaders, components.toDF("leader", "final"), ["leader"])
        components = materialize(joined.select("node", coalesce("final", "leader")))
    return components.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter("a != b").select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(endpoint: str) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("node")
        )

    return (
        edges.withColumn("winner", least(hash_priority("a"), hash_priority("b")))
        .select(explode(array("a", "b")).alias("node"), "winner")
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_lookup(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner"
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalize_edges(edges)
