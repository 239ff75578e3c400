"""Connected components for graphs that consist mostly of stars, such as near-duplicate graphs.

Each node is first assigned the minimum id in its neighbourhood, which resolves each star in one
pass and leaves only the edges between stars. If few edges remain, a single task resolves them,
avoiding dozens of tiny jobs. Otherwise they are contracted further across the cluster. Both paths
produce the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least

from landfall.llm.frames import with_group_totals
from landfall.operators.components import connected_components
from landfall.operators.joins import join_lookup
from landfall.session import materialize

LINKS_PER_TASK = 500_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return each `doc_id` in an edge list with the minimum id of its component as `label`."""
    endpoints = links.toDF("a", "b").select(
        explode(array("a", "b")).alias("doc_id"), least("a", "b").alias("near")
    )
    neighbours = materialize(
        with_group_totals(
            endpoints.distinct(), ["doc_id"], "near", star=(F.min, "near")
        )
    )
    cross_edges = materialize(
        neighbours.filter("near != star").select("near", "star").distinct()
    )
    labelled = join_lookup(
        neighbours.filter("near = star"),
        materialize(_label_stars(cross_edges)),
        ["star"],
    )
    return labelled.select("doc_id", coalesce("label", "star").alias("label"))


def _label_stars(links: DataFrame) -> DataFrame:
    if links.count() <= LINKS_PER_TASK:
        return links.groupBy().applyInArrow(_union_find, "star bigint, label bigint")
    nodes = connected_components(links).withColumnRenamed("node", "star")
    return with_group_totals(nodes, ["component"], "star", label=(F.min, "star")).drop(
        "component"
    )


def _union_find(links: pa.Table) -> pa.Table:
    nodes, edges = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while np.ptp(edges := roots[edges], axis=0).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return pa.table({"star": nodes, "label": nodes[roots]})
