"""Traveller entity resolution: link entries that share an admission or traveller number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from landfall.functions.values import null_invalid_traveller
from landfall.model.entries import PLACEHOLDER_ADMISSION
from landfall.operators.components import connected_components
from landfall.operators.joins import join_lookup
from landfall.session import materialize


def link_travellers(entries: DataFrame) -> DataFrame:
    """Map each entry to its traveller's lowest `src_pos` (`traveller_pos`) and number of `visits`.

    Entries are first grouped by admission number, which has at most one entry per extract. Most
    groups have no traveller number and need no further linking. Only groups that connect two
    traveller numbers produce edges, so connected components runs on a small subset of the data.
    """
    is_placeholder = col("admnum") == PLACEHOLDER_ADMISSION
    admission_window = Window.partitionBy(
        "admnum", when(is_placeholder, col("src_pos"))
    )
    grouped = materialize(
        entries.withColumn("insnum", null_invalid_traveller("insnum")).select(
            "src_pos",
            "insnum",
            F.min("insnum").over(admission_window).alias("node"),
            F.min("src_pos").over(admission_window).alias("traveller_pos"),
            count("*").over(admission_window).alias("visits"),
        )
    )
    components = connected_components(grouped.select("insnum", "node"))

    with_traveller_number = grouped.filter("node IS NOT NULL")
    entry_travellers = join_lookup(with_traveller_number, components, ["node"]).select(
        "src_pos", coalesce("component", "node").alias("traveller")
    )
    travellers = entry_travellers.groupBy("traveller").agg(
        F.min("src_pos").alias("traveller_pos"), count("*").alias("visits")
    )
    linked = join_lookup(entry_travellers, materialize(travellers), ["traveller"]).drop(
        "traveller"
    )
    return grouped.filter("node IS NULL").select(*linked.columns).unionByName(linked)
