"""Migration flows inferred from visitors whose countries of origin and residence differ."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from landfall.functions.stats import share_of_group, sum_if
from landfall.operators.pagerank import pagerank
from landfall.session import materialize

_COUNTRY_PAIR_COLUMNS = ["i94cit", "i94res"]


def origin_residence_flows(entries: DataFrame) -> DataFrame:
    """Compute forward, reverse and net entry counts where origin and residence differ.

    `origin_share` is the flow's share of all entries from that origin, regardless of residence.
    """
    unordered_pair_window = Window.partitionBy(
        least(*_COUNTRY_PAIR_COLUMNS), greatest(*_COUNTRY_PAIR_COLUMNS)
    )
    return (
        _count_country_pairs(entries)
        .withColumn("origin_share", share_of_group("entries", "i94cit"))
        .filter("i94cit != i94res")
        .withColumn(
            "reverse_entries",
            F.sum("entries").over(unordered_pair_window) - col("entries"),
        )
        .withColumn("net_entries", col("entries") - col("reverse_entries"))
        .select(
            *_COUNTRY_PAIR_COLUMNS,
            "entries",
            "reverse_entries",
            "net_entries",
            "origin_share"
        )
    )


def country_attraction_rank(entries: DataFrame) -> DataFrame:
    """Compute each country's PageRank, inflow and outflow in the origin-to-residence graph."""
    migration_counts = _count_country_pairs(entries).filter("i94cit != i94res")
    edges = materialize(migration_counts.toDF("source", "target", "weight"))
    flows = (
        edges.unpivot("weight", ["source", "target"], "role", "node")
        .groupBy("node")
        .agg(
            sum_if(col("role") == "target", "weight").alias("inflow"),
            sum_if(col("role") == "source", "weight").alias("outflow"),
        )
    )
    return pagerank(edges).join(flows, "node").withColumnRenamed("node", "code")


def _count_country_pairs(entries: DataFrame) -> DataFrame:
    return (
        entries.dropna(subset=_COUNTRY_PAIR_COLUMNS)
        .groupBy(*_COUNTRY_PAIR_COLUMNS)
        .agg(count("*").alias("entries"))
    )
