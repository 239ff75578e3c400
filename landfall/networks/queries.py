"""Graph queries over the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.model.entries import read_entries
from landfall.networks import migration, ports, travellers
from landfall.sources.inputs import read_input


def link_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry to a traveller by transitively linking shared identifiers."""
    return travellers.link_travellers(read_entries(spark, data_dir))


def resolve_merged_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each port code to its current port, with the traffic attributed to that port."""
    port_codes = read_input(spark, data_dir, "port_codes")
    return ports.merged_port_traffic(read_entries(spark, data_dir), port_codes)


def origin_residence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries whose origin and residence differ, with the net flow per country pair."""
    return migration.origin_residence_flows(read_entries(spark, data_dir))


def country_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by how strongly they attract residents from abroad, using PageRank."""
    return migration.country_attraction_rank(read_entries(spark, data_dir))
