"""Resolve retired ports to current ones by following the merge targets in their labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, regexp_extract, when

from landfall.operators.chains import resolve_chains

_MERGED_LABEL_PATTERN = r"\AMerged \(([^)]*)\)"


def resolve_ports(ports: DataFrame) -> DataFrame:
    """Resolve each port `code` to its current `final_code`, with a `hops` count and a `status`.

    The status is `current`, `resolved`, `dangling` (merged into an unknown code) or `loop`.
    """
    label = col("port_name")
    successor = when(
        label.rlike(_MERGED_LABEL_PATTERN),
        regexp_extract(label, _MERGED_LABEL_PATTERN, 1),
    )
    chains = resolve_chains(
        ports.select(col("code").alias("node"), successor.alias("successor"))
    )
    return chains.select(
        col("node").alias("code"),
        col("target").alias("final_code"),
        col("hops").cast("int"),
        when(col("hops") == 0, "current").otherwise(col("outcome")).alias("status"),
    )


def merged_port_traffic(entries: DataFrame, ports: DataFrame) -> DataFrame:
    """Return resolved ports with their own `entries` count and the total for their final port."""
    traffic = entries.groupBy(col("i94port").alias("code")).agg(
        count("*").alias("entries")
    )
    final_port_total = F.sum("entries").over(Window.partitionBy("final_code"))
    return (
        resolve_ports(ports)
        .join(traffic, "code", "left")
        .fillna(0, "entries")
        .withColumn("final_entries", when(isnotnull("final_code"), final_port_total))
    )
