"""Exact percentiles for low-cardinality columns, such as day counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from landfall.functions.stats import sum_if, cumulative_window


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and value, with its `frequency`.

    `cumulative` is the group's running count of non-null values and `known` is their total. Rows
    are aggregated before sorting, so the sort cost does not depend on a group's row count.
    """
    non_null_count = sum_if(col(value_col).isNotNull(), "frequency")
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn(
            "cumulative", non_null_count.over(cumulative_window(list(keys), value_col))
        )
        .withColumn("known", non_null_count.over(Window.partitionBy(*keys)))
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the nearest-rank percentile given by `percent`."""
    meets_percentile = col("cumulative") * 100 >= col("known") * percent
    return F.min(when(meets_percentile, col(value_col)))
