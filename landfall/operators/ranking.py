"""Top-N, deduplication, row numbering and lag within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from landfall.operators.joins import join_lookup
from landfall.session import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows of each group, with their 1-based `position`.

    Spark applies the limit before and after the shuffle, so a hot key shuffles at most `count`
    rows from each input partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key. Unlike `dropDuplicates`, the choice is deterministic."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Repartition into ranges of roughly equal size, adding the partition ID as `slice`.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_row_number_and_lag(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `position` in its group and the preceding row as `previous`.

    Equivalent to `row_number` and `lag`, without sending a whole group to one task: rows are
    numbered within each range partition, then offset by the group's row count in earlier ones.
    `key` must not be null, and `order_by` must be unique within a group.
    """
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in (key, *order_by))
    )
    partitioned = range_partition(df, [key, *order_by])

    group_window = Window.partitionBy(key).orderBy("slice")
    partition_offsets = (
        partitioned.groupBy(key, "slice")
        .agg(F.count("*").alias("size"), F.max(row_struct).alias("last_row"))
        .select(
            key,
            "slice",
            (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
            lag("last_row").over(group_window).alias("row_before"),
        )
        .filter(col("rows_before") > 0)
    )

    local_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    position = row_number().over(local_window) + zeroifnull("rows_before")
    previous = coalesce(lag(row_struct).over(local_window), "row_before")
    return join_lookup(
        partitioned, materialize(partition_offsets), [key, "slice"]
    ).select(*df.columns, position.alias("position"), previous.alias("previous"))
