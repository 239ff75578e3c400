"""Data profiling for raw tables: column statistics and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType

from landfall.functions.stats import sum_if
from landfall.operators.joins import union_all


def profile_columns(
    df: DataFrame, group_col: str, column_names: Sequence[str]
) -> DataFrame:
    """Compute exact null, NaN, distinct and top-value counts, min and max per group and column.

    All columns share one scan. Value counts are partially aggregated before the shuffle, and every
    statistic is derived from those counts.
    """

    def to_value_struct(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return struct(
            lit(name).alias("column_name"),
            (col(name) if is_numeric else lit(None)).cast("double").alias("number"),
            (lit(None) if is_numeric else col(name)).cast("string").alias("text"),
        )

    is_null = col("number").isNull() & col("text").isNull()
    is_nan = isnan("number")
    has_value = ~is_null & ~is_nan
    numeric_value = when(~is_nan, col("number"))
    return (
        df.select(group_col, inline(array(*map(to_value_struct, column_names))))
        .groupBy(group_col, "column_name", "number", "text")
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(is_null, "count").alias("null_count"),
            sum_if(is_nan, "count").alias("nan_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(when(has_value, col("count")).otherwise(0)).alias("top_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def preview(tables: Mapping[str, DataFrame], limit: int = 5) -> DataFrame:
    """Return up to `limit` arbitrary rows per table as JSON. Tasks stop reading at the limit."""
    samples = union_all(
        df.limit(limit).agg(
            lit(name).alias("table_name"),
            collect_list(to_json(struct("*"))).alias("rows"),
        )
        for name, df in tables.items()
    )
    return samples.select(
        "table_name", posexplode("rows").alias("row_no", "row_json")
    ).withColumn("row_no", col("row_no") + 1)
