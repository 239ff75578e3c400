"""DataFrame helpers shared by the operators. All of them execute entirely in the JVM."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    ifnull,
    least,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    translate,
    try_divide,
    xxhash64,
)

from landfall.functions.stats import cumulative_window
from landfall.operators.joins import get_join_partition_count

ROWS_PER_SALT_BUCKET = 128
MAX_SALT_BUCKETS = 65_536


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    normalized = regexp_replace(ifnull(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def wrap_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` without name collisions."""
    aliased = (value.alias(name) for name, value in temp_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unwrap_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `output_cols`, replacing columns of the same name."""
    input_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    )
    return df.select(
        *(col("row")[name].alias(name) for name in input_cols), *output_cols
    )


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer cannot inline into later lambdas and filters.

    An array that is inlined into a lambda is recomputed for every element.
    """
    return df.withColumn(name, explode(array(value)))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by the hash of `key`, so every run selects the same keys."""
    key_hash = pmod(xxhash64(key), lit(max(df.count(), 1)))
    # Filtering first keeps the final sort small regardless of the number of partitions.
    return df.filter(key_hash < 2 * max_rows).orderBy(key_hash, key).limit(max_rows)


def with_group_totals(
    df: DataFrame, keys: list[str], salt_col: str, **aggs: tuple[Callable, Column | str]
) -> DataFrame:
    """Add per-group sums, minima or maxima to each row, e.g. `first=(F.min, "doc_id")`.

    This is a skew-safe window aggregation. Each group is split into salt buckets by `salt_col`, and
    the partial aggregates are merged and joined back to each bucket. Keys must not be null.
    """
    salted = df.withColumn(
        "lane", pmod(xxhash64(salt_col), lit(get_join_partition_count(df.sparkSession)))
    )
    group_window = Window.partitionBy(*keys)
    totals = (
        salted.groupBy(*keys, "lane")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {
                name: agg_fn(name).over(group_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
    )
    return salted.join(totals.hint("shuffle_merge"), [*keys, "lane"]).drop("lane")


def salt_bucket_count(row_count: Column | str) -> Column:
    """Return the number of salt buckets for a group of `row_count` rows."""
    return least(
        ceil(try_divide(row_count, lit(ROWS_PER_SALT_BUCKET))), lit(MAX_SALT_BUCKETS)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, key: str, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add `before`, the sum of `value` over a key's preceding rows, sorted by `lane`, `order_by`.

    Each salt bucket (`lane`) is summed independently and offset by the totals of the preceding
    buckets, so no task processes more of a large group than one bucket or one total per bucket.
    `key` must not be null.
    """
    salted_key = [key, "lane"]
    offset = F.sum("total").over(Window.partitionBy(key).orderBy("lane")) - col("total")
    offsets = (
        df.groupBy(salted_key)
        .agg(F.sum(value).alias("total"))
        .select(*salted_key, offset.alias("shift"))
    )
    prefix_sum = (
        col("shift")
        + F.sum(value).over(cumulative_window(salted_key, *order_by))
        - value
    )
    return df.join(offsets, salted_key).withColumn("before", prefix_sum).drop("shift")
