"""Association rule mining over the categorical columns of entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    bit_count,
    col,
    concat,
    count,
    explode,
    grouping_id,
    isnull,
    lit,
    size,
    when,
)

from landfall.session import materialize

PATTERN_COLUMNS = ("i94addr", "i94mode", "i94port", "i94res", "i94visa")


def frequent_itemsets(
    df: DataFrame, columns: Sequence[str], inverse_min_support: int
) -> DataFrame:
    """Return the itemsets with a support of at least `1 / inverse_min_support`.

    Each row has one item per column, such as `i94visa=2`, so the itemsets are the cells of a cube
    and each grouping set has at most `inverse_min_support` frequent itemsets. The empty itemset
    holds the total row count.
    """
    baskets = materialize(df.groupBy(*columns).agg(count("*").alias("entries")))
    entries_sum = F.sum("entries").alias("entries")
    is_frequent = (
        col("entries") * inverse_min_support >= baskets.agg(entries_sum).scalar()
    )

    # Infrequent items cannot be in a frequent itemset, so null them out to shrink the cube's input.
    single_items = baskets.unpivot("entries", list(columns), "column", "value")
    frequent_items = (
        single_items.groupBy("column", "value")
        .agg(entries_sum)
        .filter(is_frequent)
        .dropna()
        .collect()
    )
    pruned_cols = {
        name: when(
            col(name).isin([row.value for row in frequent_items if row.column == name]),
            col(name),
        )
        for name in columns
    }
    cube = (
        baskets.withColumns(pruned_cols)
        .groupBy(*columns)
        .agg(entries_sum)
        .cube(*columns)
        .agg(entries_sum, bit_count(grouping_id()).alias("totalled"))
    )
    has_only_subtotal_nulls = sum(isnull(name).cast("int") for name in columns) == col(
        "totalled"
    )
    item_labels = [concat(lit(f"{name}="), name) for name in columns]
    return cube.filter(is_frequent & has_only_subtotal_nulls).select(
        array_compact(array(*item_labels)).alias("items"), "entries"
    )


def travel_pattern_rules(
    entries: DataFrame,
    columns: Sequence[str] = PATTERN_COLUMNS,
    inverse_min_support: int = 500,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return association rules with a single-item consequent, with their confidence and lift."""
    itemsets = materialize(frequent_itemsets(entries, columns, inverse_min_support))
    total_count = itemsets.agg(F.max("entries")).scalar()
    antecedents = itemsets.toDF("given", "given_entries")
    consequents = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("consequent"),
        (col("entries") / total_count).alias("prevalence"),
    )
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("given", array_remove("items", col("consequent")))
        .join(antecedents, "given")
        .withColumn("confidence", col("entries") / col("given_entries"))
        .filter(col("confidence") >= min_confidence)
        .join(consequents, "consequent")
        .select(
            array_join("given", "|").alias("antecedent"),
            "consequent",
            "entries",
            "confidence",
            (col("confidence") / col("prevalence")).alias("lift"),
        )
    )
