"""Join code labels from lookup tables.

Totals are grouped by code and labelled afterwards, so codes that share a label and unmatched codes
remain separate rows. These joins only run on aggregates, so the join strategy is left to Spark.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Catch-all code in the state lookup table for all other destinations.
OTHER_STATES = "99"


def rename_code_column(lookup: DataFrame, column: str) -> DataFrame:
    """Rename a lookup table's `code` column to match the join key `column`."""
    return lookup.withColumnRenamed("code", column)


def with_label(
    totals: DataFrame, column: str, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the label for the code in `column`. With `how="inner"`, unmatched codes are dropped."""
    return totals.join(rename_code_column(lookup, column), column, how)


def with_state_code(totals: DataFrame, states: DataFrame) -> DataFrame:
    """Add `state_code`: the destination if it is in `states`, otherwise `OTHER_STATES`."""
    state_lookup = states.select(
        col("code").alias("i94addr"), col("code").alias("state_code")
    )
    return totals.join(state_lookup, "i94addr", "left").fillna(
        {"state_code": OTHER_STATES}
    )
