"""Raking weights that make entries with known age and gender representative of all entries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide

from landfall.model.entries import filter_dated_entries, known_age
from landfall.schemas import PERIOD_COLUMNS
from landfall.session import materialize

# Grouping columns of the marginal totals that the weights must match, in adjustment order.
MARGINS = (("i94res",), ("i94visa",), PERIOD_COLUMNS)

_ITERATIONS_PER_JOB = 3


def rake_complete_entries(entries: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Compute the `weight` of a complete entry per month, residence and trip reason.

    Uses iterative proportional fitting. All entries in a cell share a weight, so they are
    aggregated once and the iterations run on the cell counts.
    """
    cell_keys = [*PERIOD_COLUMNS, "i94res", "i94visa"]
    is_complete = known_age().isNotNull() & isnotnull("gender")
    cells = (
        filter_dated_entries(entries)
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("entries"), count_if(is_complete).alias("complete_entries")
        )
        .withColumn("weight", lit(1.0))
    )
    weighted_count = col("weight") * col("complete_entries")
    adjustment_factors = [
        try_divide(F.sum("entries").over(window), F.sum(weighted_count).over(window))
        for window in (Window.partitionBy(*margin) for margin in MARGINS)
    ]
    for iteration in range(num_iterations):
        if iteration % _ITERATIONS_PER_JOB == 0:
            cells = materialize(cells)
        for factor in adjustment_factors:
            cells = cells.withColumn("weight", col("weight") * factor)
    return cells.filter("complete_entries > 0").drop("entries")
