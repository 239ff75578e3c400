"""Aggregate and window expressions. The window helpers are intended for pre-aggregated rows."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, rank, stddev_pop, try_divide, when

from landfall.functions.values import as_column

# Differences beyond this many decimals are floating-point noise from Spark's summation order.
ROUNDING_DECIMALS = 10


def settled(mean: Column | str) -> Column:
    """Round a mean so that floating-point noise does not affect ties or thresholds."""
    return F.round(mean, ROUNDING_DECIMALS)


def sum_if(condition: Column, weight: Column | str) -> Column:
    """Sum `weight` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, as_column(weight)).otherwise(0))


def share_of_group(column: Column | str, *partition_cols: str) -> Column:
    """Return each row's fraction of its partition total, or null if the total is 0."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*partition_cols)))


def cumulative_window(
    partition_cols: list[str], *order_cols: Column | str
) -> WindowSpec:
    """Build a window from the first row of each partition to the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def mean_rank(column: Column | str, *partition_cols: str) -> Column:
    """Rank values within each partition, assigning ties their average rank."""
    window = Window.partitionBy(*partition_cols).orderBy(column)
    return (rank().over(window) + count("*").over(window)) / 2


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null for a constant input (Spark's `corr` would raise)."""
    both_vary = (settled(F.min(x)) < settled(F.max(x))) & (
        settled(F.min(y)) < settled(F.max(y))
    )
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
