"""Arrival trends. Window functions run over monthly or daily counts, never individual entries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    lag,
    lit,
    min_by,
    month,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    year,
    zeroifnull,
)

from landfall.functions.dates import month_index, month_start
from landfall.functions.stats import share_of_group, sum_if, cumulative_window
from landfall.model.entries import filter_dated_entries
from landfall.session import materialize

PATTERN_COLUMNS = ("i94res", "i94addr", "i94mode", "i94visa")


def country_monthly_trend(entries: DataFrame) -> DataFrame:
    """Count monthly entries per residence country over the full date range, filling gaps with 0.

    Each row also includes the country's share of the monthly total, its month-over-month and
    year-over-year change, and its year-to-date total.
    """
    counts = _count_entries_by_country(entries, month_index("month").alias("month_no"))
    all_months = counts.agg(sequence(F.min("month_no"), F.max("month_no"))).scalar()
    month_spine = counts.select("i94res").distinct().withColumn("months", all_months)

    count = col("entries")
    country_window = Window.partitionBy("i94res").orderBy("month")
    return (
        month_spine.select("i94res", explode("months").alias("month_no"))
        .join(counts, ["i94res", "month_no"], "left")
        .fillna(0, "entries")
        .withColumn("month", month_start("month_no"))
        .withColumn("year", year("month"))
        .select(
            "i94res",
            "month",
            "entries",
            share_of_group("entries", "month").alias("share"),
            (count - lag(count, 1).over(country_window)).alias("month_change"),
            (count - lag(count, 12).over(country_window)).alias("year_change"),
            F.sum(count)
            .over(cumulative_window(["i94res", "year"], "month"))
            .alias("year_to_date"),
        )
    )


def monthly_mix_shift(
    entries: DataFrame, attributes: Sequence[str] = PATTERN_COLUMNS
) -> DataFrame:
    """Measure the month-over-month shift in the distribution of each attribute.

    `shift` is the total variation distance, from 0 to 1. `top_gainer` is the value with the largest
    increase in share. Changes are compared as exact fractions, so rounding errors cannot break ties.
    """
    counts = (
        filter_dated_entries(entries)
        .unpivot("month", list(attributes), "attribute", "value")
        .dropna(subset="value")
        .groupBy("attribute", "month", "value")
        .count()
    )
    # Emit each count twice: for its own month and as the baseline for the next month.
    lagged_counts = (
        counts.withColumn("lag", explode(lit([0, 1])))
        .groupBy("attribute", add_months("month", "lag").alias("month"), "value")
        .agg(
            sum_if(col("lag") == 0, "count").alias("now"),
            sum_if(col("lag") == 1, "count").alias("before"),
        )
    )
    month_window = Window.partitionBy("attribute", "month")
    curr_total = _to_decimal(F.sum("now").over(month_window))
    prev_total = _to_decimal(F.sum("before").over(month_window))
    share_changes = lagged_counts.withColumns(
        {
            "rise": _to_decimal(col("now")) * prev_total
            - _to_decimal(col("before")) * curr_total,
            "denominator": (curr_total * prev_total).cast("double"),
        }
    )
    return (
        share_changes.filter("denominator > 0")
        .groupBy("attribute", "month", "denominator")
        .agg(
            F.sum(F.abs("rise")).alias("moved"),
            min_by("value", struct(-col("rise"), "value")).alias("top_gainer"),
            F.max("rise").alias("top_rise"),
        )
        .select(
            "attribute",
            year("month").cast("bigint").alias("arrival_year"),
            month("month").cast("bigint").alias("arrival_month"),
            (col("moved") / col("denominator") / 2).alias("shift"),
            "top_gainer",
            (col("top_rise") / col("denominator")).alias("gain"),
        )
    )


def daily_arrival_spikes(entries: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute z-scores of each country's daily entry counts against its own trailing window.

    Days without arrivals count as 0 in the baseline. A zero-variance baseline gives a null score.
    """
    counts = _count_entries_by_country(entries, col("arrival_date"))
    min_date = counts.agg(F.min("arrival_date")).scalar()

    baseline_window = (
        Window.partitionBy("i94res")
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = _to_decimal(col("entries"))
    total = _to_decimal(zeroifnull(F.sum("entries").over(baseline_window)))
    sum_squares = zeroifnull(F.sum(count * count).over(baseline_window))
    deviation = col("entries") - col("baseline_mean")
    return (
        counts.withColumns(
            {
                "baseline_mean": total.cast("double") / baseline_days,
                "baseline_stddev": sqrt(sum_squares * baseline_days - total * total)
                / baseline_days,
            }
        )
        .filter(datediff("arrival_date", min_date) >= baseline_days)
        .withColumn("score", try_divide(deviation, "baseline_stddev"))
    )


def _count_entries_by_country(entries: DataFrame, period_col: Column) -> DataFrame:
    valid_df = filter_dated_entries(entries).dropna(subset="i94res")
    return materialize(
        valid_df.groupBy("i94res", period_col).agg(F.count("*").alias("entries"))
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so multiplying two counts cannot overflow or lose precision."""
    return count.cast("decimal(18, 0)")
