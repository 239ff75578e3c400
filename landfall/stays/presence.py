"""Visitor presence over time, computed from arrival and departure dates without exploding stays by day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    isnull,
    last_day,
    lit,
    sequence,
)

from landfall.functions.dates import explode_date_range, month_index, month_start
from landfall.functions.stats import sum_if, cumulative_window
from landfall.model.entries import filter_plausible_stays
from landfall.model.labels import with_state_code
from landfall.session import materialize


def daily_visitors_present(
    entries: DataFrame, states: DataFrame, year: int
) -> DataFrame:
    """Compute daily arrivals, departures and visitor population per state for a year.

    `present_open` counts the visitors present who have no recorded departure.
    """
    # Clamp earlier events to the last day of the prior year to form the opening balance.
    prior_year_end = date(year - 1, 12, 31)
    year_end = date(year, 12, 31)
    daily_counts = (
        filter_plausible_stays(entries)
        .withColumn("is_open", isnull("departure_date"))
        .unpivot(
            ["i94addr", "is_open"], ["arrival_date", "departure_date"], "kind", "day"
        )
        .dropna(subset="day")
        .groupBy("i94addr", greatest("day", lit(prior_year_end)).alias("day"))
        .agg(
            count_if(col("kind") == "arrival_date").alias("arrivals"),
            count_if(col("kind") == "departure_date").alias("departures"),
            count_if("is_open").alias("open_arrivals"),
        )
    )
    count_cols = ("arrivals", "departures", "open_arrivals")
    by_state = materialize(
        with_state_code(daily_counts, states)
        .groupBy("state_code", "day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    date_spine = (
        by_state.select("state_code")
        .distinct()
        .withColumn("day", explode_date_range(prior_year_end, year_end))
    )

    running_window = cumulative_window(["state_code"], "day")
    return (
        date_spine.join(by_state, ["state_code", "day"], "left")
        .fillna(0, count_cols)
        .withColumn(
            "present", F.sum(col("arrivals") - col("departures")).over(running_window)
        )
        .withColumn("present_open", F.sum("open_arrivals").over(running_window))
        .filter(col("day") > prior_year_end)
        .drop("open_arrivals")
    )


def visitor_nights_by_month(entries: DataFrame) -> DataFrame:
    """Sum the nights of completed stays by calendar month and residence.

    Stays are pre-aggregated by first and last month. Each contributes every day of the months it
    spans, minus the days before arrival in the first month and after its last night in the last.
    """
    last_night = date_sub("departure_date", 1)
    month_spans = (
        entries.filter("stay > 0")
        .groupBy(
            "i94res",
            month_index("arrival_date").alias("first_month"),
            month_index(last_night).alias("last_month"),
        )
        .agg(
            count("*").alias("stays"),
            F.sum(dayofmonth("arrival_date") - 1).alias("days_before"),
            F.sum(_days_in_month(last_night) - dayofmonth(last_night)).alias(
                "days_after"
            ),
        )
    )
    nights = (
        F.sum("stays") * _days_in_month(col("month"))
        - sum_if(col("month_no") == col("first_month"), "days_before")
        - sum_if(col("month_no") == col("last_month"), "days_after")
    )
    return (
        month_spans.withColumn(
            "month_no", explode(sequence("first_month", "last_month"))
        )
        .withColumn("month", month_start("month_no"))
        .groupBy("i94res", "month")
        .agg(nights.alias("nights"), F.sum("stays").alias("stays"))
        .withColumn("average_present", col("nights") / _days_in_month(col("month")))
    )


def _days_in_month(date_col: Column) -> Column:
    return dayofmonth(last_day(date_col))
