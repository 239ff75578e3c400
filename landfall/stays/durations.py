"""Length-of-stay metrics: percentiles, cohorts, survival curves and overstay rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    posexplode,
    product,
)

from landfall.functions.dates import compact_date, month_index, stay_days
from landfall.functions.stats import sum_if, cumulative_window
from landfall.model.entries import filter_plausible_stays
from landfall.operators.percentiles import cumulative_histogram, histogram_percentile
from landfall.schemas import PERIOD_COLUMNS


def stay_percentiles(
    entries: DataFrame, percentiles: tuple[int, ...] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact percentiles of completed stay lengths, by residence and trip reason."""
    group_cols = ["i94res", "i94visa"]
    return (
        cumulative_histogram(entries.filter("stay >= 0"), group_cols, "stay")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("stays"),
            *(
                histogram_percentile("stay", percentile).alias(f"p{percentile}")
                for percentile in percentiles
            ),
            F.max("stay").alias("longest"),
        )
    )


def departure_cohorts(entries: DataFrame, months: int = 12) -> DataFrame:
    """Count monthly departures and remaining visitors per cohort (arrival month and trip reason)."""
    cohort_cols = [*PERIOD_COLUMNS, "i94visa"]
    month_offset = month_index("departure_date") - month_index("arrival_date")
    monthly_departures = [
        sum_if(col("later") == month, "count") for month in range(months + 1)
    ]
    cumulative_departures = F.sum("departures").over(
        cumulative_window(cohort_cols, "months_later")
    )
    return (
        filter_plausible_stays(entries)
        .groupBy(*cohort_cols, month_offset.alias("later"))
        .count()
        .groupBy(*cohort_cols)
        .agg(
            F.sum("count").alias("cohort_size"),
            array(*monthly_departures).alias("by_month"),
        )
        .select("*", posexplode("by_month").alias("months_later", "departures"))
        .select(*cohort_cols, "months_later", "cohort_size", "departures")
        .withColumn("remaining", col("cohort_size") - cumulative_departures)
    )


def stay_survival_curve(entries: DataFrame, cut_off: date) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for length of stay in days, by trip reason.

    Departures are observed up to `cut_off`. Stays still open on that date are right-censored,
    because dropping them would bias the estimate towards shorter stays.
    """
    has_departed = col("departure_date") <= cut_off
    observed_until = least("departure_date", lit(cut_off))
    at_risk = F.sum("ended").over(cumulative_window(["i94visa"], desc("days")))
    conditional_survival = 1 - col("departures") / col("at_risk")
    return (
        filter_plausible_stays(entries)
        .filter(col("arrival_date") <= cut_off)
        .groupBy("i94visa", stay_days("arrival_date", observed_until).alias("days"))
        .agg(count("*").alias("ended"), count_if(has_departed).alias("departures"))
        .select("i94visa", "days", at_risk.alias("at_risk"), "departures")
        .filter("departures > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(cumulative_window(["i94visa"], "days")),
        )
    )


def overstay_rates(entries: DataFrame, cut_off: date) -> DataFrame:
    """Compute the share of stays due to end before `cut_off` that ended late or were still open."""
    has_departed = coalesce(col("departure_date") <= cut_off, lit(False))
    departed_late = has_departed & (col("departure_date") > col("allowed_until"))
    return (
        filter_plausible_stays(entries)
        .withColumn("allowed_until", compact_date("dtaddto", "MMDDYYYY"))
        .filter(col("allowed_until") < cut_off)
        .groupBy(*PERIOD_COLUMNS, "visatype")
        .agg(
            count("*").alias("due"),
            count_if(departed_late).alias("left_late"),
            count_if(~has_departed).alias("not_departed"),
        )
        .withColumn("overstay_rate", expr("(left_late + not_departed) / due"))
    )
