"""Effects of home country temperature on visitor demographics, seasonality and length of stay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ln, max_by, month, struct, when

from landfall.functions.dates import month_index, month_start
from landfall.functions.stats import correlation, mean_rank, settled
from landfall.functions.values import floor_to
from landfall.home_climate.matching import home_temperatures
from landfall.model.entries import filter_dated_entries, known_age, usable_stay
from landfall.operators.joins import join_as_of, join_lookup
from landfall.operators.regression import two_way_slope
from landfall.schemas import PERIOD_COLUMNS, TRIP_REASONS
from landfall.session import materialize


def arrivals_by_climate_band(
    entries: DataFrame, countries: DataFrame, readings: DataFrame, band_width: int = 5
) -> DataFrame:
    """Aggregate entry count, mean age and mean stay by month, trip reason and home climate band."""
    bands = home_temperatures(readings, countries).select(
        "i94res", floor_to(settled("home_temp"), band_width).alias("band_from")
    )
    return (
        join_lookup(filter_dated_entries(entries), materialize(bands), ["i94res"])
        .groupBy(*PERIOD_COLUMNS, "band_from", "i94visa")
        .agg(
            count("*").alias("entries"),
            avg(known_age()).alias("average_age"),
            avg(usable_stay()).alias("average_stay"),
        )
    )


def climate_volume_correlation(
    entries: DataFrame, countries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute monthly Pearson and Spearman correlations of country entry counts and temperature.

    Both are null with fewer than three countries, since any two points are collinear.
    """
    has_min_countries = count("*") >= 3
    return (
        filter_dated_entries(entries)
        .groupBy(*PERIOD_COLUMNS, "i94res")
        .count()
        .join(home_temperatures(readings, countries), "i94res")
        .withColumn("count_rank", mean_rank("count", *PERIOD_COLUMNS))
        .withColumn("temp_rank", mean_rank(settled("home_temp"), *PERIOD_COLUMNS))
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            count("*").alias("countries"),
            when(has_min_countries, correlation("count", "home_temp")).alias("pearson"),
            when(has_min_countries, correlation("count_rank", "temp_rank")).alias(
                "spearman"
            ),
        )
    )


def home_season_correlation(
    entries: DataFrame, countries: DataFrame, readings: DataFrame, year: int
) -> DataFrame:
    """Correlate each country's monthly entry counts in `year` with its temperature normals.

    A positive value means that residents travel more during their own warm season.
    """
    monthly_readings = readings.withColumn("calendar_month", month("date"))
    entry_counts = (
        entries.filter(col("arrival_year") == year)
        .groupBy("i94res", month("month").alias("calendar_month"))
        .count()
    )
    busiest_month = max_by("calendar_month", struct("count", -col("calendar_month")))
    return (
        home_temperatures(monthly_readings, countries, "calendar_month")
        .join(entry_counts, ["i94res", "calendar_month"], "left")
        .fillna(0, "count")
        .groupBy("i94res")
        .agg(
            count("*").alias("normals"),
            F.sum("count").alias("entries"),
            busiest_month.alias("busiest_month"),
            correlation("count", "home_temp").alias("correlation"),
        )
        .filter("normals = 12 AND entries > 0")
        .drop("normals")
    )


def latest_home_temperature(
    entries: DataFrame, countries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Look up each entry's latest monthly mean home temperature before its arrival month.

    The as-of join runs on distinct country and month pairs, then is joined back to the entries.
    """
    join_keys = ["i94res", "month_no"]
    previous_month = (month_index("month") - 1).alias("month_no")
    trips = materialize(
        entries.select("extract_file", "admnum", "i94res", previous_month)
    )

    monthly_readings = readings.withColumn("month_no", month_index("date"))
    means = home_temperatures(monthly_readings, countries, "month_no")
    joined = join_as_of(
        trips.select(*join_keys).dropna().distinct(), means, ["i94res"], "month_no"
    )
    latest_temps = joined.select(
        *join_keys,
        month_start("as_of.month_no").alias("reading_month"),
        "as_of.home_temp",
        (col("month_no") - col("as_of.month_no") + 1).alias("months_old"),
    )
    return join_lookup(trips, materialize(latest_temps), join_keys).drop(*join_keys)


def climate_effect_on_arrivals(
    entries: DataFrame, countries: DataFrame, readings: DataFrame
) -> DataFrame:
    """Estimate the change in log entries per degree of same-month home temperature, by trip reason.

    Country and month fixed effects control for country size and shared travel seasonality, so
    neither is attributed to temperature.
    """
    monthly_readings = readings.withColumn("month_no", month_index("date"))
    panel = (
        entries.filter(col("i94visa").isin(*TRIP_REASONS))
        .groupBy("i94visa", "i94res", month_index("month").alias("month_no"))
        .agg(ln(count("*")).alias("log_entries"))
        .join(
            home_temperatures(monthly_readings, countries, "month_no"),
            ["i94res", "month_no"],
        )
    )
    estimates = two_way_slope(
        panel,
        group="i94visa",
        unit="i94res",
        period="month_no",
        x="home_temp",
        y="log_entries",
    )
    return estimates.toDF("i94visa", "observations", "countries", "effect_per_degree")
