"""Run the visitor analyses on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.model.entries import read_entries
from landfall.sources.inputs import read_input
from landfall.visitors import breakdowns, patterns, trends


def arrivals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of entries, mean age and mean stay by month, residence, channel and reason."""
    return breakdowns.arrivals_cube(read_entries(spark, data_dir))


def top_countries_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five residence countries for each state and month."""
    return breakdowns.top_countries_per_state(
        read_entries(spark, data_dir),
        read_input(spark, data_dir, "state_codes"),
        read_input(spark, data_dir, "country_codes"),
    )


def age_gender_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by five-year age band and gender for each residence and trip reason."""
    return breakdowns.age_gender_pyramid(read_entries(spark, data_dir))


def yearly_state_overview(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Count one year's arrivals per state and trip reason, pivoted by month."""
    states = read_input(spark, data_dir, "state_codes")
    return breakdowns.yearly_state_overview(read_entries(spark, data_dir), states, year)


def port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly entries per port, and those with a destination in another state."""
    return breakdowns.port_traffic(
        read_entries(spark, data_dir),
        read_input(spark, data_dir, "port_codes"),
        read_input(spark, data_dir, "state_codes"),
    )


def country_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly entries per residence country, with share, change and year-to-date total."""
    return trends.country_monthly_trend(read_entries(spark, data_dir))


def monthly_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month distribution shift and top gainer for each visitor attribute."""
    return trends.monthly_mix_shift(read_entries(spark, data_dir))


def daily_arrival_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each country's daily entry counts against the previous four weeks."""
    return trends.daily_arrival_spikes(read_entries(spark, data_dir))


def travel_pattern_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules over residence, trip reason, channel, port and destination."""
    return patterns.travel_pattern_rules(read_entries(spark, data_dir))
