"""Query entry points that run the stay analyses on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.model.entries import read_entries
from landfall.sources.inputs import read_input
from landfall.stays import durations, presence, travellers

# The last day for which the extracts report departures.
CUTOFF_DATE = date(2017, 3, 31)


def stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-of-stay percentiles by residence and trip reason."""
    return durations.stay_percentiles(read_entries(spark, data_dir))


def departure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and remaining visitors per monthly arrival cohort over the following year."""
    return durations.departure_cohorts(read_entries(spark, data_dir))


def stay_survival_curve(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Estimate the probability of still being in the country by days since arrival."""
    return durations.stay_survival_curve(read_entries(spark, data_dir), cut_off)


def overstay_rates(
    spark: SparkSession, data_dir: str, cut_off: date = CUTOFF_DATE
) -> DataFrame:
    """Compute overstay rates by arrival month and admission class."""
    return durations.overstay_rates(read_entries(spark, data_dir), cut_off)


def daily_visitors_present(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Compute the daily visitor population per state for a year."""
    states = read_input(spark, data_dir, "state_codes")
    return presence.daily_visitors_present(read_entries(spark, data_dir), states, year)


def visitor_nights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum visitor nights by residence country and calendar month."""
    return presence.visitor_nights_by_month(read_entries(spark, data_dir))


def repeat_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traveller's repeat visits and the gaps between them."""
    return travellers.repeat_visit_gaps(read_entries(spark, data_dir))


def traveller_nights_present(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Count the nights each traveller spent in the country during a year."""
    return travellers.traveller_nights_present(read_entries(spark, data_dir), year)
