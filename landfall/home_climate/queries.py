"""Queries that join the arrivals and temperature history in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.home_climate import effects, matching
from landfall.model.entries import read_entries
from landfall.model.readings import read_readings
from landfall.sources.inputs import read_input


def climate_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit country name mismatches that drop or duplicate visitors in the climate report."""
    return matching.climate_match_audit(*_read_sources(spark, data_dir))


def country_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country labels to climate names, allowing for qualifiers and misspellings."""
    return matching.country_name_crosswalk(*_read_sources(spark, data_dir))


def arrivals_by_climate_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitor count, mean age and mean stay by home temperature band."""
    return effects.arrivals_by_climate_band(*_read_sources(spark, data_dir))


def climate_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate visitor counts with home temperature across countries for each month."""
    return effects.climate_volume_correlation(*_read_sources(spark, data_dir))


def home_season_correlation(
    spark: SparkSession, data_dir: str, year: int = 2016
) -> DataFrame:
    """Correlate each country's monthly entry counts in `year` with its temperature normals."""
    return effects.home_season_correlation(*_read_sources(spark, data_dir), year)


def entries_latest_home_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with the latest monthly home temperature before its arrival month."""
    return effects.latest_home_temperature(*_read_sources(spark, data_dir))


def climate_effect_on_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate home temperature's effect on arrivals, controlling for country size and season."""
    return effects.climate_effect_on_arrivals(*_read_sources(spark, data_dir))


def _read_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    countries = read_input(spark, data_dir, "country_codes")
    return read_entries(spark, data_dir), countries, read_readings(spark, data_dir)
