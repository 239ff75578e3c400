"""Queries that train models on an input directory, each saved to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.learning import (
    climate_types,
    destination,
    forecast,
    stay_length,
    trip_reason,
)
from landfall.model.entries import read_entries
from landfall.model.readings import read_readings
from landfall.session import new_scratch_path
from landfall.sources.inputs import read_input
from landfall.sources.warehouse import Warehouse


def predict_stay_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the length of stay for held-out entries and those without a valid departure."""
    return stay_length.predict_stay_length(
        read_entries(spark, data_dir), new_scratch_path(spark)
    )


def impute_trip_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip reason probabilities for held-out entries and those without a valid reason."""
    return trip_reason.impute_trip_reason(
        read_entries(spark, data_dir), new_scratch_path(spark)
    )


def impute_destination_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination for held-out entries and those without a valid state."""
    entries = read_entries(spark, data_dir)
    states = read_input(spark, data_dir, "state_codes")
    return destination.impute_destination_state(
        entries, states, new_scratch_path(spark)
    )


def forecast_daily_arrivals(
    spark: SparkSession, data_dir: str, start_date: date = date(2017, 1, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily arrivals for each state."""
    entries = read_entries(spark, data_dir)
    states = read_input(spark, data_dir, "state_codes")
    return forecast.forecast_daily_arrivals(entries, states, start_date)


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six climate types by their twelve monthly normals."""
    return climate_types.cluster_stations(
        Warehouse.scratch(spark), read_readings(spark, data_dir)
    )
