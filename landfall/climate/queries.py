"""Queries over the temperature history in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.climate import homogenize, stations, summary
from landfall.model.readings import read_readings
from landfall.sources.tables import TEMP_SUMMARY
from landfall.sources.warehouse import Warehouse


def temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the summary table of temperature mean and standard deviation per country."""
    warehouse = Warehouse.scratch(spark)
    warehouse.overwrite(
        TEMP_SUMMARY, summary.temperature_summary(read_readings(spark, data_dir))
    )
    return warehouse.read(TEMP_SUMMARY)


def country_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature normals per country and calendar month."""
    return summary.monthly_normals(read_readings(spark, data_dir))


def country_yearly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly temperature anomalies per country."""
    return summary.yearly_anomalies(read_readings(spark, data_dir))


def grid_cell_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperatures per five-degree grid cell and decade."""
    return summary.grid_cell_temperatures(read_readings(spark, data_dir))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours."""
    return stations.nearest_stations(read_readings(spark, data_dir))


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly series, corrected for level shifts relative to neighbours."""
    warehouse = Warehouse.scratch(spark)
    homogenize.homogenize(warehouse, read_readings(spark, data_dir))
    return warehouse.read(homogenize.HOMOGENIZED_SERIES)
