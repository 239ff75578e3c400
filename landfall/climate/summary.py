"""Temperature aggregations by country and by grid cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    count,
    count_distinct,
    lit,
    month,
    size,
    stddev_pop,
    struct,
    try_divide,
    year,
    zip_with,
)

from landfall.functions.geo import latitude_degrees, longitude_degrees
from landfall.functions.text import climate_name, upper_country
from landfall.functions.values import prevent_inlining, floor_to
from landfall.model.readings import station_years, with_normals
from landfall.periods import MONTH_NAMES


def country_statistics(readings: DataFrame) -> DataFrame:
    """Compute the temperature count, mean and population standard deviation per `country`.

    Countries are grouped by their raw value and upper-cased afterwards, so two spellings can
    produce two rows with the same `country_name`. Also supports streaming DataFrames.
    """
    return readings.groupBy("country").agg(
        upper_country("country").alias("country_name"),
        count("temperature").alias("readings"),
        avg("temperature").alias("mean_temp"),
        stddev_pop("temperature").alias("stddev_temp"),
    )


def temperature_summary(readings: DataFrame) -> DataFrame:
    """Build the rows of the warehouse's temperature summary table."""
    return country_statistics(readings).select(
        "country_name", "mean_temp", "stddev_temp"
    )


def monthly_normals(readings: DataFrame) -> DataFrame:
    """Compute temperature normals per normalized country name and calendar month."""
    return (
        readings.dropna(subset=["country", "date", "temperature"])
        .groupBy(
            climate_name().alias("country_name"), month("date").alias("calendar_month")
        )
        .agg(
            count("*").alias("readings"),
            count_distinct(year("date")).alias("years"),
            avg("temperature").alias("mean_temp"),
            stddev_pop("temperature").alias("stddev_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
        )
    )


def yearly_anomalies(readings: DataFrame) -> DataFrame:
    """Compute each country's yearly temperature anomaly and its ten-year rolling mean.

    Anomalies are relative to each station's own normals and stations are weighted equally, so a
    station opening or closing is not mistaken for a change in climate.
    """
    anomalies = zip_with(
        array(*MONTH_NAMES), "normals", lambda value, normal: value - normal
    )
    anomaly_sum = aggregate("anomalies", lit(0.0), lambda acc, anomaly: acc + anomaly)
    ten_year_window = Window.partitionBy("country").orderBy("year").rangeBetween(-9, 0)
    return (
        with_normals(station_years(readings).dropna(how="all", subset=MONTH_NAMES))
        .withColumn("anomalies", array_compact(anomalies))
        .groupBy("country", "year")
        .agg(
            count("*").alias("stations"),
            avg(anomaly_sum / size("anomalies")).alias("anomaly"),
        )
        .withColumn("ten_year_anomaly", avg("anomaly").over(ten_year_window))
    )


def grid_cell_temperatures(readings: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Compute unweighted and inverse-variance weighted mean temperatures per cell and decade."""
    inverse_variance = F.pow("uncertainty", -2)
    # Pre-aggregate by location to avoid parsing the coordinates of every reading.
    location_totals = (
        readings.dropna(subset=["date", "temperature"])
        .filter("uncertainty > 0")
        .groupBy("latitude", "longitude", floor_to(year("date"), 10).alias("decade"))
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("total"),
            F.sum(inverse_variance).alias("weight"),
            F.sum(inverse_variance * col("temperature")).alias("weighted_total"),
        )
    )
    cell = struct(
        floor_to(latitude_degrees(), cell_degrees).alias("cell_lat"),
        floor_to(longitude_degrees(), cell_degrees).alias("cell_lon"),
    )
    return (
        location_totals.withColumn("cell", prevent_inlining(cell))
        .filter("cell.cell_lat IS NOT NULL AND cell.cell_lon IS NOT NULL")
        .groupBy("cell.cell_lat", "cell.cell_lon", "decade")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum("total") / F.sum("readings")).alias("mean_temp"),
            try_divide(F.sum("weighted_total"), F.sum("weight")).alias("weighted_temp"),
        )
    )
