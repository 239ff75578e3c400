"""Transform the temperature history into readings and per-station time series.

A *station* is a unique combination of city, country, latitude and longitude. Its time series is
stored in wide format, with one row per year and one column per month. This shuffles a twelfth as
many rows as long format, and bounds each station's window partition by its date range rather than
its number of readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, avg, col, expr, month, posexplode, year

from landfall.functions.dates import iso_date, month_start
from landfall.functions.values import finite
from landfall.periods import MONTH_NAMES
from landfall.schemas import STATION_COLUMNS
from landfall.sources.inputs import read_input


def to_readings(temperatures: DataFrame) -> DataFrame:
    """Parse each row's `date`, `temperature` and `uncertainty`, setting invalid values to null."""
    return temperatures.select(
        *STATION_COLUMNS,
        iso_date("dt").alias("date"),
        finite("averagetemperature").alias("temperature"),
        finite("averagetemperatureuncertainty").alias("uncertainty"),
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the temperature history in an input directory as readings."""
    return to_readings(read_input(spark, data_dir, "city_temperatures"))


def station_years(readings: DataFrame) -> DataFrame:
    """Pivot to one row per station and `year`, with monthly mean temperatures in `jan` to `dec`.

    `reported` is a bitmask of the months that have a dated row, even if its temperature is null.
    """
    monthly_means = [
        expr(f"avg(if(calendar_month = {month_index}, temperature, NULL)) AS `{name}`")
        for month_index, name in enumerate(MONTH_NAMES)
    ]
    return (
        readings.dropna(subset=[*STATION_COLUMNS, "date"])
        .withColumn("calendar_month", month("date") - 1)
        .groupBy(*STATION_COLUMNS, year("date").alias("year"))
        .agg(*monthly_means, expr("bit_or(shiftleft(1, calendar_month)) AS reported"))
    )


def yearly_mean() -> Column:
    """Return the mean of the columns `jan` to `dec`, or null if any of them is null."""
    return sum(map(col, MONTH_NAMES)) / len(MONTH_NAMES)


def with_normals(yearly_df: DataFrame) -> DataFrame:
    """Add `normals`, an array of the station's twelve monthly means across all years."""
    station_window = Window.partitionBy(*STATION_COLUMNS)
    return yearly_df.withColumn(
        "normals", array(*(avg(m).over(station_window) for m in MONTH_NAMES))
    )


def reported_months(yearly_df: DataFrame) -> DataFrame:
    """Unpivot to one row per reported `month`, with a null `temperature` if none was recorded.

    `month_no` is a sequential month index across years, and `calendar_month` is zero-based.
    """
    exploded_months = posexplode(array(*MONTH_NAMES)).alias(
        "calendar_month", "temperature"
    )
    return (
        yearly_df.select("*", exploded_months)
        .filter("bit_get(reported, calendar_month) = 1")
        .withColumn("month_no", col("year") * 12 + col("calendar_month"))
        .withColumn("month", month_start("month_no"))
        .drop(*MONTH_NAMES, "reported")
    )


def measured_months(yearly_df: DataFrame) -> DataFrame:
    """Return the reported months with a non-null temperature."""
    return reported_months(yearly_df).dropna(subset="temperature")


def repartition_by_station(yearly_df: DataFrame) -> DataFrame:
    """Repartition by station so that downstream windows over its months avoid a shuffle."""
    return yearly_df.repartition(*STATION_COLUMNS)
