"""Approximate aggregation, sampling and weighting queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.estimates import raking, sketches
from landfall.estimates.sampling import stratified_sample
from landfall.model.entries import filter_dated_entries, read_entries
from landfall.model.readings import read_readings
from landfall.sources.inputs import read_input
from landfall.sources.warehouse import Warehouse


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admission counts by extract and country from stored sketches."""
    warehouse = Warehouse.scratch(spark)
    records = read_input(spark, data_dir, "raw_arrivals")
    warehouse.overwrite(
        sketches.ADMISSION_SKETCHES, sketches.sketch_admissions(records)
    )
    return sketches.distinct_admissions(warehouse.read(sketches.ADMISSION_SKETCHES))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per country."""
    return sketches.temperature_quantiles(read_readings(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes (airline, flight, port) that account for at least 0.1 percent of records."""
    return sketches.busiest_routes(read_input(spark, data_dir, "raw_arrivals"))


def stratified_entry_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted one-percent sample of entries, stratified by month and country."""
    entries = filter_dated_entries(read_entries(spark, data_dir)).select(
        "src_pos", "i94res", "arrival_date", "month"
    )
    return stratified_sample(entries, ["month", "i94res"], "src_pos", one_in=100).drop(
        "month"
    )


def rake_complete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights so that entries with known age and gender represent all arrivals."""
    return raking.rake_complete_entries(read_entries(spark, data_dir))
