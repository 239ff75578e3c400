"""Intermediate results of the monthly pipeline, for tracing a metric back to its source records.

Reports show only labels, so unmapped codes appear there as nulls. These results keep the codes.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.model import entries
from landfall.reports import monthly
from landfall.schemas import LOADED_FIELDS_SCHEMA, RECORD_ORIGIN_SCHEMA
from landfall.sources.inputs import read_input


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw record for each extract and admission number."""
    return entries.deduplicate_records(_read_loaded_fields(spark, data_dir))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's period, codes, age, gender, dates and stay, without deduplicating."""
    decoded = entries.decode_records(_read_loaded_fields(spark, data_dir))
    return decoded.drop("admnum", "arrdate", "depdate")


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows built from each extract, before validation."""
    return entries.to_fact(
        entries.read_entries(spark, data_dir), *RECORD_ORIGIN_SCHEMA.names
    )


def avg_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean age by month, channel code and gender."""
    return monthly.avg_age(_build_fact(spark, data_dir))


def avg_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean stay by month and residence code, without the report's truncation."""
    return monthly.avg_stay(_build_fact(spark, data_dir), exact=True)


def count_by_state_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by month, destination code and trip reason code."""
    return monthly.count_by_state_reason(_build_fact(spark, data_dir))


def count_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by month and residence code, including those with no matching climate data."""
    return monthly.count_visitors(_build_fact(spark, data_dir))


def _read_loaded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_arrivals").select(
        *RECORD_ORIGIN_SCHEMA.names, *LOADED_FIELDS_SCHEMA.names
    )


def _build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.to_fact(
        entries.filter_dated_entries(entries.read_entries(spark, data_dir))
    )
