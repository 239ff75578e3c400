"""Transform raw arrival records into entries, and entries into fact table rows.

A *batch* is one extract or one redelivery of an extract. An *entry* is the first record for an
admission number within its batch. Entries include every decoded field; column pruning ensures
that Spark reads and shuffles only those a query uses.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, month, trunc, when, year

from landfall.functions.dates import decode_sas_date, split_date, stay_days
from landfall.functions.values import (
    admission_number,
    code_text,
    null_invalid_age,
    null_invalid_gender,
    fill_unknown,
    try_cast_int,
)
from landfall.operators.ranking import dedup_keep_first
from landfall.schemas import FACT_SCHEMA, LONG, NUMERIC_CODE_COLUMNS
from landfall.sources.inputs import read_input

# Sentinel for an unrecorded admission number. It does not identify a traveller.
PLACEHOLDER_ADMISSION = 99_999_999_999


def batch_columns(records: DataFrame) -> list[str]:
    """Return the batch key columns present in `records`."""
    return [name for name in ("extract_file", "delivery_no") if name in records.columns]


def as_deliveries(records: DataFrame) -> DataFrame:
    """Add a null `delivery_no` if absent, so original extracts sort before redeliveries."""
    if "delivery_no" in records.columns:
        return records
    return records.withColumn("delivery_no", lit(None).cast("int"))


def drop_invalid_keys(records: DataFrame) -> DataFrame:
    """Cast `admnum` to bigint and drop rows where it is zero or null."""
    # A redundant cast would make Spark lose track of existing partitioning by `admnum`.
    if records.schema["admnum"].dataType != LONG:
        records = records.withColumn("admnum", admission_number())
    return records.filter("admnum != 0")


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first record per valid admission number and batch, without decoding its values."""
    # `admnum` goes first because Spark sorts by key prefix, and extract names share a prefix.
    keys = ["admnum", *batch_columns(records)]
    return dedup_keep_first(drop_invalid_keys(records), keys, ["src_pos"])


def decode_records(records: DataFrame) -> DataFrame:
    """Clean raw values and derive the date and length-of-stay columns.

    Codes are converted to the strings used in the lookup tables. Invalid ages and genders become
    null. Adds `arrival_date`, `departure_date`, `stay` (in days), `arrival_year`, `arrival_month`
    and `month` (the first day of the arrival month). Each is null if a date it needs is missing.
    """
    return records.withColumns(_decoded_columns()).withColumns(_derived_columns())


def to_entries(records: DataFrame) -> DataFrame:
    """Deduplicate and decode records in one shuffle, keeping entries with invalid dates or stays."""
    return decode_records(deduplicate_records(records))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts in an input directory as entries."""
    return to_entries(read_input(spark, data_dir, "raw_arrivals"))


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null arrival date."""
    return entries.filter("arrival_date IS NOT NULL")


def filter_plausible_stays(entries: DataFrame) -> DataFrame:
    """Keep entries with an arrival date and a non-negative or open (null) stay."""
    return filter_dated_entries(entries).filter("stay IS NULL OR stay >= 0")


def to_fact(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Project entries to the fact table's 15 columns, preceded by any `extra_columns`.

    Unknown date parts and stays are filled with the sentinel -9999. Negative stays are preserved.
    """
    return entries.withColumns(_fact_columns()).selectExpr(
        *extra_columns, *FACT_SCHEMA.names
    )


def known_age() -> Column:
    """Return the age if positive, else null. Averages exclude 0 because it can mean unknown."""
    return when(col("i94bir") > 0, col("i94bir"))


def usable_stay() -> Column:
    """Return the length of stay if it is known and non-negative, else null."""
    return when(col("stay") >= 0, col("stay"))


@cache
def _decoded_columns() -> dict[str, Column]:
    return {
        "i94yr": try_cast_int("i94yr"),
        "i94mon": try_cast_int("i94mon"),
        **{name: code_text(name) for name in NUMERIC_CODE_COLUMNS},
        "i94bir": null_invalid_age("i94bir"),
        "gender": null_invalid_gender("gender"),
        "arrival_date": decode_sas_date("arrdate"),
        "departure_date": decode_sas_date("depdate"),
    }


@cache
def _derived_columns() -> dict[str, Column]:
    return {
        "stay": stay_days("arrival_date", "departure_date"),
        "arrival_year": year("arrival_date").cast("bigint"),
        "arrival_month": month("arrival_date").cast("bigint"),
        "month": trunc("arrival_date", "month"),
    }


@cache
def _fact_columns() -> dict[str, Column]:
    expressions = {
        **split_date("arrival_date", "arrival"),
        **split_date("departure_date", "departure"),
        "length_of_stay": col("stay"),
    }
    return {name: fill_unknown(expr) for name, expr in expressions.items()}
