"""Period checks that validate an extract or a delivery before it is loaded.

A batch is valid (the `sound` column) if it passes all five checks. It then contains only the
month in its file name, so loading it cannot overwrite another month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    map_from_arrays,
    when,
)

from landfall.functions.dates import extract_name, named_month
from landfall.functions.stats import sum_if
from landfall.functions.values import admission_number, try_cast_int
from landfall.model.entries import batch_columns

# Expected metric value for each check.
EXPECTED_METRICS = {
    "missing_fields": 0,
    "distinct_years": 1,
    "distinct_months": 1,
    "date_mismatches": 0,
    "name_mismatches": 0,
}


def lacks_required_field() -> Column:
    """True for a record without an admission number or a declared period."""
    required_fields = (
        admission_number(),
        try_cast_int("i94yr"),
        try_cast_int("i94mon"),
    )
    return greatest(*(field.isNull() for field in required_fields))


def has_name_mismatch() -> Column:
    """True for a decoded record whose declared period does not match its extract's file name."""
    return ~col("extract_file").eqNullSafe(extract_name("i94yr", "i94mon"))


def has_date_mismatch() -> Column:
    """True if a decoded record's arrival period and declared period differ, or either is null."""
    return expr("(i94yr = arrival_year AND i94mon = arrival_month) IS NOT TRUE")


def compute_batch_metrics(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per batch of `records`, with its entry count and each check's metric.

    `missing_fields` covers all records. The other metrics use only `entries`, so that an
    out-of-period date on a duplicate or zero-key record does not cause the month to be rejected.
    """
    batch_cols = batch_columns(records)
    period_counts = entries.groupBy(*batch_cols, "i94yr", "i94mon").agg(
        count("*").alias("entries"),
        count_if(has_date_mismatch()).alias("stray_dates"),
    )
    incomplete_counts = records.groupBy(*batch_cols).agg(
        count_if(lacks_required_field()).alias("lacking")
    )
    return (
        period_counts.unionByName(incomplete_counts, allowMissingColumns=True)
        .fillna(0, ["entries", "stray_dates", "lacking"])
        .groupBy(*batch_cols)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("lacking").alias("missing_fields"),
            count_distinct("i94yr").alias("distinct_years"),
            count_distinct("i94mon").alias("distinct_months"),
            F.sum("stray_dates").alias("date_mismatches"),
            sum_if(has_name_mismatch(), "entries").alias("name_mismatches"),
        )
    )


def check_batches(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `check_name`, `observed` and `passed` per batch and check, for `enforce_checks`."""
    expected = map_from_arrays(
        lit(list(EXPECTED_METRICS)), lit(list(EXPECTED_METRICS.values()))
    )
    return (
        compute_batch_metrics(records, entries)
        .unpivot(
            batch_columns(records), list(EXPECTED_METRICS), "check_name", "observed"
        )
        .withColumn("passed", col("observed") == expected[col("check_name")])
    )


def validate_batches(records: DataFrame, entries: DataFrame) -> DataFrame:
    """Return `entries`, `failed_checks`, `sound` and the file name's `month` for each batch."""
    failed_checks = [
        when(col(name) != expected, name) for name, expected in EXPECTED_METRICS.items()
    ]
    return (
        compute_batch_metrics(records, entries)
        .select(
            *batch_columns(records),
            "entries",
            concat_ws(",", *failed_checks).alias("failed_checks")
        )
        .withColumns(
            {"sound": col("failed_checks") == "", "month": named_month("extract_file")}
        )
    )
