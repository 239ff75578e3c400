"""Audits of source records, including cleaning impact, duplicate keys and orphan codes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from landfall.functions.dates import compact_date, decode_sas_date
from landfall.functions.stats import sum_if
from landfall.functions.values import VALID_GENDERS, admission_number, finite
from landfall.model.entries import (
    filter_dated_entries,
    drop_invalid_keys,
    deduplicate_records,
)
from landfall.operators.joins import join_lookup, union_all
from landfall.operators.percentiles import cumulative_histogram, histogram_percentile
from landfall.schemas import DOUBLE, EXTRACT_SCHEMA, CODE_LIST_BY_COLUMN, PERIOD_COLUMNS
from landfall.session import materialize

# Fields compared to detect differences between records with the same admission number.
CONTENT_FIELDS = (
    "arrdate",
    "depdate",
    "gender",
    "i94addr",
    "i94bir",
    "i94cit",
    "i94mode",
    "i94res",
    "i94visa",
)


def cleaning_audit(records: DataFrame) -> DataFrame:
    """Reconcile raw row counts per extract and count the entries affected by each cleaning rule.

    `missing_keys`, `zero_keys`, `repeats` and `entries` add up to `raw_rows`.
    """
    key = admission_number()
    raw_counts = records.groupBy("extract_file").agg(
        count("*").alias("raw_rows"),
        count_if(key.isNull()).alias("missing_keys"),
        count_if(key == 0).alias("zero_keys"),
        count_if(key != 0).alias("keyed"),
    )
    arrival = decode_sas_date("arrdate")
    departure = decode_sas_date("depdate")
    entry_counts = (
        deduplicate_records(records)
        .groupBy("extract_file")
        .agg(
            count("*").alias("entries"),
            count_if(finite("i94bir") < 0).alias("negative_ages"),
            count_if(~col("gender").isin(*VALID_GENDERS)).alias("invalid_genders"),
            count_if(departure.isNull()).alias("without_departure"),
            count_if(departure < arrival).alias("negative_stays"),
        )
    )
    return (
        raw_counts.join(entry_counts, "extract_file", "left")
        .fillna(0)
        .withColumn("keyed", col("keyed") - col("entries"))
        .withColumnRenamed("keyed", "repeats")
    )


def repeated_admission_numbers(records: DataFrame) -> DataFrame:
    """Return duplicate admission numbers with their record, extract and version counts.

    Duplicates are first identified by key alone, so the distinct counts only process their records.
    """
    valid_df = drop_invalid_keys(records)
    duplicate_keys = materialize(
        valid_df.groupBy("admnum").count().filter("count > 1").select("admnum")
    )
    return (
        join_lookup(valid_df, duplicate_keys, ["admnum"], "left_semi", sparse=True)
        .groupBy("admnum")
        .agg(
            count("*").alias("records"),
            count_distinct("extract_file").alias("extracts"),
            count_distinct(_content_struct()).alias("versions"),
            min_by("extract_file", "src_pos").alias("first_extract"),
            max_by("extract_file", "src_pos").alias("last_extract"),
        )
    )


def orphan_codes(entries: DataFrame, code_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Return codes missing from their code list, with entry counts and first and last arrivals."""
    known_codes = union_all(
        code_lists[name].select(lit(column).alias("column_name"), "code")
        for column, name in CODE_LIST_BY_COLUMN.items()
    )
    observed_codes = (
        entries.unpivot(
            "arrival_date", list(CODE_LIST_BY_COLUMN), "column_name", "code"
        )
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("entries"),
            F.min("arrival_date").alias("first_seen"),
            F.max("arrival_date").alias("last_seen"),
        )
    )
    return observed_codes.join(known_codes, ["column_name", "code"], "left_anti")


def delivery_changes(originals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the admissions that each delivery adds, removes or changes in its original extract."""
    batch_cols = ["delivery_no", "extract_file"]
    batches = materialize(deliveries.select(*batch_cols).distinct())
    affected_originals = join_lookup(originals, batches, ["extract_file"], "left_semi")
    before_df = deduplicate_records(affected_originals).select(
        "extract_file", "admnum", _content_struct().alias("before")
    )
    after_df = deduplicate_records(deliveries).select(
        *batch_cols, "admnum", _content_struct().alias("after")
    )

    changed_fields = [
        when(~equal_null(f"before.{name}", f"after.{name}"), name)
        for name in CONTENT_FIELDS
    ]
    change_type = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_lookup(before_df, batches, ["extract_file"], "inner")
        .join(after_df, ["admnum", *batch_cols], "full")
        .withColumns(
            {"change": change_type, "differing": concat_ws(",", *changed_fields)}
        )
        .filter("change != 'changed' OR differing != ''")
        .select(
            *batch_cols,
            "admnum",
            "change",
            when(col("change") == "changed", col("differing")).alias("changed_columns"),
        )
    )


def filing_delay(entries: DataFrame) -> DataFrame:
    """Summarize the days between arrival and filing, by month and entry channel."""
    group_cols = [*PERIOD_COLUMNS, "i94mode"]
    delay_days = datediff(compact_date("dtadfile", "YYYYMMDD"), "arrival_date").cast(
        "bigint"
    )
    delays = filter_dated_entries(entries).withColumn(
        "delay", when(delay_days >= 0, delay_days)
    )
    return (
        cumulative_histogram(delays, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("entries"),
            sum_if(col("delay").isNull(), "frequency").alias("unusable"),
            sum_if(col("delay") <= 1, "frequency").alias("by_next_day"),
            histogram_percentile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _content_struct() -> Column:
    """Build a struct of the raw content fields, with non-finite numbers normalized to null."""
    return struct(
        *(
            (
                finite(name).alias(name)
                if EXTRACT_SCHEMA[name].dataType == DOUBLE
                else name
            )
            for name in CONTENT_FIELDS
        )
    )
