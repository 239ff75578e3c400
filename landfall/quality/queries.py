"""Data quality checks and audits for the tables in an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from landfall.climate.summary import temperature_summary
from landfall.functions.values import admission_number
from landfall.model.entries import read_entries, to_entries
from landfall.model.readings import to_readings
from landfall.operators.joins import union_all
from landfall.plans.backfill import backfill
from landfall.quality import audits, batches, checks, profiles, query_checks
from landfall.schemas import CODE_LIST_SCHEMAS, LOADED_FIELDS_SCHEMA, STATION_COLUMNS
from landfall.sources import tables
from landfall.sources.inputs import read_code_lists, read_input
from landfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Key columns expected to uniquely identify a row in each input table.
DECLARED_KEYS = {
    "raw_arrivals": ("admnum",),
    "late_departures": ("notice_id",),
    "city_temperatures": ("dt", *STATION_COLUMNS),
    **dict.fromkeys(CODE_LIST_SCHEMAS, ("code",)),
}
INCOMPLETE_KEY_TOLERANCE = 0.0005


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five period checks on every extract and every resent delivery."""

    def check_input(name: str) -> DataFrame:
        records = read_input(spark, data_dir, name)
        results = batches.check_batches(records, to_entries(records))
        return results.withColumn("table_name", lit(name))

    result_dfs = [
        check_input("raw_arrivals").withColumn("delivery_no", lit(0)),
        check_input("resent_arrivals"),
    ]
    return union_all(result_dfs).select(
        "table_name", "delivery_no", "extract_file", "check_name", "observed", "passed"
    )


def check_tables_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the pre-publish check on the row counts a full load would give all 8 tables."""
    records = read_input(spark, data_dir, "raw_arrivals")
    temperatures = read_input(spark, data_dir, "city_temperatures")
    valid_batches = batches.validate_batches(records, to_entries(records)).filter(
        "sound"
    )
    has_entries = checks.Check(
        "non_empty", lambda _: zeroifnull(F.sum("entries")), lambda n: n > 0
    )
    fact_results = checks.run_checks(
        [checks.CheckedTable(tables.US_ENTRIES.name, valid_batches)], [has_entries]
    )
    shared_results = checks.check_non_empty(
        {
            **read_code_lists(spark, data_dir),
            tables.FULL_TEMPERATURE_DATA.name: temperatures,
            tables.TEMP_SUMMARY.name: temperature_summary(to_readings(temperatures)),
        }
    )
    return fact_results.union(shared_results)


def run_declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input table is non-empty and has complete, unique keys."""

    def read_checked_table(name: str) -> checks.CheckedTable:
        df = read_input(spark, data_dir, name)
        key_cols = DECLARED_KEYS[name]
        if "admnum" in key_cols:
            df = df.withColumn("admnum", admission_number())
        return checks.CheckedTable(name, df, key_cols)

    declared_checks = [
        checks.has_rows(),
        checks.keys_are_complete(INCOMPLETE_KEY_TOLERANCE),
        checks.keys_are_unique(),
    ]
    return checks.run_checks(map(read_checked_table, DECLARED_KEYS), declared_checks)


def audit_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that backfilled reports have rows, valid labels and totals matching the fact table."""
    warehouse, months = Warehouse.scratch(spark), []
    try:
        months = backfill(warehouse, data_dir)
    except checks.QualityError as error:
        log.error("Nothing was published. %s", error)
    return query_checks.audit_reports(warehouse, months)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per extract and count the entries affected by each cleaning rule."""
    return audits.cleaning_audit(read_input(spark, data_dir, "raw_arrivals"))


def repeated_admission_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate admission numbers and report whether their records conflict."""
    return audits.repeated_admission_numbers(
        read_input(spark, data_dir, "raw_arrivals")
    )


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in the entries that are missing from their code list."""
    return audits.orphan_codes(
        read_entries(spark, data_dir), read_code_lists(spark, data_dir)
    )


def resent_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes in each resent delivery before it is applied."""
    return audits.delivery_changes(
        read_input(spark, data_dir, "raw_arrivals"),
        read_input(spark, data_dir, "resent_arrivals"),
    )


def filing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filing delays, which indicate how complete a daily report can be."""
    return audits.filing_delay(read_entries(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the loaded fields of each extract before cleaning, which can mask a corrupt field."""
    records = read_input(spark, data_dir, "raw_arrivals")
    return profiles.profile_columns(records, "extract_file", LOADED_FIELDS_SCHEMA.names)


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows of each table that the monthly run reads."""
    table_names = ("raw_arrivals", "city_temperatures", *CODE_LIST_SCHEMAS)
    return profiles.preview(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )
