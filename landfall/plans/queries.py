"""Dry runs: each function runs a job on an input directory and returns what it wrote.

Each run uses a fresh scratch warehouse to preview a delivery without touching production tables.
Some deliberately repeat or interrupt a step to demonstrate idempotency and recovery.
"""

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from landfall.functions.stats import sum_if
from landfall.functions.values import UNKNOWN_SENTINEL
from landfall.model.entries import read_entries
from landfall.operators.joins import union_all
from landfall.periods import Month
from landfall.plans import (
    arrivals,
    backfill,
    deliveries,
    departures,
    dimensions,
    incremental,
    monthly,
    quarantine,
    restatement,
    temperature_files,
    temperatures,
)
from landfall.quality.checks import QualityError
from landfall.reports.publishing import read_published_digest
from landfall.schemas import FACT_SCHEMA, PERIOD_COLUMNS, TEMPERATURES_SCHEMA
from landfall.sources.delimited import scan_temperature_csv, write_temperature_csv
from landfall.sources.inputs import read_code_lists, read_input
from landfall.sources.tables import DIMENSIONS, FULL_TEMPERATURE_DATA, US_ENTRIES
from landfall.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DAILY_RUN_DATES = (
    date(2016, 6, 29),
    date(2016, 6, 30),
    date(2016, 7, 1),
    date(2017, 12, 31),
)


def refresh_month(
    spark: SparkSession, data_dir: str, run_date: date = date(2016, 1, 15)
) -> DataFrame:
    """Run the monthly pipeline and return its four reports' rows, or no rows if a check fails."""
    warehouse = Warehouse.scratch(spark)
    try:
        monthly.refresh_month(warehouse, data_dir, run_date)
    except QualityError as error:
        log.error("Nothing was published. %s", error)
    return read_published_digest(warehouse)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all delivered months and return the rows of all published reports."""
    warehouse = Warehouse.scratch(spark)
    try:
        backfill.backfill(warehouse, data_dir)
    except QualityError as error:
        log.error("Nothing was published. %s", error)
    return read_published_digest(warehouse)


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill between loading and publishing, resume it and return its log."""

    def interrupt_last_wave(
        loaded_months: list[Month], pending_months: list[Month]
    ) -> None:
        if not pending_months:
            raise InterruptedError(f"Stopped after loading {loaded_months[-1].label}.")

    warehouse = Warehouse.scratch(spark)
    try:
        with suppress(InterruptedError):
            backfill.backfill(
                warehouse, data_dir, months_per_wave=6, after_load=interrupt_last_wave
            )
        backfill.backfill(
            Warehouse(spark, warehouse.root, warehouse.prefix), data_dir, resume=True
        )
    except QualityError as error:
        log.error("Nothing was published. %s", error)
        return backfill.reconcile(warehouse).limit(0)
    return backfill.reconcile(warehouse)


def stage_monthly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and stage every extract, then return the staged rows."""
    warehouse = Warehouse.scratch(spark)
    staged_months = arrivals.stage_arrivals(
        warehouse, read_input(spark, data_dir, "raw_arrivals")
    )
    return arrivals.read_staged_entries(warehouse, staged_months)


def load_entries_fact(
    spark: SparkSession, data_dir: str, reload_month: Month = Month(2016, 3)
) -> DataFrame:
    """Load all valid months, reload one and return the fact table's daily control totals."""
    warehouse = Warehouse.scratch(spark)
    staged_months = arrivals.stage_arrivals(
        warehouse, read_input(spark, data_dir, "raw_arrivals")
    )
    arrivals.load_entries(warehouse, staged_months)
    arrivals.load_entries(warehouse, staged_months.keys() & {reload_month})
    return (
        warehouse.read(US_ENTRIES)
        .groupBy(*PERIOD_COLUMNS, "arrival_day")
        .agg(
            count("*").alias("entries"),
            F.min("admnum").alias("lowest_admnum"),
            F.max("admnum").alias("highest_admnum"),
            count_if(col("departure_day") == UNKNOWN_SENTINEL).alias(
                "without_departure"
            ),
            sum_if(col("length_of_stay") >= 0, "length_of_stay").alias("stay_days"),
        )
    )


def stage_and_load_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the code lists as CSV, load them twice and return the union of the dimension tables."""
    warehouse = Warehouse.scratch(spark)
    dimensions.reload_code_lists(warehouse, read_code_lists(spark, data_dir))
    dimensions.load_dimensions(warehouse)
    return union_all(
        warehouse.read(table).select(lit(name), "*").toDF("dimension", "code", "label")
        for name, table in DIMENSIONS.items()
    )


def reload_temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the temperature history as CSV, load it twice and return the loaded table."""
    warehouse = Warehouse.scratch(spark)
    landing_path = warehouse.path("landing", "city_temperatures.csv")
    write_temperature_csv(
        read_input(spark, data_dir, "city_temperatures"), landing_path
    )
    temperatures.stage_temperatures(
        warehouse, scan_temperature_csv(spark, landing_path, line_breaks=True)
    )
    temperatures.load_temperatures(warehouse)
    temperatures.load_temperatures(warehouse)
    return warehouse.read(FULL_TEMPERATURE_DATA)


def replace_resent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts, apply the corrected deliveries and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    for name in ("raw_arrivals", "resent_arrivals"):
        deliveries.apply_deliveries(warehouse, read_input(spark, data_dir, name))
    return deliveries.read_entries_with_delivery(warehouse)


def restate_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill, restate its reports with all corrections and return every edition."""
    warehouse = Warehouse.scratch(spark)
    correction_inputs = ("resent_arrivals", "late_departures", "temperature_lines")
    try:
        if backfill.backfill(warehouse, data_dir):
            corrections = (
                read_input(spark, data_dir, name) for name in correction_inputs
            )
            restatement.restate_reports(warehouse, *corrections)
    except QualityError as error:
        log.error("Nothing was published. %s", error)
    return warehouse.read(restatement.REPORT_EDITIONS)


def daily_incremental_load(
    spark: SparkSession, data_dir: str, run_dates: tuple[date, ...] = DAILY_RUN_DATES
) -> DataFrame:
    """Run the daily load for each date and return the monthly entry counts after each run."""
    warehouse = Warehouse.scratch(spark)
    for run_date in run_dates:
        incremental.load_day(
            warehouse, read_input(spark, data_dir, "raw_arrivals"), run_date
        )
    return incremental.read_daily_run_history(warehouse)


def upsert_entries_by_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts, then the deliveries, and return one row per admission number."""
    warehouse = Warehouse.scratch(spark)
    for name in ("raw_arrivals", "resent_arrivals"):
        incremental.upsert_admissions(warehouse, read_input(spark, data_dir, name))
    return warehouse.read(incremental.ADMISSIONS).select(*FACT_SCHEMA.names)


def merge_late_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries, merge the departure notices and return the updated stays."""
    warehouse = Warehouse.scratch(spark)
    departures.insert_new_stays(warehouse, read_entries(spark, data_dir))
    departures.merge_notices(warehouse, read_input(spark, data_dir, "late_departures"))
    return warehouse.read(departures.STAYS).select(
        "extract_file",
        "admnum",
        "arrival_date",
        "departure_date",
        "length_of_stay",
        "notice_id",
    )


def quarantine_bad_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load extracts with row-level validation and return rejected rows' positions and reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine.load_with_quarantine(
        warehouse, read_input(spark, data_dir, "raw_arrivals")
    )
    rejected = warehouse.read(quarantine.QUARANTINED_RECORDS)
    return rejected.select("src_pos", "extract_file", "reason", "first_pos")


def load_temperature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw temperature files with strict validation and return a per-file load report."""
    warehouse = Warehouse.scratch(spark)
    lines = read_input(spark, data_dir, "temperature_lines")
    temperature_files.load_files_strictly(warehouse, lines)
    return temperature_files.file_load_report(warehouse)


def upsert_temperature_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the temperature history, merge the raw files into it and return the result."""
    warehouse = Warehouse.scratch(spark)
    temperature_files.seed_history(
        warehouse, read_input(spark, data_dir, "city_temperatures")
    )
    temperature_files.merge_revisions(
        warehouse, read_input(spark, data_dir, "temperature_lines")
    )
    merged = warehouse.read(temperature_files.REVISED_HISTORY)
    return merged.select(
        *TEMPERATURES_SCHEMA.names, isnotnull("line_pos").alias("from_file")
    )
