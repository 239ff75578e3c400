"""Resumable backfill that loads and publishes multiple months in one run.

All extracts are validated and staged in one pass, then loaded and published in waves. Each
completed step is appended to `BACKFILL_LOG`. Steps are idempotent, so if a run fails between a
step and its log entry, that step is safely repeated on resume.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    desc,
    lit,
    when,
    year,
    zeroifnull,
)

from landfall.functions.dates import named_month
from landfall.operators.ranking import dedup_keep_first
from landfall.periods import Month
from landfall.plans.arrivals import (
    load_entries,
    is_extract_for_months,
    filter_by_extract_months,
    stage_with_validation_results,
)
from landfall.plans.deliveries import applied_deliveries
from landfall.plans.monthly import load_shared_tables, require_non_empty
from landfall.reports.publishing import STATE_TRIP_REASONS, publish_months
from landfall.schemas import INT, PERIOD_COLUMNS, TEXT, columns
from landfall.session import run_concurrently
from landfall.sources.inputs import read_input
from landfall.sources.tables import (
    IMMIGRATION,
    SHARED_TABLES,
    US_ENTRIES,
    create_tables,
)
from landfall.sources.warehouse import Table, Warehouse

# Extract statuses, in lifecycle order.
STATUSES = REJECTED, STAGED, LOADED, PUBLISHED = (
    "rejected",
    "staged",
    "loaded",
    "published",
)

BACKFILL_LOG = Table(
    IMMIGRATION, "backfill_log", columns(extract_file=TEXT, status=TEXT, run_no=INT)
)


def backfill(
    warehouse: Warehouse,
    input_dir: str,
    months: Collection[Month] | None = None,
    resume: bool = False,
    months_per_wave: int = 24,
    after_load: Callable[[list[Month], list[Month]], None] | None = None,
) -> list[Month]:
    """Load and publish the valid extracts for `months`, or for all available months by default.

    Invalid extracts are logged as rejected and do not block the others. With `resume`, steps
    logged by earlier runs are skipped. `after_load` is called between loading and publishing each
    wave, with the wave's months and the remaining months, and may raise to abort the run. Months
    loaded from a corrected delivery are not overwritten and are published from their existing rows.

    Returns the months published by this run. Raises `QualityError` before publishing if a core
    table is empty.
    """
    create_tables(warehouse)
    run = _BackfillRun(warehouse)
    records = read_input(warehouse.spark, input_dir, "raw_arrivals")
    progress = run.earlier_progress() if resume else {}
    if months is not None:
        records = filter_by_extract_months(records, months)
        progress = {month: progress[month] for month in months if month in progress}

    staged, _ = run_concurrently(
        warehouse.spark,
        lambda: run.stage(
            records.filter(~is_extract_for_months(progress)), skip_logged=resume
        ),
        lambda: load_shared_tables(warehouse, input_dir),
    )
    progress |= staged

    pending = sorted(
        month for month, status in progress.items() if status in (STAGED, LOADED)
    )
    if not pending:
        require_non_empty(warehouse, SHARED_TABLES)
    for start in range(0, len(pending), months_per_wave):
        wave = pending[start : start + months_per_wave]
        months_to_load = [month for month in wave if progress[month] == STAGED]
        load_entries(warehouse, months_to_load)
        run.log(months_to_load, LOADED)
        if after_load:
            after_load(wave, pending[start + months_per_wave :])
        if start == 0:
            require_non_empty(warehouse)
        publish_months(warehouse, wave)
        run.log(wave, PUBLISHED)
    return pending


def get_latest_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the latest `status` of each extract and the `run_no` that logged it."""
    status_rank = array_position(lit(list(STATUSES)), col("status"))
    log_df = warehouse.read(BACKFILL_LOG)
    return dedup_keep_first(
        log_df, ["extract_file"], [desc("run_no"), status_rank.desc()]
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return each extract's status with the fact row count and reported arrivals for its month."""
    month = named_month("extract_file")
    fact_counts = (
        warehouse.read(US_ENTRIES)
        .groupBy(*PERIOD_COLUMNS)
        .agg(count("*").alias("fact_rows"))
    )
    reported_counts = (
        warehouse.read(STATE_TRIP_REASONS.table)
        .groupBy(*PERIOD_COLUMNS)
        .agg(F.sum("count").alias("reported_arrivals"))
    )
    return (
        get_latest_statuses(warehouse)
        .withColumns({"arrival_year": year(month), "arrival_month": F.month(month)})
        .join(fact_counts, list(PERIOD_COLUMNS), "left")
        .join(reported_counts, list(PERIOD_COLUMNS), "left")
        .select(
            "extract_file",
            "status",
            zeroifnull("fact_rows").alias("fact_rows"),
            zeroifnull("reported_arrivals").alias("reported_arrivals"),
            col("run_no").alias("settled_in_run"),
        )
    )


class _BackfillRun:
    """Tracks the progress of a single numbered run in `BACKFILL_LOG`."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.number = (
            warehouse.read(BACKFILL_LOG).agg(F.max("run_no")).first()[0] or 0
        ) + 1

    def earlier_progress(self) -> dict[Month, str]:
        statuses = get_latest_statuses(self.warehouse).withColumn(
            "month", named_month("extract_file")
        )
        return {Month.of(row.month): row.status for row in statuses.dropna().collect()}

    def stage(self, records: DataFrame, skip_logged: bool) -> dict[Month, str]:
        corrected = applied_deliveries(self.warehouse)
        staged, validation_results = stage_with_validation_results(
            self.warehouse, records, corrected
        )
        loaded = [
            Month.of(row.month)
            for row in filter_by_extract_months(validation_results, corrected).collect()
        ]
        extracts = validation_results.select("extract_file")
        if skip_logged:
            extracts = extracts.subtract(
                self.warehouse.read(BACKFILL_LOG).select("extract_file")
            )
        status = when(is_extract_for_months(staged), STAGED).when(
            is_extract_for_months(loaded), LOADED
        )
        self._append(extracts.withColumn("status", status.otherwise(REJECTED)))
        return dict.fromkeys(staged, STAGED) | dict.fromkeys(loaded, LOADED)

    def log(self, months: Collection[Month], status: str) -> None:
        if months:
            file_names = self.warehouse.spark.tvf.explode(
                lit([m.extract_file for m in months])
            )
            self._append(
                file_names.toDF("extract_file").withColumn("status", lit(status))
            )

    def _append(self, statuses: DataFrame) -> None:
        self.warehouse.append(
            BACKFILL_LOG, statuses.withColumn("run_no", lit(self.number))
        )
