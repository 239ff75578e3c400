"""Monthly pipeline: load one extract, validate the tables and publish four reports."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from landfall.periods import Month
from landfall.plans.arrivals import (
    REJECTED_BATCHES,
    load_entries,
    filter_by_extract_months,
    stage_arrivals,
)
from landfall.plans.deliveries import applied_deliveries
from landfall.plans.dimensions import reload_code_lists
from landfall.plans.temperature_files import with_revisions
from landfall.plans.temperatures import (
    load_temperatures,
    rebuild_summary,
    stage_temperatures,
)
from landfall.quality.checks import QualityError
from landfall.reports.publishing import publish_months
from landfall.session import run_concurrently
from landfall.sources.inputs import read_code_lists, read_input
from landfall.sources.tables import CORE_TABLES, FULL_TEMPERATURE_DATA, create_tables
from landfall.sources.warehouse import Table, Warehouse


def refresh_month(warehouse: Warehouse, input_dir: str, run_date: date) -> None:
    """Load the month of `run_date` from `input_dir` and publish its reports.

    Other months are left unchanged, as are the rows of a month already corrected by a delivery.
    Raises `QualityError` without publishing if the month's extract is required but missing or
    invalid, or if any core table is empty after the load.
    """
    month = Month.of(run_date)
    create_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        partial(_load_month, warehouse, input_dir, month),
        partial(load_shared_tables, warehouse, input_dir),
    )
    require_non_empty(warehouse)
    publish_months(warehouse, [month])


def load_shared_tables(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite the tables shared by all months: code lists, temperatures and their summary."""
    spark = warehouse.spark

    def load_code_lists() -> None:
        reload_code_lists(warehouse, read_code_lists(spark, input_dir))

    run_concurrently(
        spark, partial(load_climate, warehouse, input_dir), load_code_lists
    )


def load_climate(warehouse: Warehouse, input_dir: str) -> None:
    """Overwrite the temperature history and rebuild its summary."""
    stage_temperatures(
        warehouse, read_input(warehouse.spark, input_dir, "city_temperatures")
    )
    load_temperatures(warehouse, across_files=False)
    rebuild_summary(
        warehouse, with_revisions(warehouse, warehouse.read(FULL_TEMPERATURE_DATA))
    )


def require_non_empty(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES.values()
) -> None:
    """Check tables before publishing and raise a `QualityError` listing any that are empty."""

    def get_name_if_empty(table: Table) -> str | None:
        return table.name if warehouse.read(table).isEmpty() else None

    results = run_concurrently(
        warehouse.spark, *(partial(get_name_if_empty, table) for table in tables)
    )
    if empty_tables := [name for name in results if name]:
        raise QualityError(f"These tables are empty: {', '.join(empty_tables)}.")


def _load_month(warehouse: Warehouse, input_dir: str, month: Month) -> None:
    if month in applied_deliveries(warehouse):
        return
    records = filter_by_extract_months(
        read_input(warehouse.spark, input_dir, "raw_arrivals"), [month]
    )
    if stage_arrivals(warehouse, records):
        load_entries(warehouse, [month])
    elif records.isEmpty():
        raise QualityError(f"{month.extract_file} is absent or empty.")
    else:
        rejected_batches = filter_by_extract_months(
            warehouse.read(REJECTED_BATCHES), [month]
        ).filter("delivery_no IS NULL")
        failed_checks = "; ".join(
            row.failed_checks for row in rejected_batches.collect()
        )
        raise QualityError(
            f"{month.extract_file} is refused. It has failed {failed_checks}."
        )
