"""Custom SQL reports written by analysts."""

import re
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from landfall.periods import Month
from landfall.reports.publishing import REPORTS, list_loaded_months
from landfall.reports.statements import register_tables, run_statement
from landfall.session import materialize, run_concurrently
from landfall.sources.paths import exists
from landfall.sources.tables import OUTPUTS, US_ENTRIES
from landfall.sources.warehouse import Warehouse


def publish_analysis(
    warehouse: Warehouse,
    name: str,
    run_date: date,
    statement: str,
    entries: DataFrame | None = None,
    replace: bool = True,
) -> str:
    """Save a SQL statement's result as `outputs.<month><year>_<name>` and return the table name.

    The `{entries}` placeholder resolves to `entries`, which defaults to the fact table. Other
    placeholders resolve to warehouse tables. The run's period is bound to the `:year` and `:month`
    parameters. An existing report is overwritten only after the new one is materialized. With
    `replace=False`, an existing report raises `FileExistsError`.
    """
    return _publish(warehouse, name, [Month.of(run_date)], statement, entries, replace)[
        0
    ]


def publish_for_every_month(
    warehouse: Warehouse, name: str, statement: str
) -> list[str]:
    """Like `publish_analysis`, but for each month in the fact table. Returns the table names."""
    return _publish(
        warehouse, name, list_loaded_months(warehouse), statement, None, replace=True
    )


def _publish(
    warehouse: Warehouse,
    name: str,
    months: list[Month],
    statement: str,
    entries: DataFrame | None,
    replace: bool,
) -> list[str]:
    if not re.fullmatch(r"[a-z0-9_]+", name) or name in (
        report.name for report in REPORTS
    ):
        raise ValueError(f"{name!r} is taken, or not made of a-z, 0-9 and underscores.")
    register_tables(warehouse)
    namespace = warehouse.create_namespace(OUTPUTS)
    entries = warehouse.read(US_ENTRIES) if entries is None else entries

    def publish(month: Month) -> str:
        report_name = f"{month.label}_{name}"
        table = f"{namespace}.{report_name}"
        path = warehouse.path(OUTPUTS, report_name)
        if not replace and exists(warehouse.spark, path):
            raise FileExistsError(f"The report {table} is already published.")
        result_df = run_statement(
            warehouse, statement, month._asdict(), entries=entries
        )
        materialize(result_df).write.saveAsTable(
            table, format="parquet", mode="overwrite", path=path
        )
        return table

    return run_concurrently(
        warehouse.spark, *(partial(publish, month) for month in months)
    )
