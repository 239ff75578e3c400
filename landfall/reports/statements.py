"""Run user-written SQL in which placeholders such as `{state_codes}` reference warehouse tables.

A placeholder is a table name, optionally schema-qualified, or one month of a report such as
`{jan2016_length_of_stay}`. Tables are resolved from the warehouse's files, so no metastore is needed.
"""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.periods import MONTH_NAMES, Month
from landfall.reports.publishing import REPORTS
from landfall.sources.paths import exists
from landfall.sources.tables import (
    CORE_TABLES,
    IMMIGRATION,
    OUTPUTS,
    TEMPERATURE,
    get_custom_code_lists,
)
from landfall.sources.warehouse import Table, Warehouse

# Also match string literals and comments, so that braces inside them are ignored.
_PLACEHOLDER_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/|\{([\w.]+)\}""", re.S
)
_MONTHLY_REPORT_PATTERN = re.compile(
    rf"(?:{OUTPUTS}\.)?({'|'.join(MONTH_NAMES)})(\d+)_(\w+)"
)


def run_statement(
    warehouse: Warehouse,
    statement: str,
    args: Mapping | None = None,
    **dataframes: DataFrame,
) -> DataFrame:
    """Run a SQL statement with `args` as bind parameters and `dataframes` as extra placeholders."""
    views: dict[str, str] = {}

    def replace_placeholder(match: re.Match) -> str:
        if (name := match[1]) and name not in views:
            df = (
                dataframes[name]
                if name in dataframes
                else resolve_table(warehouse, name)
            )
            views[name] = f"slot_{uuid.uuid4().hex}"
            df.createTempView(views[name])
        return views.get(name, match[0])

    try:
        return warehouse.spark.sql(
            _PLACEHOLDER_PATTERN.sub(replace_placeholder, statement),
            args=dict(args or {}),
        )
    finally:
        for view in views.values():
            warehouse.spark.catalog.dropTempView(view)


def resolve_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Resolve a placeholder name to a DataFrame. Raises `LookupError` if there is no such table."""
    for table in _list_declared_tables(warehouse):
        if name in (table.name, f"{table.namespace}.{table.name}"):
            return warehouse.read(table)

    monthly_match = _MONTHLY_REPORT_PATTERN.fullmatch(name)
    for report in REPORTS:
        if monthly_match and monthly_match[3] == report.name:
            month = Month(
                int(monthly_match[2]), MONTH_NAMES.index(monthly_match[1]) + 1
            )
            df = warehouse.read(report.table).filter(report.table.within([month]))
            return df.select(report.schema.names)

    schema, _, table_name = name.rpartition(".")
    for namespace in [schema] if schema else [IMMIGRATION, TEMPERATURE, OUTPUTS]:
        if exists(warehouse.spark, path := warehouse.path(namespace, table_name)):
            return warehouse.spark.read.parquet(path)
    raise LookupError(f"The warehouse has no table {name}.")


def register_tables(warehouse: Warehouse) -> None:
    """Register the existing core tables, code lists and reports in the session catalog.

    Statements can then also reference them directly, e.g. `immigration.country_codes`.
    """
    for table in filter(warehouse.holds, _list_declared_tables(warehouse)):
        warehouse.create(table)


def _list_declared_tables(warehouse: Warehouse) -> list[Table]:
    return [
        *CORE_TABLES.values(),
        *(report.table for report in REPORTS),
        *get_custom_code_lists(warehouse),
    ]
