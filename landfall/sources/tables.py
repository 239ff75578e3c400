"""Core warehouse table definitions. Job-specific tables are defined alongside their jobs."""

import re

from landfall import schemas
from landfall.schemas import DOUBLE, PERIOD_COLUMNS, TEXT, columns
from landfall.sources.paths import list_subfolders
from landfall.sources.warehouse import Table, Warehouse

IMMIGRATION = "immigration"
TEMPERATURE = "temperature"
OUTPUTS = "outputs"
CUSTOM_CODE_LISTS = "code_lists"

US_ENTRIES = Table(
    IMMIGRATION, "us_entries", schemas.FACT_SCHEMA, partition_by=PERIOD_COLUMNS
)
DIMENSIONS = {
    name: Table(IMMIGRATION, name, schema)
    for name, schema in schemas.CODE_LIST_SCHEMAS.items()
}
FULL_TEMPERATURE_DATA = Table(
    TEMPERATURE, "full_temperature_data", schemas.TEMPERATURES_SCHEMA
)
TEMP_SUMMARY = Table(
    TEMPERATURE,
    "temp_summary",
    columns(country_name=TEXT, mean_temp=DOUBLE, stddev_temp=DOUBLE),
)

# Shared tables apply to all months. Together with the fact table, they are the reports' only inputs.
SHARED_TABLES = (*DIMENSIONS.values(), FULL_TEMPERATURE_DATA, TEMP_SUMMARY)
CORE_TABLES = {table.name: table for table in (US_ENTRIES, *SHARED_TABLES)}


def code_list_table(name: str) -> Table:
    """Return the table definition for a built-in dimension or a custom code list.

    Custom lists have their own namespace, so they cannot overwrite other kinds of table. Their
    label column is derived from the name, e.g. `gender_name` for `gender_codes`.
    """
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"A list's name is made of a-z, 0-9 and underscores, unlike {name!r}."
        )
    label_col = f"{name.removesuffix('_codes')}_name"
    return DIMENSIONS.get(name) or Table(
        CUSTOM_CODE_LISTS, name, columns(code=TEXT, **{label_col: TEXT})
    )


def get_custom_code_lists(warehouse: Warehouse) -> list[Table]:
    """Return the custom code list tables stored in the warehouse."""
    return list(
        map(
            code_list_table,
            list_subfolders(warehouse.spark, warehouse.path(CUSTOM_CODE_LISTS)),
        )
    )


def create_tables(warehouse: Warehouse) -> None:
    """Create the three namespaces and the core tables, preserving any existing data."""
    for namespace in (IMMIGRATION, TEMPERATURE, OUTPUTS):
        warehouse.create_namespace(namespace)
    for table in CORE_TABLES.values():
        warehouse.create(table)
