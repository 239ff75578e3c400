"""Stage code lists as CSV files and load them into their dimension tables."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.session import run_concurrently
from landfall.sources.delimited import scan_dimension_csv, write_dimension_csv
from landfall.sources.tables import DIMENSIONS, code_list_table
from landfall.sources.warehouse import Warehouse

CodeList = DataFrame | Mapping[str | int, str]


def build_code_dimension(
    spark: SparkSession, name: str, code_list: CodeList
) -> DataFrame:
    """Convert a two-column DataFrame or code-to-label mapping to the dimension's columns."""
    schema = code_list_table(name).schema
    if isinstance(code_list, Mapping):
        return spark.createDataFrame(
            [(str(code), label) for code, label in code_list.items()], schema
        )
    return code_list.toDF(*schema.names)


def stage_code_lists(warehouse: Warehouse, code_lists: Mapping[str, CodeList]) -> None:
    """Overwrite the staging file for each given code list."""

    def stage_code_list(name: str) -> None:
        dimension = build_code_dimension(warehouse.spark, name, code_lists[name])
        write_dimension_csv(dimension, staging_path(warehouse, name))

    run_concurrently(
        warehouse.spark, *(partial(stage_code_list, name) for name in code_lists)
    )


def load_dimensions(
    warehouse: Warehouse, names: Iterable[str] = tuple(DIMENSIONS), append: bool = False
) -> None:
    """Load staged code lists into their tables, overwriting them unless `append` is set."""
    write = warehouse.append if append else warehouse.overwrite

    def load_dimension(name: str) -> None:
        table = code_list_table(name)
        path = staging_path(warehouse, name)
        write(table, scan_dimension_csv(warehouse.spark, path, table.schema))

    run_concurrently(
        warehouse.spark, *(partial(load_dimension, name) for name in names)
    )


def reload_code_lists(warehouse: Warehouse, code_lists: Mapping[str, CodeList]) -> None:
    """Stage the given code lists and overwrite their tables. Any list name is accepted."""
    stage_code_lists(warehouse, code_lists)
    load_dimensions(warehouse, code_lists)


def staging_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("staging", "code_lists", f"{name}.csv")
