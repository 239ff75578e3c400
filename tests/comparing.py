"""Helpers for comparing Spark and DuckDB results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall.schemas import INPUT_SCHEMAS
from landfall.specs import with_definitions

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared SQL definitions in scope and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_definitions(query)).fetchall()


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `df.explain()` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's column names, types and rows."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so rounding errors cannot misalign rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [value for value in row if isinstance(value, float)]
    return exact_values, [
        (1, 0) if math.isnan(value) else (0, round(value, 7)) for value in doubles
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
