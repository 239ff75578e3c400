"""Builders for small input tables. All test values are synthetic."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.periods import Month
from landfall.schemas import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")
JANUARY, FEBRUARY, MARCH = (Month(2016, number) for number in (1, 2, 3))

_position_counter = count(1)


def to_sas_date(year: int, month: int, day: int) -> float:
    return float((date(year, month, day) - date(1960, 1, 1)).days)


def make_arrival_record(
    admnum, month: Month = JANUARY, day: int = 10, **overrides
) -> dict:
    """Build an arrival record with valid defaults and an auto-incrementing `src_pos`."""
    return {
        "src_pos": next(_position_counter),
        "extract_file": month.extract_file,
        "admnum": admnum,
        "i94yr": month.year,
        "i94mon": month.month,
        "i94cit": 111,
        "i94res": 111,
        "i94visa": 2,
        "i94mode": 1,
        "i94addr": "CA",
        "i94port": "060",
        "i94bir": 30,
        "gender": "F",
        "arrdate": to_sas_date(*month, day),
        "depdate": to_sas_date(*month, day) + 5,
        "dtadfile": f"{date(*month, day):%Y%m%d}",
        **overrides,
    }


def make_temperature_reading(
    dt, temperature, city="Ash", country="France", at=("45.00N", "2.00E")
) -> tuple:
    return (dt, temperature, 0.5, city, country, *at)


def to_arrow(table_name: str, rows) -> pa.Table:
    """Convert dicts or column-ordered tuples to an Arrow table with the input table's schema."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, table_name: str, rows):
    return spark.createDataFrame(to_arrow(table_name, rows), INPUT_SCHEMAS[table_name])


def write_inputs(data_dir: Path, **tables) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def list_data_files(warehouse, table, path_substring: str = "") -> set[str]:
    """Return a table's data files. Spark never reuses file names, so equal sets mean no rewrite."""
    return {
        file for file in warehouse.read(table).inputFiles() if path_substring in file
    }
