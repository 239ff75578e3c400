"""Readers for input tables, stored either as Parquet or in their raw source format."""

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import CODE_LIST_SCHEMAS, INPUT_SCHEMAS
from landfall.sources.delimited import scan_dimension_csv, scan_temperature_csv
from landfall.sources.ordered_files import scan_monthly_extracts, scan_text_lines
from landfall.sources.paths import exists


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    `<name>.parquet` is used if it exists. Otherwise arrivals come from the monthly extracts in
    `extracts/`, temperature lines from the files in `temperature_files/`, and the temperature
    history and the code lists from `<name>.csv`.
    """
    schema = INPUT_SCHEMAS[name]
    parquet_path = f"{data_dir}/{name}.parquet"
    if not exists(spark, parquet_path):
        if name == "raw_arrivals":
            return scan_monthly_extracts(spark, f"{data_dir}/extracts")
        if name == "temperature_lines":
            return scan_text_lines(spark, f"{data_dir}/temperature_files")
        if name == "city_temperatures":
            return scan_temperature_csv(spark, f"{data_dir}/{name}.csv")
        if name in CODE_LIST_SCHEMAS:
            return scan_dimension_csv(spark, f"{data_dir}/{name}.csv", schema)
    return spark.read.schema(schema).parquet(parquet_path)


def read_code_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five code lists, keyed by name."""
    return {name: read_input(spark, data_dir, name) for name in CODE_LIST_SCHEMAS}
