"""Full refresh of the warehouse's temperature history and summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from landfall.climate.summary import temperature_summary
from landfall.model.readings import to_readings
from landfall.schemas import TEMPERATURES_SCHEMA
from landfall.session import materialize
from landfall.sources.tables import FULL_TEMPERATURE_DATA, TEMP_SUMMARY
from landfall.sources.warehouse import Warehouse


def stage_temperatures(warehouse: Warehouse, temperatures: DataFrame) -> None:
    """Overwrite the staged temperature history with the raw source data.

    This reads the whole source, so a malformed line fails here, before any table changes.
    """
    raw_df = temperatures.select(*TEMPERATURES_SCHEMA.names)
    raw_df.write.parquet(_staging_path(warehouse), mode="overwrite")


def read_staged_temperatures(warehouse: Warehouse) -> DataFrame:
    """Read the staged temperature history."""
    return warehouse.spark.read.schema(TEMPERATURES_SCHEMA).parquet(
        _staging_path(warehouse)
    )


def load_temperatures(warehouse: Warehouse, across_files: bool = True) -> None:
    """Overwrite the temperature table with the staged data, sorted by country.

    With `across_files`, the sort is global, which requires a shuffle but lets queries that filter
    on one country skip most files. Otherwise, rows are only sorted within each partition.
    """
    staged_df = read_staged_temperatures(warehouse)
    if across_files:
        # File and row index distinguish even identical rows, so a large country spans many tasks.
        tiebreakers = [xxhash64("_metadata.file_name"), col("_metadata.row_index")]
        sorted_df = staged_df.orderBy("country", *tiebreakers)
    else:
        sorted_df = staged_df.sortWithinPartitions("country")
    warehouse.overwrite(FULL_TEMPERATURE_DATA, sorted_df)


def rebuild_summary(warehouse: Warehouse, history: DataFrame | None = None) -> None:
    """Rebuild the summary table from `history`, which defaults to the temperature table.

    The summary is materialized before the overwrite, so a failed rebuild keeps the existing rows.
    """
    history = warehouse.read(FULL_TEMPERATURE_DATA) if history is None else history
    warehouse.overwrite(
        TEMP_SUMMARY, materialize(temperature_summary(to_readings(history)))
    )


def _staging_path(warehouse: Warehouse) -> str:
    return warehouse.path("staging", "temperatures")
