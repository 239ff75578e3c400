"""Stage valid monthly batches of arrivals and load them into the fact table."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, struct

from landfall.model.entries import (
    as_deliveries,
    decode_records,
    deduplicate_records,
    to_fact,
)
from landfall.periods import Month
from landfall.quality.batches import validate_batches
from landfall.schemas import (
    FACT_SCHEMA,
    INT,
    LOADED_FIELDS_SCHEMA,
    RECORD_ORIGIN_SCHEMA,
    TEXT,
    columns,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.tables import IMMIGRATION, US_ENTRIES
from landfall.sources.warehouse import Table, Warehouse, cluster_for_write

log = logging.getLogger(__name__)

REJECTED_BATCHES = Table(
    IMMIGRATION,
    "refused_batches",
    columns(extract_file=TEXT, delivery_no=INT, failed_checks=TEXT),
)

# Maps each month to its delivery number, or None for the original extract.
Deliveries = Mapping[Month, int | None]

_TARGET_ROWS_PER_FILE = 250_000


def stage_arrivals(
    warehouse: Warehouse, records: DataFrame, loaded: Deliveries | None = None
) -> Deliveries:
    """Validate every batch in `records` and stage the latest valid batch for each month.

    Invalid batches are recorded in `REJECTED_BATCHES`, and nothing else is written for them.
    Batches older than their month's `loaded` delivery are skipped. Returns the staged deliveries.
    """
    return stage_with_validation_results(warehouse, records, loaded or {})[0]


def stage_with_validation_results(
    warehouse: Warehouse, records: DataFrame, loaded: Deliveries
) -> tuple[Deliveries, DataFrame]:
    """Stage batches like `stage_arrivals`, and also return each batch's validation result."""
    records = as_deliveries(records).select(
        "delivery_no", *RECORD_ORIGIN_SCHEMA.names, *LOADED_FIELDS_SCHEMA.names
    )
    deduplicated = materialize(deduplicate_records(records))
    entries = decode_records(deduplicated)
    validation_results = materialize(validate_batches(records, entries))
    staged, row_count = _select_latest_valid_batches(validation_results, loaded)

    fact_df = to_fact(entries.filter(_is_from_deliveries(staged)), "extract_file")
    if _would_write_small_files(
        row_count, deduplicated.rdd.getNumPartitions(), len(staged)
    ):
        fact_df = cluster_for_write(fact_df, ["extract_file"])
    writer = fact_df.write.partitionBy("extract_file").option(
        "partitionOverwriteMode", "dynamic"
    )
    run_concurrently(
        warehouse.spark,
        lambda: writer.parquet(_staging_path(warehouse), mode="overwrite"),
        lambda: _record_rejected_batches(warehouse, validation_results),
    )
    return staged, validation_results


def read_staged_entries(warehouse: Warehouse, months: Collection[Month]) -> DataFrame:
    """Read the staged entries for `months` using the fact table's schema."""
    paths = [
        f"{_staging_path(warehouse)}/extract_file={m.extract_file}" for m in months
    ]
    if not paths:
        return warehouse.spark.createDataFrame([], FACT_SCHEMA)
    return warehouse.spark.read.schema(FACT_SCHEMA).parquet(*paths)


def load_entries(
    warehouse: Warehouse, months: Collection[Month], append: bool = False
) -> None:
    """Load staged months into the fact table, overwriting those months unless `append` is set."""
    if months:
        write = warehouse.append if append else warehouse.overwrite
        write(US_ENTRIES, read_staged_entries(warehouse, months))


def filter_by_extract_months(
    records: DataFrame, months: Collection[Month]
) -> DataFrame:
    """Filter records to the extract files for `months`. The filter is pushed down to the scan."""
    return records.filter(is_extract_for_months(months))


def is_extract_for_months(months: Collection[Month]) -> Column:
    """Return a predicate matching rows whose `extract_file` belongs to one of `months`."""
    return col("extract_file").isin([month.extract_file for month in months])


def _staging_path(warehouse: Warehouse) -> str:
    return warehouse.path("staging", "arrivals")


def _select_latest_valid_batches(
    validation_results: DataFrame, loaded: Deliveries
) -> tuple[Deliveries, int]:
    """Return the delivery to stage for each month and their total entry count."""
    # Valid batch names encode a month and two-digit year, so at most 1,200 rows are collected.
    latest = (
        validation_results.filter("sound")
        .groupBy("month")
        .agg(F.max(struct("delivery_no", "entries")))
    )
    selected = {
        Month.of(first_day): batch
        for first_day, batch in sorted(latest.collect())
        if _delivery_sort_key(batch.delivery_no)
        >= _delivery_sort_key(loaded.get(Month.of(first_day)))
    }
    row_count = sum(batch.entries for batch in selected.values())
    return {month: batch.delivery_no for month, batch in selected.items()}, row_count


def _delivery_sort_key(delivery_no: int | None) -> float:
    return float("-inf") if delivery_no is None else delivery_no


def _is_from_deliveries(deliveries: Deliveries) -> Column:
    file_names = lit([month.extract_file for month in deliveries]).cast("array<string>")
    delivery_no = map_from_arrays(file_names, lit(list(deliveries.values())))[
        col("extract_file")
    ]
    return is_extract_for_months(deliveries) & col("delivery_no").eqNullSafe(
        delivery_no
    )


def _would_write_small_files(row_count: int, task_count: int, month_count: int) -> bool:
    """Return whether output files, one per task and month, are small enough to justify a shuffle."""
    return (
        month_count > 1 and row_count < task_count * month_count * _TARGET_ROWS_PER_FILE
    )


def _record_rejected_batches(
    warehouse: Warehouse, validation_results: DataFrame
) -> None:
    rejected = validation_results.filter("NOT sound").select(
        *REJECTED_BATCHES.schema.names
    )
    if count := rejected.count():
        warehouse.append(
            REJECTED_BATCHES, rejected.subtract(warehouse.read(REJECTED_BATCHES))
        )
        log.warning(
            "Refused %d batch(es). See %s.", count, warehouse.name_of(REJECTED_BATCHES)
        )
