"""Load fact tables incrementally instead of a full month at a time."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType

from landfall.functions.dates import compact_date
from landfall.model.entries import as_deliveries, drop_invalid_keys, to_entries, to_fact
from landfall.operators.joins import apply_with_shared_shuffle
from landfall.operators.ranking import dedup_keep_first
from landfall.schemas import (
    DATE,
    FACT_SCHEMA,
    INT,
    LONG,
    PERIOD_COLUMNS,
    RECORD_ORIGIN_SCHEMA,
    columns,
    select_fields,
)
from landfall.sources.merge import upsert
from landfall.sources.tables import IMMIGRATION
from landfall.sources.warehouse import Table, Warehouse

# One row per extract and admission number: the record with the lowest `src_pos` seen so far.
RUNNING_ENTRIES = Table(
    IMMIGRATION,
    "running_entries",
    columns(RECORD_ORIGIN_SCHEMA, FACT_SCHEMA),
    PERIOD_COLUMNS,
)

# One row per completed daily run, with the resulting monthly row counts of `RUNNING_ENTRIES`.
DAILY_RUNS = Table(
    IMMIGRATION,
    "daily_runs",
    columns(
        run_date=DATE,
        months=ArrayType(
            columns(select_fields(FACT_SCHEMA, *PERIOD_COLUMNS), entries=LONG)
        ),
    ),
)

# One row per admission number: the entry from the latest batch that contains it.
ADMISSIONS = Table(
    IMMIGRATION,
    "admissions",
    columns(FACT_SCHEMA, delivery_no=INT, src_pos=LONG),
    PERIOD_COLUMNS,
)

_MAX_EXTRACTS_IN_FILTER = 1000


def merge_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert records into `RUNNING_ENTRIES`, keeping the earliest file position for each key.

    Handles out-of-order and duplicate records. The source extracts are not validated.
    """
    updates = to_fact(to_entries(records), *RECORD_ORIGIN_SCHEMA.names)
    earliest_first_rank = bitwise_not("src_pos")
    keys = ["admnum", "extract_file"]
    upsert(
        warehouse,
        RUNNING_ENTRIES,
        updates,
        keys,
        earliest_first_rank,
        rivals=_build_extract_filter(records),
    )


def load_day(warehouse: Warehouse, records: DataFrame, run_date: date) -> None:
    """Merge the records filed since the last run, up to and including `run_date`.

    Catches up on skipped days and is a no-op if `run_date` is already loaded. Records without a
    valid filing date are loaded in the first run.
    """
    watermark = warehouse.read(DAILY_RUNS).agg(F.max("run_date")).first()[0]
    if watermark and run_date <= watermark:
        return
    merge_records(warehouse, records.filter(_is_filed_between(watermark, run_date)))

    monthly_counts = (
        warehouse.read(RUNNING_ENTRIES)
        .groupBy(*PERIOD_COLUMNS)
        .agg(count("*").alias("entries"))
    )
    run_summary = monthly_counts.agg(
        lit(run_date).alias("run_date"), collect_list(struct("*")).alias("months")
    )
    warehouse.append(DAILY_RUNS, run_summary)


def read_daily_run_history(warehouse: Warehouse) -> DataFrame:
    """Return the entry count per arrival month after each daily run."""
    return warehouse.read(DAILY_RUNS).select("run_date", inline("months"))


def upsert_admissions(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert batches into `ADMISSIONS` by admission number.

    The highest delivery number takes precedence, and any delivery outranks an original extract.
    Ties go to the later file position. The result does not depend on batch merge order.
    """
    latest_first_rank = struct("delivery_no", "src_pos")
    updates = apply_with_shared_shuffle(
        drop_invalid_keys(as_deliveries(records)), ["admnum"], _get_latest_entries
    )
    upsert(warehouse, ADMISSIONS, updates, ["admnum"], latest_first_rank)


def _get_latest_entries(records: DataFrame) -> DataFrame:
    entries = to_fact(to_entries(records), "delivery_no", "src_pos")
    return dedup_keep_first(entries, ["admnum"], [desc("delivery_no"), desc("src_pos")])


def _build_extract_filter(records: DataFrame) -> Column | None:
    """Return an IN filter on the extract files in `records`, or None if there are too many."""
    extract_files = [
        row[0]
        for row in records.select("extract_file")
        .distinct()
        .take(_MAX_EXTRACTS_IN_FILTER)
    ]
    return (
        col("extract_file").isin(extract_files)
        if len(extract_files) < _MAX_EXTRACTS_IN_FILTER
        else None
    )


def _is_filed_between(start_exclusive: date | None, end_inclusive: date) -> Column:
    # Valid filing dates sort lexicographically, and string comparisons allow Parquet pushdown.
    filing_date_str = col("dtadfile")
    is_valid = compact_date(filing_date_str, "YYYYMMDD").isNotNull()
    is_filed_by_end = filing_date_str <= end_inclusive.isoformat().replace("-", "")
    if start_exclusive is None:
        return ~is_valid | is_filed_by_end
    return (
        is_filed_by_end
        & (filing_date_str > start_exclusive.isoformat().replace("-", ""))
        & is_valid
    )
