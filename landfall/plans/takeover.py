"""Resume loading into a warehouse populated by a legacy system.

The legacy fact table stores codes as float strings, such as `582.0` and `nan`, and its code lists
contain one copy of every row per load.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit, substring_index

from landfall.functions.dates import named_month, period_label
from landfall.operators.ranking import dedup_keep_first
from landfall.plans.arrivals import load_entries, stage_arrivals
from landfall.plans.dimensions import reload_code_lists
from landfall.plans.monthly import load_climate, require_non_empty
from landfall.reports.publishing import (
    DIGEST_SCHEMA,
    list_loaded_months,
    publish_months,
    read_published_digest,
)
from landfall.schemas import PERIOD_COLUMNS
from landfall.session import run_concurrently
from landfall.sources.inputs import read_input
from landfall.sources.tables import DIMENSIONS, US_ENTRIES, create_tables
from landfall.sources.warehouse import Warehouse


def take_over(warehouse: Warehouse, input_dir: str) -> None:
    """Deduplicate a legacy warehouse's code lists, load missing months and publish all reports.

    Existing fact rows are neither rewritten nor reconciled against their extracts. Raises
    `QualityError` without publishing if a core table is empty.
    """
    create_tables(warehouse)

    def load_missing_months() -> None:
        loaded_months = [date(*month, 1) for month in list_loaded_months(warehouse)]
        is_loaded = ifnull(named_month("extract_file").isin(loaded_months), lit(False))
        records = read_input(warehouse.spark, input_dir, "raw_arrivals")
        load_entries(warehouse, stage_arrivals(warehouse, records.filter(~is_loaded)))

    def deduplicate_code_lists() -> None:
        deduplicated = {
            name: dedup_keep_first(
                warehouse.read(table), ["code"], table.schema.names[1:]
            )
            for name, table in DIMENSIONS.items()
        }
        reload_code_lists(warehouse, deduplicated)

    run_concurrently(
        warehouse.spark,
        load_missing_months,
        deduplicate_code_lists,
        lambda: load_climate(warehouse, input_dir),
    )
    require_non_empty(warehouse)
    publish_months(warehouse, list_loaded_months(warehouse))


def digest_with_origin(warehouse: Warehouse) -> DataFrame:
    """Return all published rows, flagging months with legacy-format codes as `inherited`."""
    legacy_entries = warehouse.read(US_ENTRIES).filter(
        "i94mode = 'nan' OR endswith(i94mode, '.0')"
    )
    legacy_periods = [
        row[0]
        for row in legacy_entries.select(period_label(*PERIOD_COLUMNS))
        .distinct()
        .collect()
    ]
    is_inherited = (
        substring_index("report", "_", 1).isin(legacy_periods).alias("inherited")
    )
    return read_published_digest(warehouse).select(
        "report", is_inherited, *DIGEST_SCHEMA.names
    )
