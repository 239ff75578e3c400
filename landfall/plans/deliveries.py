"""Apply corrected deliveries. Valid ones overwrite their whole month; invalid ones are rejected."""

from pyspark.sql import DataFrame

from landfall.operators.joins import join_lookup
from landfall.periods import Month
from landfall.plans.arrivals import Deliveries, load_entries, stage_arrivals
from landfall.schemas import INT, LONG, PERIOD_COLUMNS, columns
from landfall.sources.tables import IMMIGRATION, US_ENTRIES
from landfall.sources.warehouse import Table, Warehouse, cluster_for_write

# One row for every corrected delivery that has been loaded.
APPLIED_DELIVERIES = Table(
    IMMIGRATION,
    "applied_deliveries",
    columns(arrival_year=LONG, arrival_month=LONG, delivery_no=INT),
)


def apply_deliveries(warehouse: Warehouse, records: DataFrame) -> Deliveries:
    """Load the latest valid batch for each month, unless the fact table already has a newer one.

    `records` may contain original extracts, corrected deliveries or both. Loading is idempotent
    and independent of delivery order. Returns the delivery for each overwritten month.
    """
    loaded = applied_deliveries(warehouse)
    staged = stage_arrivals(warehouse, records, loaded)
    load_entries(warehouse, staged)

    applied = [
        (*month, delivery_no)
        for month, delivery_no in staged.items()
        if delivery_no != loaded.get(month)
    ]
    if applied:
        applied_df = warehouse.spark.createDataFrame(applied, APPLIED_DELIVERIES.schema)
        warehouse.append(
            APPLIED_DELIVERIES, cluster_for_write(applied_df, PERIOD_COLUMNS)
        )
    return staged


def applied_deliveries(warehouse: Warehouse) -> Deliveries:
    """Return the latest applied correction per month. Original extracts must not overwrite these."""
    latest = (
        _get_latest_applied_deliveries(warehouse).collect()
        if warehouse.holds(APPLIED_DELIVERIES)
        else []
    )
    return {Month(year, month): delivery_no for year, month, delivery_no in latest}


def read_entries_with_delivery(warehouse: Warehouse) -> DataFrame:
    """Read the fact table with each row's `delivery_no`, which is null for an original extract."""
    joined = join_lookup(
        warehouse.read(US_ENTRIES),
        _get_latest_applied_deliveries(warehouse),
        PERIOD_COLUMNS,
    )
    return joined.select(*US_ENTRIES.schema.names, "delivery_no")


def _get_latest_applied_deliveries(warehouse: Warehouse) -> DataFrame:
    applied_df = warehouse.read(APPLIED_DELIVERIES)
    return (
        applied_df.groupBy(*PERIOD_COLUMNS).max("delivery_no").toDF(*applied_df.columns)
    )
