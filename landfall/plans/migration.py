"""Migrate a legacy fact table to a typed schema.

The legacy format has the fact table's 15 columns, with codes stored as float strings (`582.0` or
`nan`). Its loads were append-only, so a month that was loaded twice contains duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from landfall.functions.dates import date_from_parts
from landfall.functions.values import decode_code
from landfall.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    NUMERIC_CODE_COLUMNS,
    TEXT,
    columns,
)
from landfall.sources.tables import IMMIGRATION
from landfall.sources.warehouse import Table, Warehouse

TYPED_ENTRY_SCHEMA = columns(
    admnum=LONG,
    i94bir=DOUBLE,
    gender=TEXT,
    i94visa=INT,
    i94cit=INT,
    i94res=INT,
    i94addr=TEXT,
    i94mode=INT,
    arrival_date=DATE,
    departure_date=DATE,
    length_of_stay=LONG,
)
MIGRATED_ENTRIES = Table(
    IMMIGRATION, "migrated_entries", columns(TYPED_ENTRY_SCHEMA, copies=LONG)
)


def retype_fact(legacy_fact: DataFrame) -> DataFrame:
    """Return distinct legacy fact rows with integer codes, date columns and no sentinel values.

    `copies` is the number of legacy rows collapsed into each output row.
    """
    has_both_dates = isnotnull("arrival_date") & isnotnull("departure_date")
    return (
        legacy_fact.withColumns(
            {name: decode_code(name) for name in NUMERIC_CODE_COLUMNS}
        )
        .withColumns(
            {
                f"{prefix}_date": date_from_parts(prefix)
                for prefix in ("arrival", "departure")
            }
        )
        .withColumn("length_of_stay", when(has_both_dates, col("length_of_stay")))
        .groupBy(*TYPED_ENTRY_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )


def migrate_fact(warehouse: Warehouse, legacy_fact: DataFrame) -> None:
    """Overwrite `MIGRATED_ENTRIES` with the typed rows of a legacy fact table."""
    warehouse.overwrite(MIGRATED_ENTRIES, retype_fact(legacy_fact))
