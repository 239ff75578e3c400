"""Load extracts with row-level validation: quarantine invalid records and load the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from landfall.functions.values import admission_number, prevent_inlining
from landfall.model.entries import decode_records, drop_invalid_keys, to_fact
from landfall.operators.joins import join_lookup
from landfall.quality.batches import (
    has_date_mismatch,
    has_name_mismatch,
    lacks_required_field,
)
from landfall.schemas import (
    FACT_SCHEMA,
    LONG,
    PERIOD_COLUMNS,
    RAW_ARRIVALS_SCHEMA,
    TEXT,
    columns,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.tables import IMMIGRATION
from landfall.sources.warehouse import Table, Warehouse, cluster_for_write

ACCEPTED_ENTRIES = Table(
    IMMIGRATION, "accepted_entries", FACT_SCHEMA, PERIOD_COLUMNS, replaced_whole=True
)
QUARANTINED_RECORDS = Table(
    IMMIGRATION,
    "quarantined_records",
    columns(RAW_ARRIVALS_SCHEMA, reason=TEXT, first_pos=LONG),
)


def validate_records(records: DataFrame) -> DataFrame:
    """Decode each record and set `reason` to its first failed check, or null if it is valid.

    `delivered` holds the raw record. For duplicates, `first_pos` points to the first occurrence.
    """
    keys = ["admnum", "extract_file"]
    duplicate_keys = (
        drop_invalid_keys(records)
        .groupBy(*keys)
        .agg(F.min("src_pos").alias("first_pos"), count("*").alias("records"))
        .filter("records > 1")
        .drop("records")
    )
    keyed_records = records.withColumns(
        {"delivered": struct(*RAW_ARRIVALS_SCHEMA.names), "admnum": admission_number()}
    )
    rejection_reason = (
        when(lacks_required_field(), "missing_field")
        .when(col("admnum") == 0, "zero_key")
        .when(col("first_pos") < col("src_pos"), "repeat")
        .when(has_name_mismatch(), "wrong_period")
        .when(has_date_mismatch(), "bad_arrival_date")
    )
    return (
        decode_records(
            join_lookup(keyed_records, materialize(duplicate_keys), keys, sparse=True)
        )
        .withColumn("reason", prevent_inlining(rejection_reason))
        .withColumn("first_pos", when(col("reason") == "repeat", col("first_pos")))
    )


def load_with_quarantine(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite `ACCEPTED_ENTRIES` and `QUARANTINED_RECORDS`. Each record goes to exactly one."""
    validated = validate_records(records)
    accepted = cluster_for_write(
        to_fact(validated.filter("reason IS NULL")), PERIOD_COLUMNS
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        "delivered.*", "reason", "first_pos"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(ACCEPTED_ENTRIES, accepted),
        lambda: warehouse.overwrite(QUARANTINED_RECORDS, rejected),
    )
