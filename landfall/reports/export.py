"""Denormalized export of entries with code labels, so analysts can query it without joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from landfall.functions.values import fill_unknown
from landfall.operators.joins import join_lookup
from landfall.schemas import (
    DATE,
    DOUBLE,
    CODE_LIST_BY_COLUMN,
    LONG,
    PERIOD_COLUMNS,
    TEXT,
    columns,
)
from landfall.sources.tables import OUTPUTS
from landfall.sources.warehouse import Table, Warehouse, cluster_for_write

# Maps each code column to its label column.
LABELS = {
    "i94cit": "origin_country",
    "i94res": "residence_country",
    "i94port": "port_name",
    "i94mode": "entry_channel",
    "i94addr": "state_name",
    "i94visa": "trip_reason",
}

LABELLED_ENTRIES = Table(
    OUTPUTS,
    "labelled_entries",
    columns(
        extract_file=TEXT,
        admnum=LONG,
        arrival_date=DATE,
        departure_date=DATE,
        age=DOUBLE,
        gender=TEXT,
        **dict.fromkeys(LABELS.values(), TEXT),
        **dict.fromkeys(PERIOD_COLUMNS, LONG),
    ),
    partition_by=PERIOD_COLUMNS,
    replaced_whole=True,
)


def label_entries(entries: DataFrame, code_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Add the six label columns to every entry. A null or unmatched code gives a null label."""
    for code_col, label_col in LABELS.items():
        lookup_df = code_lists[CODE_LIST_BY_COLUMN[code_col]].toDF(code_col, label_col)
        entries = join_lookup(entries, lookup_df, [code_col])
    return entries


def export_entries(
    warehouse: Warehouse, entries: DataFrame, code_lists: Mapping[str, DataFrame]
) -> None:
    """Overwrite the labelled table. Entries without an arrival date go to the -9999 partition."""
    labelled_df = label_entries(entries, code_lists).withColumns(
        {"age": col("i94bir"), **{name: fill_unknown(name) for name in PERIOD_COLUMNS}}
    )
    warehouse.overwrite(
        LABELLED_ENTRIES, cluster_for_write(labelled_df, PERIOD_COLUMNS)
    )
