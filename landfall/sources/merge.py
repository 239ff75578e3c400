"""Key-based merges into partitioned tables, rewriting only the affected partitions.

Spark commits rewritten partitions only after the whole write succeeds, so executor loss
leaves the table unchanged. Every operation here is idempotent.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct

from landfall.operators.joins import (
    fits_broadcast,
    prefilter_by_keys,
    salted_join,
    split_by_bloom_filter,
)
from landfall.session import materialize
from landfall.sources.warehouse import Partition, Table, Warehouse, cluster_for_write


def insert_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str] = ()
) -> set[Partition]:
    """Append the rows of `df` that are not already in the table, without rewriting existing data.

    `df` must be deduplicated and materialized. Rows are matched on `keys` (default: all columns)
    with null-safe equality. Returns the partitions of all rows in `df`, inserted or not.
    """
    target, partitions = warehouse.read(table), set()
    if table.partition_by:
        partitions = table.partitions_of(df)
        target = target.filter(table.within(partitions))
    join_key = struct(*(keys or table.schema.names)).alias("key")
    source = df.to(table.schema).select("*", join_key)
    existing_keys = prefilter_by_keys(target.select(join_key), source.select("key"))
    _append(warehouse, table, source.join(existing_keys, "key", "left_anti"))
    return partitions


def replace_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, keys: Sequence[str]
) -> None:
    """Insert `df`, replacing all existing rows that match on `keys` with null-safe equality.

    A key may match any number of existing rows, but must always map to the same partition. Use
    `upsert` if rows can move between partitions.
    """
    df = materialize(df.selectExpr(*table.schema.names))
    if target_partitions := table.partitions_of(df):
        join_key = struct(*keys).alias("key")
        target = (
            warehouse.read(table)
            .filter(table.within(target_partitions))
            .select("*", join_key)
        )
        _write_merged_rows(
            warehouse, table, df, kept=_exclude_keys(table, target, df.select(join_key))
        )


def upsert(
    warehouse: Warehouse,
    table: Table,
    offers: DataFrame,
    keys: Sequence[str],
    rank: Column,
    rivals: Column | None = None,
) -> None:
    """Upsert the source rows in `offers`: insert new keys and replace rows with a lower `rank`.

    Keys must be unique and non-null in both source and target. `rivals` is an optional predicate
    for file skipping; every target row that matches a source key must satisfy it.
    Partitions that only receive inserts are appended to, so `compact` them periodically.
    """
    if not warehouse.partitions(table):
        _write_merged_rows(warehouse, table, offers)
        return

    offers = materialize(offers.selectExpr(*table.schema.names))
    target = warehouse.read(table)
    partition_key = struct(*table.partition_by)
    existing = prefilter_by_keys(
        target if rivals is None else target.filter(rivals), offers.select(*keys)
    )
    existing = existing.select(
        *keys, rank.alias("held_rank"), partition_key.alias("held_in")
    )
    changes = materialize(
        offers.join(existing, list(keys), "left").filter(
            col("held_in").isNull() | (rank > col("held_rank"))
        )
    )
    partition_moves = (
        changes.select(partition_key.alias("goes_to"), "held_in").distinct().collect()
    )
    target_partitions = {tuple(move.goes_to) for move in partition_moves}
    rewrite_partitions = {
        tuple(partition)
        for move in partition_moves
        if move.held_in
        for partition in move
    }

    if rewrite_partitions:
        updated_keys = changes.filter("held_in IS NOT NULL").select(*keys)
        unchanged = _exclude_keys(
            table, target.filter(table.within(rewrite_partitions)), updated_keys
        )
        delete_only = rewrite_partitions - target_partitions
        empty_partitions = delete_only and delete_only - table.partitions_of(
            unchanged.filter(table.within(delete_only))
        )
        _write_merged_rows(
            warehouse,
            table,
            changes.filter(table.within(rewrite_partitions)),
            unchanged,
        )
        warehouse.clear(table, empty_partitions)
    if insert_only := target_partitions - rewrite_partitions:
        _append(warehouse, table, changes.filter(table.within(insert_only)))


def compact(
    warehouse: Warehouse, table: Table, partitions: Iterable[Partition]
) -> None:
    """Compact the small files left by repeated appends in the given partitions."""
    _write_merged_rows(
        warehouse, table, warehouse.read(table).filter(table.within(partitions))
    )


def _append(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    df = df.selectExpr(*table.schema.names)
    warehouse.append(table, cluster_for_write(df, table.partition_by))


def _exclude_keys(table: Table, target: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `target` against `keys`, ready to write. Only candidate matches are shuffled."""
    if fits_broadcast(keys):
        return target.join(broadcast(keys), keys.columns, "left_anti")
    candidates, unmatched = split_by_bloom_filter(target, keys)
    false_positives = salted_join(candidates, keys, keys.columns, "left_anti").select(
        *table.schema.names
    )
    return unmatched.select(false_positives.columns).unionByName(
        cluster_for_write(false_positives, table.partition_by)
    )


def _write_merged_rows(
    warehouse: Warehouse, table: Table, source: DataFrame, kept: DataFrame | None = None
) -> None:
    df = cluster_for_write(source.selectExpr(*table.schema.names), table.partition_by)
    if kept is not None:
        df = kept.selectExpr(*table.schema.names).unionByName(df)
    warehouse.overwrite(table, df)
