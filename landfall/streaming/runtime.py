"""Shared helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.session import settings
from landfall.sources.merge import replace_rows
from landfall.sources.warehouse import Table, Warehouse

MAX_BYTES_PER_BATCH = 256 * 2**30

# Defaults for streaming queries. Values already set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files in `path`, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, Spark ignores files last modified more than a week before the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start_upsert_stream(
    warehouse: Warehouse,
    table: Table,
    agg_df: DataFrame,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table`, matching on `keys`."""

    def upsert_batch(batch_df: DataFrame) -> None:
        replace_rows(warehouse, table, batch_df, keys)

    return for_each_batch(
        warehouse, table.name, agg_df, upsert_batch, every, output_mode="update"
    )


def for_each_batch(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. The last batch is reprocessed after a failure."""
    writer = _build_stream_writer(
        warehouse, checkpoint_name, stream_df, every
    ).outputMode(output_mode)
    with _use_rocksdb_state_store(warehouse.spark):
        return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df)).start()


def _build_stream_writer(
    warehouse: Warehouse, checkpoint_name: str, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    """Build a stream writer with a checkpoint location and a trigger.

    If `every` is a trigger interval such as `5 minutes`, the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path("checkpoints", checkpoint_name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def _use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply the RocksDB state store defaults for any unset config keys.

    A query copies the session config at startup, so the defaults are only needed until then.
    """
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    return settings(spark, {key: STATE_STORE_CONFIG[key] for key in unset_keys})
