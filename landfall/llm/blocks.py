"""Corpus-wide lookups for every word of every document, without shuffling one row per word.

Documents are hash-partitioned into *blocks* of a few megabytes, and the key space into *buckets*.
A block sends each of its distinct keys once, batched into one *request* of arrays per bucket. A
bucket receives its keys from all blocks and returns a *response* to each request, with arrays in
the same order. A block can recompute its requests, so responses need neither positions nor keys.

Even a hot key reaches its bucket only once per block. Every pass over the blocks reads the same
shuffle of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.llm.arrays import counts_to_offsets, run_bounds
from landfall.llm.frames import wrap_columns
from landfall.schemas import LONG, columns
from landfall.session import materialize_to_files

BLOCK_BYTES = 2 << 20

_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 2
_ROUTING_COLUMNS = ("block", "bucket")


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents as `row` structs with their `block` id, and a bucket count sized to the data."""

    rows: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBlocks:
        """Estimate the input size and hash-partition the documents by `doc_id` and `text`.

        If the duplicates of one row would exceed the block size, rows are partitioned by input
        position instead. That assignment is materialized so that every pass and every retry sees
        the same blocks.
        """
        row_hash = xxhash64("doc_id", "text")
        total_bytes, max_duplicate_bytes = _measure(docs, row_hash)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), parallelism)
        if max_duplicate_bytes > BLOCK_BYTES:
            pos_hash = xxhash64(monotonically_increasing_id())
            df = materialize_to_files(
                wrap_columns(docs, block=pmod(pos_hash, lit(num_blocks)))
            )
        else:
            df = wrap_columns(docs, block=pmod(row_hash, lit(num_blocks)))
        return cls(df, math.ceil(num_blocks / _BLOCKS_PER_BUCKET))

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType,
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Call `func(block, rows)` for each block, also passing its responses if provided."""
        arrow_schema = to_arrow_schema(schema)

        def run(table, *responses):
            rows = table["row"].combine_chunks()
            return func(table["block"][0].as_py(), rows, *responses).cast(arrow_schema)

        grouped = self.rows.groupBy("block")
        if responses_df is None:
            return grouped.applyInArrow(lambda table: run(table), schema)
        cogrouped = grouped.cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda table, responses: run(table, responses), schema
        )


def message_schema(**fields: DataType) -> StructType:
    """Build a request or response schema with one array column for each given element type."""
    array_types = {
        name: ArrayType(element_type) for name, element_type in fields.items()
    }
    return columns(block=LONG, bucket=LONG, **array_types)


def build_bucket_messages(
    block: int, hashes: np.ndarray, num_buckets: int, **fields
) -> pa.Table:
    """Partition a block's keys into buckets by their 64-bit `hashes`, which must be ascending."""
    bucket_ids = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64)
    bounds = run_bounds(bucket_ids)
    routing_columns = {
        "block": np.full(len(bounds) - 1, block),
        "bucket": bucket_ids[bounds[:-1]],
    }
    return pa.table(routing_columns | _split_fields(fields, bounds))


def answer(
    requests: DataFrame, handler: Callable[..., Mapping], schema: StructType
) -> DataFrame:
    """Compute a response to each request, calling `handler` once per bucket.

    `handler` receives each field as one flattened array and must return arrays of the same length.
    """

    def process_bucket(table: pa.Table) -> pa.Table:
        field_names = [
            name for name in table.column_names if name not in _ROUTING_COLUMNS
        ]
        bounds = counts_to_offsets(
            pc.list_value_length(table[field_names[0]]).to_numpy()
        )
        results = handler(
            **{name: table[name].combine_chunks().flatten() for name in field_names}
        )
        return pa.table(
            {name: table[name] for name in _ROUTING_COLUMNS}
            | _split_fields(results, bounds)
        )

    return requests.groupBy("bucket").applyInArrow(process_bucket, schema)


def align_responses(responses: pa.Table, field: str) -> np.ndarray:
    """Return one field of a block's responses, in the order of the requested keys."""
    values = responses.sort_by("bucket")[field].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False)


def _measure(docs: DataFrame, row_hash: Column) -> tuple[int, int]:
    """Estimate the total bytes, and the maximum bytes added by the duplicates of any one row."""
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    sizes_by_hash = docs.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("size"),
        (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
    )
    return sizes_by_hash.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("repeats"))
    ).first()


def _split_fields(fields: Mapping, bounds: np.ndarray) -> dict[str, pa.Array]:
    offsets = pa.array(bounds, pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in fields.items()
    }
