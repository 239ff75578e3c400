"""Pack document pieces into fixed-capacity training sequences.

Spark computes a histogram of piece lengths, the driver builds a bin-packing plan from it, and Spark
assigns each piece a slot in that plan. The result is as compact as packing on a single machine.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, when, xxhash64

from landfall.llm.arrays import counts_to_offsets
from landfall.llm.bin_plan import BinRun, plan_bins
from landfall.llm.frames import (
    salt_bucket_count,
    unwrap_columns,
    with_exclusive_prefix_sum,
    wrap_columns,
)
from landfall.session import materialize_to_files


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Sequences are numbered from 0, filled contiguously, and never exceed `capacity`. Every row is
    assigned, including duplicates and null ids. Raises ValueError if a length is null or not
    between 1 and `capacity`. Other columns are preserved unless they share an output column's name.
    """
    pieces = materialize_to_files(pieces)
    histogram = _length_histogram(pieces, capacity)
    # One row per length up to `capacity`. Pieces are indexed by length to match the plan's slots.
    length_stats = pieces.sparkSession.createDataFrame(
        pa.table(
            {
                "length": np.arange(capacity + 1),
                "count": histogram,
                "shorter": counts_to_offsets(histogram)[:-1],
            }
        )
    )
    salted = (
        wrap_columns(pieces, length=col("length"), draw=xxhash64("doc_id", "piece"))
        .join(broadcast(length_stats), "length")
        .withColumn("lane", pmod("draw", salt_bucket_count("count")))
    )
    indexed = with_exclusive_prefix_sum(salted, "length", lit(1), ["draw"])
    placement = _make_placement_lookup(plan_bins(histogram))(
        col("shorter") + col("before")
    )
    packed = indexed.withColumn("place", placement).select("row", "place.*")
    return unwrap_columns(packed, "sequence_id", "offset")


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = col("length")
    histogram = np.zeros(capacity + 1, np.int64)
    counts = pieces.groupBy(
        when(length.between(1, capacity), length).otherwise(0)
    ).count()
    for size, count in counts.collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _make_placement_lookup(plan: list[BinRun]):
    """Return a UDF that maps a piece's index to its `sequence_id` and `offset`."""
    runs = BinRun(*np.array(sorted(plan), np.int64).reshape(-1, len(BinRun._fields)).T)
    run_starts = counts_to_offsets(runs.bins * runs.per_bin)

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(indices: pa.Array) -> pa.Array:
        run = np.searchsorted(run_starts, indices.to_numpy(), side="right") - 1
        bins, slots = np.divmod(indices.to_numpy() - run_starts[run], runs.per_bin[run])
        placements = (
            runs.first_bin[run] + bins,
            runs.offset[run] + slots * runs.length[run],
        )
        return pa.StructArray.from_arrays(placements, ["sequence_id", "offset"])

    return lookup_placement
