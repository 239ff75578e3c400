"""Data mixing with source weights that change over the course of training.

A *schedule* gives a source's `weights` at evenly spaced points from the start of training to the
end, with linear interpolation between them. Its integral sets the source's share of the budget. Its
running integral is the source's cumulative demand, and inverting that at a document's offset within
its source gives the document's position in training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    concat,
    floor,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from landfall.functions.stats import sum_if
from landfall.llm.frames import (
    salt_bucket_count,
    unwrap_columns,
    with_exclusive_prefix_sum,
    wrap_columns,
)
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import with_row_number_and_lag
from landfall.session import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to each distinct `source`, ordered by name with null last."""
    sources = docs.select(
        lit(0).alias("all"), isnull("source").alias("unnamed"), "source"
    )
    numbered = with_row_number_and_lag(sources.distinct(), "all", ["unnamed", "source"])
    schedule_array = lit(
        [[float(weight) for weight in weights] for weights in schedules]
    )
    schedule_index = ((col("position") - 1) % len(schedules)).cast("int")
    return numbered.select("source", schedule_array[schedule_index].alias("weights"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled, from its `doc_id`, `source` and `size`.

    The sources share `budget` times the total size. Each is capped at `max_epochs` times its own
    size, and the excess is redistributed to the others. A source is read in the same seeded random
    order in every epoch. Documents are never split, and the last one is chosen to get closest to
    the target.

    Adds the source's `source_size` and `target`, the document's total sampled size as `taken`, and
    its `positions` between 0 and 1, one per occurrence.

    A null source is treated as its own source. Null or negative sizes and weights count as 0, as
    does the weight of a source without a schedule, and documents of size 0 are never sampled. Each
    row is a separate document, even if its id is null or duplicated. Other columns are preserved
    unless they share a name with an output column.
    """
    df = wrap_columns(
        docs,
        key=struct("source"),
        size=greatest(col("size").cast("bigint"), lit(0)),
        draw=xxhash64(lit(seed), "doc_id", "size"),
    )
    sources = _compute_source_targets(df, schedules, budget, max_epochs)
    salted = join_lookup(df, sources, ["key"]).withColumn("lane", pmod("draw", "lanes"))
    offsets_df = _with_last_epoch(
        with_exclusive_prefix_sum(salted, "key", col("size"), ["draw"])
    )

    def epoch_position(epoch: Column) -> Column:
        offset = when(epoch < col("epochs"), col("before")).otherwise(
            col("last_before")
        )
        midpoint = epoch * col("source_size") + offset + col("size") / 2
        return _progress_at(least(midpoint / col("target"), lit(1.0)))

    num_epochs = col("epochs") + isnotnull("last_before").cast("int")
    num_copies = when(col("size") > 0, num_epochs).otherwise(0).cast("int")
    positions = transform(
        F.slice(sequence(lit(0), num_copies), 1, num_copies), epoch_position
    )
    plan = offsets_df.withColumns(
        {"taken": num_copies * col("size"), "positions": positions}
    )
    return unwrap_columns(plan, "source_size", "target", "taken", "positions")


def training_order(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Return one row per document occurrence, with its `epoch`, sorted by `position`.

    With `keep_unused`, each unsampled document appears once at the end, with both columns null.
    """
    explode_fn = posexplode_outer if keep_unused else posexplode
    exploded = wrap_columns(plan).select(
        "row", explode_fn("row.positions").alias("epoch", "position")
    )
    ordered = exploded.orderBy(asc_nulls_last("position"), "row.doc_id")
    return unwrap_columns(ordered, "epoch", "position")


def _compute_source_targets(
    df: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    clamped = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = when(F.size(clamped) == 1, concat(clamped, clamped)).otherwise(clamped)
    by_source = schedules.filter(F.size("weights") > 0).groupBy(
        struct("source").alias("key")
    )
    sources = materialize(
        df.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            salt_bucket_count(F.count("*")).alias("lanes"),
        )
        .join(by_source.agg(F.max(weights).alias("weights")), "key", "left")
        .withColumn("weight", ifnull(_total_area() / (F.size("weights") - 1), lit(0.0)))
    )
    size_cap = col("source_size") * max_epochs
    target = least(
        size_cap, col("weight") * _words_per_weight(sources, size_cap, budget)
    )
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.withColumns({"target": target, "epochs": epochs})


def _words_per_weight(sources: DataFrame, size_cap: Column, budget: float) -> float:
    """Compute the allocation per unit weight, iteratively redistributing capped sources' excess."""
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= size_cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            sum_if(is_capped, size_cap),
            sum_if(~is_capped, "weight"),
        ).first()
        if (
            not uncapped_weight
            or (new_rate := (budget * total_size - capped_size) / uncapped_weight)
            <= rate
        ):
            return rate
        rate = new_rate


def _with_last_epoch(df: DataFrame) -> DataFrame:
    """Add `last_before`, a document's offset in its source's partial epoch, or null if excluded.

    The partial epoch includes the documents that fit entirely. From the salt bucket containing the
    cutoff, it then adds the document that best fills the gap, if that gets closer to the target.
    """
    size, offset = col("size"), col("before")
    remainder = col("target") - col("epochs") * col("source_size")
    fits = offset + size <= remainder
    window = Window.partitionBy("key", "lane")
    df = df.withColumn(
        "filled", F.max(when(~fits & (offset <= remainder), offset)).over(window)
    )

    gap = remainder - col("filled")
    error = F.abs(size - gap)
    best_offset = F.min(when(~fits & (error < gap), struct(error, offset))).over(
        window
    )["before"]
    return df.withColumn(
        "last_before", when(fits, offset).when(offset == best_offset, col("filled"))
    )


def _schedule_segments() -> Column:
    """Return a schedule's unit-width linear segments, each with its endpoint weights and area."""
    count = F.size("weights") - 1

    def make_segment(start: Column, end: Column) -> Column:
        return struct(
            start.alias("start"), end.alias("end"), ((start + end) / 2).alias("area")
        )

    return zip_with(
        F.slice("weights", 1, count), F.slice("weights", 2, count), make_segment
    )


def _total_area() -> Column:
    return aggregate(
        _schedule_segments(), lit(0.0), lambda acc, segment: acc + segment.area
    )


def _progress_at(fraction: Column) -> Column:
    """Return the training progress, from 0 to 1, when a source reaches `fraction` of its demand."""

    def make_state(remaining_area: Column, progress: Column) -> Column:
        return struct(remaining_area.alias("left"), progress.alias("passed"))

    def advance(acc: Column, segment: Column) -> Column:
        # Solve start * t + (end - start) * t^2 / 2 = left, in a form that is stable at zero slope.
        discriminant = segment.start**2 + 2 * (segment.end - segment.start) * acc.left
        root = 2 * acc.left / (segment.start + sqrt(greatest(discriminant, lit(0.0))))
        step = (
            when(acc.left <= 0, 0.0).when(acc.left >= segment.area, 1.0).otherwise(root)
        )
        return make_state(acc.left - segment.area, acc.passed + step)

    result = aggregate(
        _schedule_segments(), make_state(fraction * _total_area(), lit(0.0)), advance
    )
    return result.passed / (F.size("weights") - 1)
