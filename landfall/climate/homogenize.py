"""Detect and correct persistent level shifts, such as those from a moved or replaced thermometer.

Weather and climate change affect all nearby stations, whereas a fault affects only one. The
difference between a station's anomalies and its neighbours' should therefore be constant, and a
change point in that difference series is a *break*. Each iteration searches every segment for one
more break, re-estimates all shifts against the neighbours' current corrected series, and drops
breaks that no longer qualify. Later iterations reprocess only the stations affected by a change,
until convergence.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    ifnull,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from landfall.climate.stations import with_valid_coordinates
from landfall.functions.dates import month_start
from landfall.functions.stats import cumulative_window
from landfall.model.readings import station_years
from landfall.operators.joins import join_lookup, salted_join
from landfall.operators.neighbours import nearest_neighbours
from landfall.periods import MONTH_NAMES
from landfall.schemas import (
    DATE,
    DOUBLE,
    STATION_COLUMNS,
    TEMPERATURES_SCHEMA,
    columns,
    select_fields,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.tables import TEMPERATURE
from landfall.sources.warehouse import Table, Warehouse

_STATION_MONTH = columns(
    select_fields(TEMPERATURES_SCHEMA, *STATION_COLUMNS), month=DATE
)

# Monthly temperatures, adjusted to each station's most recent level.
HOMOGENIZED_SERIES = Table(
    TEMPERATURE,
    "homogenized_series",
    columns(
        _STATION_MONTH, temperature=DOUBLE, adjustment=DOUBLE, corrected_temp=DOUBLE
    ),
)

# One row per break: the first month at the new level and the shift in degrees (new minus old).
LEVEL_SHIFTS = Table(TEMPERATURE, "level_shifts", columns(_STATION_MONTH, shift=DOUBLE))

_STATE_SCHEMA = (
    "id bigint, breaks array<struct<month_no: int, shift: double>>, left array<array<int>>, "
    "changed boolean, frozen boolean"
)


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Thresholds for break detection.

    A monthly value more than `outlier_degrees` from the median of a centred `outlier_months` window
    is an isolated outlier and is replaced with that median. A sustained shift of any size moves
    the median too, so it is preserved.
    """

    neighbours: int = 8
    min_months: int = 18
    min_shift: float = 1.0
    min_t_statistic: float = 6.0
    outlier_degrees: float = 5.0
    outlier_months: int = 9


def homogenize(
    warehouse: Warehouse,
    readings: DataFrame,
    config: BreakDetectionConfig = BreakDetectionConfig(),
) -> None:
    """Correct level shifts and overwrite `HOMOGENIZED_SERIES` and `LEVEL_SHIFTS`.

    Stations with too short a series, invalid coordinates or too few neighbours with overlapping
    months cannot be evaluated and are published unchanged.
    """
    stations = materialize(_collect_station_series(readings))
    stations_with_breaks = join_lookup(stations, find_breaks(stations, config), ["id"])

    def explode_by_month(array_col: str) -> DataFrame:
        exploded = stations_with_breaks.select(
            *STATION_COLUMNS, "breaks", inline(array_col)
        )
        return exploded.withColumn("month", month_start("month_no"))

    corrected = (
        explode_by_month("series")
        .withColumn("adjustment", _cumulative_adjustment(col("month_no")))
        .withColumn("corrected_temp", col("temperature") + col("adjustment"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(HOMOGENIZED_SERIES, corrected),
        lambda: warehouse.overwrite(LEVEL_SHIFTS, explode_by_month("breaks")),
    )


def find_breaks(stations: DataFrame, config: BreakDetectionConfig) -> DataFrame:
    """Return the `id` and `breaks` array (`month_no`, `shift`) of each station that has breaks."""
    eligible = with_valid_coordinates(
        stations.filter(size("series") >= 2 * config.min_months)
    )
    neighbours = nearest_neighbours(eligible, config.neighbours).select(
        "id", "neighbour"
    )
    # Add self-pairs so that one join fetches both a station's series and its neighbours'.
    pairs = materialize(neighbours.union(eligible.select("id", "id")))

    state = stations.sparkSession.createDataFrame([], _STATE_SCHEMA).limit(0)
    active_stations, active_pairs = stations, pairs
    while True:
        stations_with_breaks = join_lookup(
            active_stations, state.select("id", "breaks"), ["id"]
        )
        differences = _replace_outliers(
            _compute_neighbour_differences(stations_with_breaks, active_pairs, config),
            config,
        )
        detected_breaks = _measure(_split_segments(differences, config), config)
        state = materialize(_update_break_state(state, active_pairs, detected_breaks))
        if (changed := state.filter("changed")).isEmpty():
            return state.filter(size("breaks") > 0).select("id", "breaks")
        active_stations, active_pairs = _get_affected_stations_and_pairs(
            stations, pairs, changed
        )


def _update_break_state(
    state: DataFrame, active_pairs: DataFrame, detected_breaks: DataFrame
) -> DataFrame:
    """Update the state of the stations evaluated in this iteration with `detected_breaks`.

    The `left` column records a station's previous sets of break months. A station that returns to
    one of them is frozen, which prevents oscillation and guarantees termination.
    """
    evaluated = active_pairs.filter("id = neighbour").join(
        detected_breaks, "id", "left"
    )
    latest = evaluated.select("id", ifnull("breaks", array()).alias("latest"))
    old_breaks = ifnull("breaks", array())
    history = ifnull("left", array())
    new_breaks = when(col("frozen"), old_breaks).otherwise(ifnull("latest", old_breaks))
    has_changed = new_breaks["month_no"] != old_breaks["month_no"]
    next_state = state.join(latest, "id", "full").select(
        "id",
        new_breaks.alias("breaks"),
        when(has_changed, array_append(history, old_breaks["month_no"]))
        .otherwise(history)
        .alias("left"),
        has_changed.alias("changed"),
        array_contains(history, new_breaks["month_no"]).alias("frozen"),
    )
    return next_state.filter(size("left") > 0)


def _get_affected_stations_and_pairs(
    stations: DataFrame, pairs: DataFrame, changed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stations and pairs needed to rerun comparisons involving `changed` stations."""
    changed_neighbours = changed.select(col("id").alias("neighbour"))
    affected = join_lookup(pairs, changed_neighbours, ["neighbour"], "left_semi")
    active_pairs = materialize(pairs.join(affected.select("id"), "id", "left_semi"))
    required_ids = active_pairs.select(col("neighbour").alias("id")).distinct()
    return join_lookup(stations, required_ids, ["id"], "left_semi"), active_pairs


def _collect_station_series(readings: DataFrame) -> DataFrame:
    """Return one row per station, with an `id` and a `series` array of non-null monthly readings.

    Anomalies are relative to calendar-month medians, which are robust to a reading in the wrong
    unit.
    """
    station_history = (
        station_years(readings)
        .groupBy(*STATION_COLUMNS)
        .agg(
            array(*map(F.median, MONTH_NAMES)).alias("medians"),
            collect_list(struct("year", array(*MONTH_NAMES).alias("values"))).alias(
                "years"
            ),
        )
    )

    def to_monthly_records(year: Column) -> Column:
        def build_record(value: Column, month_index: Column) -> Column:
            return struct(
                (year["year"] * 12 + month_index).alias("month_no"),
                value.alias("temperature"),
                (value - get("medians", month_index)).alias("anomaly"),
            )

        records = transform(year["values"], build_record)
        return F.filter(records, lambda record: record.temperature.isNotNull())

    series = flatten(transform("years", to_monthly_records)).alias("series")
    return station_history.select(
        *STATION_COLUMNS, monotonically_increasing_id().alias("id"), series
    )


def _compute_neighbour_differences(
    stations: DataFrame, pairs: DataFrame, config: BreakDetectionConfig
) -> DataFrame:
    """Subtract the trimmed mean of the neighbours' corrected anomalies from each monthly anomaly.

    The trimmed mean excludes the minimum and maximum values.
    """

    def get_segment_index(month_no: Column) -> Column:
        return size(
            F.filter("breaks", lambda change_point: change_point.month_no <= month_no)
        )

    def map_months(func: Callable[[Column], Column]) -> Column:
        return when(isnotnull("breaks"), transform("series.month_no", func))

    series = stations.select(
        col("id").alias("neighbour"),
        col("series.month_no").alias("months"),
        col("series.anomaly").alias("anomalies"),
        map_months(_cumulative_adjustment).alias("adjustments"),
        map_months(get_segment_index).alias("segments"),
    )
    is_self_pair = col("id") == col("neighbour")
    anomaly = get("anomalies", "place")
    neighbour_anomaly = when(
        ~is_self_pair, anomaly + zeroifnull(get("adjustments", "place"))
    )
    return (
        salted_join(pairs, series, ["neighbour"], "inner")
        .repartition("id")
        .select("*", posexplode("months").alias("place", "month_no"))
        .groupBy("id", "month_no")
        .agg(
            F.max(when(is_self_pair, get("segments", "place"))).alias("segment"),
            F.max(when(is_self_pair, anomaly)).alias("own"),
            (
                F.sum(neighbour_anomaly)
                - F.min(neighbour_anomaly)
                - F.max(neighbour_anomaly)
            ).alias("inner_total"),
            (count(neighbour_anomaly) - 2).alias("inner_count"),
        )
        .filter("own IS NOT NULL AND inner_count > 0")
        .withColumn("difference", expr("own - inner_total / inner_count"))
    )


def _replace_outliers(
    differences: DataFrame, config: BreakDetectionConfig
) -> DataFrame:
    half_width = config.outlier_months // 2
    rolling_window = (
        Window.partitionBy("id")
        .orderBy("month_no")
        .rowsBetween(-half_width, half_width)
    )
    median = get("nearby", (size("nearby") / 2).cast("int"))
    is_outlier = F.abs(col("difference") - median) > config.outlier_degrees
    return (
        differences.withColumn(
            "nearby", sort_array(collect_list("difference").over(rolling_window))
        )
        .withColumn("difference", when(is_outlier, median).otherwise(col("difference")))
        .drop("nearby")
    )


def _split_segments(differences: DataFrame, config: BreakDetectionConfig) -> DataFrame:
    """Set `after_split` on the months after each segment's best split, if it is significant."""
    segment_keys = ["id", "segment"]
    segment_window = Window.partitionBy(*segment_keys)
    running_window = cumulative_window(segment_keys, "month_no")
    stats = differences.withColumns(
        {
            "n": count("*").over(segment_window),
            "mean": avg("difference").over(segment_window),
            "variance": var_pop("difference").over(segment_window),
            "n_left": count("*").over(running_window),
            "mean_left": avg("difference").over(running_window),
        }
    )
    n, n_left = col("n"), col("n_left")
    explained_ss = try_divide(
        (col("mean_left") - col("mean")) ** 2 * n_left * n, n - n_left
    )
    residual_ss = col("variance") * n - explained_ss
    is_significant = (least(n_left, n - n_left) >= config.min_months) & (
        explained_ss * (n - 2) > config.min_t_statistic**2 * residual_ss
    )
    split_month = max_by("month_no", when(is_significant, explained_ss)).over(
        segment_window
    )
    return stats.withColumn("after_split", col("month_no") > split_month)


def _measure(segments: DataFrame, config: BreakDetectionConfig) -> DataFrame:
    """Return the shifts between consecutive segment means with magnitude at least `min_shift`."""
    shift = col("level") - lag("level").over(
        Window.partitionBy("id").orderBy("month_no")
    )
    return (
        segments.groupBy("id", "segment", "after_split")
        .agg(F.min("month_no").alias("month_no"), avg("difference").alias("level"))
        .withColumn("shift", shift)
        .filter(F.abs("shift") >= config.min_shift)
        .groupBy("id")
        .agg(sort_array(collect_list(struct("month_no", "shift"))).alias("breaks"))
    )


def _has_same_break_months(before: DataFrame, after: DataFrame) -> bool:
    counts = before.union(after).groupBy("id", "breaks.month_no").count()
    return counts.filter("count = 1").isEmpty()


def _cumulative_adjustment(month_no: Column) -> Column:
    """Return the sum of all shifts after `month_no`, which adjusts it to the latest level."""
    later_breaks = F.filter(
        "breaks", lambda change_point: change_point.month_no > month_no
    )
    return zeroifnull(
        aggregate(
            later_breaks,
            lit(0.0),
            lambda acc, change_point: acc + change_point["shift"],
        )
    )
