"""Load incremental temperature files with strict validation, or merge them into the history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    shiftleft,
    when,
    xxhash64,
    year,
)

from landfall.functions.dates import iso_date
from landfall.functions.values import fill_unknown
from landfall.model.lines import mark_headers, parse_lines
from landfall.operators.joins import join_lookup, prefilter_by_keys
from landfall.operators.ranking import dedup_keep_first
from landfall.plans.temperatures import rebuild_summary
from landfall.schemas import (
    LONG,
    STATION_COLUMNS,
    TEMPERATURE_LINES_SCHEMA,
    TEMPERATURES_SCHEMA,
    TEXT,
    columns,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.merge import replace_rows
from landfall.sources.ordered_files import LINE_BITS
from landfall.sources.tables import TEMPERATURE
from landfall.sources.warehouse import Table, Warehouse, cluster_for_write

EMPTY_KEY_FIELD = "empty_key_field"
READING_KEY = [*STATION_COLUMNS, "dt"]

_REJECTED_LINE_SCHEMA = columns(TEMPERATURE_LINES_SCHEMA, defect=TEXT)

FILE_VALIDATION_RESULTS = Table(
    TEMPERATURE,
    "file_verdicts",
    columns(file_name=TEXT, data_lines=LONG, malformed_lines=LONG, first_bad_pos=LONG),
)
FILE_READINGS = Table(
    TEMPERATURE, "file_readings", columns(TEMPERATURES_SCHEMA, file_name=TEXT)
)
MALFORMED_LINES = Table(TEMPERATURE, "malformed_lines", _REJECTED_LINE_SCHEMA)

# Temperature history with revisions applied. `line_pos` is null for unrevised rows.
REVISED_HISTORY = Table(
    TEMPERATURE,
    "revised_history",
    columns(TEMPERATURES_SCHEMA, line_pos=LONG, year=LONG),
    ("year",),
)
QUARANTINED_LINES = Table(TEMPERATURE, "quarantined_lines", _REJECTED_LINE_SCHEMA)

# Registry of merged files, keyed by name and content checksum and numbered in arrival order.
MERGED_FILES = Table(
    TEMPERATURE, "merged_files", columns(file_name=TEXT, digest=TEXT, file_no=LONG)
)


def load_files_strictly(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite `FILE_READINGS` with the readings from files that have no malformed lines.

    Writes one row per file to `FILE_VALIDATION_RESULTS` and the invalid lines to `MALFORMED_LINES`.
    """
    parsed = parse_lines(mark_headers(lines))
    is_data = ~col("is_header")
    is_malformed = is_data & col("defect").isNotNull()

    def load_valid_files() -> None:
        validation_results = parsed.groupBy("file_name").agg(
            count_if(is_data).alias("data_lines"),
            count_if(is_malformed).alias("malformed_lines"),
            F.min(when(is_malformed, col("line_pos"))).alias("first_bad_pos"),
        )
        warehouse.overwrite(FILE_VALIDATION_RESULTS, validation_results)
        valid_files = (
            warehouse.read(FILE_VALIDATION_RESULTS)
            .filter("malformed_lines = 0")
            .select("file_name")
        )
        readings = join_lookup(
            parsed.filter(is_data), valid_files, ["file_name"], "left_semi"
        )
        warehouse.overwrite(FILE_READINGS, readings)

    def write_malformed_lines() -> None:
        warehouse.overwrite(MALFORMED_LINES, parsed.filter(is_malformed))

    run_concurrently(warehouse.spark, load_valid_files, write_malformed_lines)


def file_load_report(warehouse: Warehouse) -> DataFrame:
    """Return each file's validation result with its loaded row count and mean temperature."""
    load_stats = (
        warehouse.read(FILE_READINGS)
        .groupBy("file_name")
        .agg(
            count("*").alias("loaded_rows"),
            avg("averagetemperature").alias("mean_temp"),
        )
    )
    return (
        warehouse.read(FILE_VALIDATION_RESULTS)
        .join(load_stats, "file_name", "left")
        .fillna(0, "loaded_rows")
    )


def seed_history(warehouse: Warehouse, temperatures: DataFrame) -> None:
    """Initialize `REVISED_HISTORY` from `temperatures`, unless it is already populated."""
    if not warehouse.partitions(REVISED_HISTORY):
        rows = temperatures.withColumns({"line_pos": lit(None), "year": _year()})
        warehouse.overwrite(REVISED_HISTORY, cluster_for_write(rows, ["year"]))


def merge_revisions(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert lines into `REVISED_HISTORY` and rebuild the summary from it.

    The latest line for a station and date, including across merges, replaces all history rows
    with that key. Invalid lines are appended to `QUARANTINED_LINES`.

    Lines read from newly delivered files are ordered after those of all previously merged files.
    A file that was already merged keeps its original position.
    """
    if "file_place" in lines.columns:
        lines = _register_and_sequence_files(warehouse, lines)
    has_null_key = greatest(*(isnull(name) for name in READING_KEY))
    parsed = parse_lines(mark_headers(lines).filter("NOT is_header")).withColumn(
        "defect", coalesce("defect", when(has_null_key, EMPTY_KEY_FIELD))
    )

    def merge_valid_lines() -> None:
        valid_lines = parsed.filter("defect IS NULL").select(
            *TEMPERATURES_SCHEMA.names, "line_pos"
        )
        latest_lines = materialize(
            dedup_keep_first(valid_lines, READING_KEY, [desc("line_pos")])
        )
        existing_revisions = warehouse.read(REVISED_HISTORY).filter(
            "line_pos IS NOT NULL"
        )
        existing_revisions = prefilter_by_keys(
            existing_revisions, latest_lines.select(READING_KEY)
        )
        existing_positions = existing_revisions.select(
            *READING_KEY, col("line_pos").alias("held_pos")
        )
        updates = latest_lines.join(existing_positions, READING_KEY, "left").filter(
            "held_pos IS NULL OR line_pos > held_pos"
        )
        replace_rows(
            warehouse, REVISED_HISTORY, updates.withColumn("year", _year()), READING_KEY
        )
        rebuild_summary(warehouse, warehouse.read(REVISED_HISTORY))

    def quarantine_invalid_lines() -> None:
        existing = warehouse.read(QUARANTINED_LINES)
        rejected = parsed.filter("defect IS NOT NULL")
        newly_rejected = rejected.join(
            existing, TEMPERATURE_LINES_SCHEMA.names, "left_anti"
        )
        warehouse.append(QUARANTINED_LINES, newly_rejected)

    run_concurrently(warehouse.spark, merge_valid_lines, quarantine_invalid_lines)


def with_revisions(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Apply previously merged revisions to `history` so that a reload does not revert them."""
    if not warehouse.holds(REVISED_HISTORY):
        return history
    revisions = (
        warehouse.read(REVISED_HISTORY)
        .filter("line_pos IS NOT NULL")
        .select(history.columns)
    )
    revised_keys = revisions.select(READING_KEY)
    return revisions.unionByName(
        join_lookup(history, revised_keys, READING_KEY, "left_anti", sparse=True)
    )


def _register_and_sequence_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Register new files in `MERGED_FILES` and rebase `line_pos` on each file's sequence number."""
    file_key = ["file_name", "digest"]
    checksum = (
        F.sum(xxhash64("line_text").cast("decimal(38)")).cast("string").alias("digest")
    )
    files = materialize(lines.groupBy("file_place", "file_name").agg(checksum))

    registered_files = warehouse.read(MERGED_FILES)
    max_file_no = registered_files.agg(F.max("file_no")).first()[0] or 0
    new_files = dedup_keep_first(files, file_key, ["file_place"]).join(
        registered_files, file_key, "left_anti"
    )
    warehouse.append(
        MERGED_FILES,
        new_files.withColumn("file_no", max_file_no + 1 + col("file_place")),
    )

    file_numbers = files.join(warehouse.read(MERGED_FILES), file_key).select(
        "file_place", "file_no"
    )
    rebased_pos = col("line_pos") + shiftleft(
        col("file_no") - col("file_place"), LINE_BITS
    )
    return join_lookup(lines, materialize(file_numbers), ["file_place"]).withColumn(
        "line_pos", rebased_pos
    )


def _year() -> Column:
    return fill_unknown(year(iso_date("dt")))
