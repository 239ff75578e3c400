"""Readers that record source file order, which is the tie-breaker for deduplication.

A position packs the file index into the high bits and the row offset into the low bits.
"""

import re
import zlib
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    signum,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)

from landfall.operators.joins import join_lookup
from landfall.periods import EXTRACT_CENTURY, Month
from landfall.schemas import EXTRACT_SCHEMA
from landfall.sources.paths import qualify_path

LINE_BITS = 40

_ROW_BITS, _PART_BITS, _EXTRACT_BITS = 32, 20, 11
_MONTH_NUMBERS = {
    month.extract_file: number
    for number, month in enumerate(
        Month(EXTRACT_CENTURY, 1).through(Month(EXTRACT_CENTURY + 99, 12))
    )
}
_PARTITION_PREFIX = "extract_file="
_SCHEME_PATTERN = r"^[^/]*/+"


def scan_monthly_extracts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the extracts in `input_dir` as arrival records, adding `extract_file` and `src_pos`.

    An extract is any `*.parquet` file or directory, or a partition directory `extract_file=<name>`.
    Names are validated downstream. A filter on `extract_file` prunes the other extracts' files
    without opening them.

    Positions are derived from the month in the name, the part file and the row index, so they stay
    stable as other extracts land. Names without a month sort before all months, ordered by hash.
    """
    reader = spark.read.schema(EXTRACT_SCHEMA).option("recursiveFileLookup", True)
    df = reader.parquet(f"{input_dir}/{{*.parquet,{_PARTITION_PREFIX}*}}")
    depth = len(re.sub(_SCHEME_PATTERN, "", qualify_path(spark, input_dir)).split("/"))

    file_offsets = {}
    for path_segment, part_files in groupby(
        _list_input_paths(df), lambda path: path.split("/")[depth]
    ):
        base_index = (
            _get_extract_number(path_segment.removeprefix(_PARTITION_PREFIX))
            << _PART_BITS
        )
        file_offsets |= {
            path: (base_index + part_index) << _ROW_BITS
            for part_index, path in enumerate(part_files)
        }

    path_segment = get(split(_normalized_file_path(), "/"), depth)
    partition_value = _url_decode(substr(path_segment, lit(len(_PARTITION_PREFIX) + 1)))
    records = df.select(
        "*",
        when(path_segment.startswith(_PARTITION_PREFIX), partition_value)
        .otherwise(path_segment)
        .alias("extract_file"),
        _normalized_file_path().alias("path"),
        col("_metadata.row_index").alias("row"),
    )
    return _with_position(records, file_offsets, "src_pos")


def scan_text_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in `input_dir` as `line_text`, adding `file_name` and `line_pos`.

    Lines are numbered within each file block, starting from the block's byte offset. A block has no
    more lines than bytes, so positions preserve line order without a pass over whole files.

    `file_place` is the file's index in the current sorted directory listing. Positions are only valid
    within one scan, so a job that compares them across runs must number the files itself.
    """
    df = spark.read.text(input_dir)
    lines = df.select(
        col("value").alias("line_text"),
        _normalized_file_path().alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
    )
    block_row_number = row_number().over(
        Window.partitionBy("path", "block").orderBy("read_order")
    )
    # The first block also reads the line starting at its end boundary, so shift later blocks by one.
    row_offset = col("block") + block_row_number + signum("block").cast("int")
    numbered_lines = lines.select(
        "line_text",
        substring_index("path", "/", -1).alias("file_name"),
        "path",
        row_offset.alias("row"),
    )
    file_offsets = {
        path: file_index << LINE_BITS
        for file_index, path in enumerate(_list_input_paths(df))
    }
    with_positions = _with_position(numbered_lines, file_offsets, "line_pos")
    return with_positions.withColumn("file_place", shiftright("line_pos", LINE_BITS))


def _get_extract_number(name: str) -> int:
    return _MONTH_NUMBERS.get(name, -1 - zlib.crc32(name.encode()) % 2**_EXTRACT_BITS)


def _list_input_paths(df: DataFrame) -> list[str]:
    return sorted(
        re.sub(_SCHEME_PATTERN, "", unquote(file)) for file in df.inputFiles()
    )


def _normalized_file_path() -> Column:
    """Return a row's file path without URI scheme or percent-encoding, which vary across Spark APIs."""
    return regexp_replace(_url_decode(col("_metadata.file_path")), _SCHEME_PATTERN, "")


def _url_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _with_position(
    df: DataFrame, file_offsets: dict[str, int], output_col: str
) -> DataFrame:
    offset_lookup = df.sparkSession.createDataFrame(
        list(file_offsets.items()), "path string, start bigint"
    )
    with_offsets = join_lookup(df, offset_lookup, ["path"])
    return with_offsets.withColumn(output_col, col("start") + col("row")).drop(
        "path", "row", "start"
    )
