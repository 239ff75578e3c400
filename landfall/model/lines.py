"""Parse raw temperature file lines: seven comma-separated fields, with no quoting or trimming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nullif, size, split, struct, when

from landfall.functions.text import plain_decimal
from landfall.functions.values import prevent_inlining
from landfall.operators.joins import join_lookup
from landfall.schemas import TEMPERATURES_SCHEMA
from landfall.session import materialize

WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"

_NUMBERS = ("averagetemperature", "averagetemperatureuncertainty")


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header`, which is true for the first line of each file."""
    header_positions = materialize(
        lines.groupBy("file_name").agg(F.min("line_pos").alias("header_pos"))
    )
    return (
        join_lookup(lines, header_positions, ["file_name"])
        .withColumn("is_header", col("line_pos") == col("header_pos"))
        .drop("header_pos")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the seven temperature columns by position, and set `defect` for malformed lines.

    Empty fields become null. Dates and coordinates are not validated. Supports streaming input.
    """
    raw_fields = {
        name: get("fields", index)
        for index, name in enumerate(TEMPERATURES_SCHEMA.names)
    }
    numeric_fields = struct(
        *(plain_decimal(raw_fields[name]).alias(name) for name in _NUMBERS)
    )
    parsed_fields = {
        name: col("numbers")[name] if name in _NUMBERS else nullif(raw_value, lit(""))
        for name, raw_value in raw_fields.items()
    }
    defect = when(size("fields") != len(TEMPERATURES_SCHEMA), WRONG_FIELD_COUNT)
    for name in _NUMBERS:
        defect = defect.when(
            (raw_fields[name] != "") & parsed_fields[name].isNull(), BAD_NUMBER
        )
    return (
        lines.withColumn("fields", prevent_inlining(split("line_text", ",")))
        .withColumn("numbers", prevent_inlining(numeric_fields))
        .withColumns({**parsed_fields, "defect": defect})
        .drop("fields", "numbers")
    )
