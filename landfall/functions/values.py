"""Casting and validation of raw values. Invalid values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, floor, lit, when

# Gender codes accepted in an arrival record.
VALID_GENDERS = ("M", "F", "X", "U")

# Fact table placeholder for an unknown date part or length of stay.
UNKNOWN_SENTINEL = -9999


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(column) if isinstance(column, str) else column


def prevent_inlining(expr: Column) -> Column:
    """Prevent an expensive expression from being re-evaluated in each downstream filter.

    Predicate pushdown inlines plain projections into filters, but does not cross a generator.
    """
    return explode(array(expr))


def finite(column: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(column) < math.inf, as_column(column))


def try_cast_int(column: Column | str) -> Column:
    """Truncate a double to a 32-bit integer, returning null on overflow."""
    return as_column(column).try_cast("int")


def admission_number(column: Column | str = "admnum") -> Column:
    """Truncate an admission number to a 64-bit integer, returning null on overflow."""
    number = as_column(column)
    return when(number < 2.0**63, number.try_cast("bigint"))


def code_text(column: Column | str) -> Column:
    """Format a numeric code as a string to match the code lists: 582.0 becomes `582`."""
    return try_cast_int(column).cast("string")


def decode_code(column: Column | str) -> Column:
    """Parse a code string as an integer: `582` and `582.0` become 582, and `nan` becomes null."""
    return try_cast_int(as_column(column).try_cast("double"))


def null_invalid_age(column: Column | str) -> Column:
    """Replace negative and non-finite ages with null. No upper limit is enforced."""
    age = as_column(column)
    return when((age >= 0) & (age < math.inf), age)


def null_invalid_gender(column: Column | str) -> Column:
    """Return the gender if it exactly matches a valid code, otherwise null."""
    gender = as_column(column)
    return when(gender.isin(*VALID_GENDERS), gender)


def null_invalid_traveller(column: Column | str) -> Column:
    """Replace placeholder traveller numbers (empty or all zeros) with null."""
    number = as_column(column)
    return when(number.rlike("[^0]"), number)


def fill_unknown(column: Column | str) -> Column:
    """Fill nulls with `UNKNOWN_SENTINEL` and cast to bigint for the fact table."""
    return coalesce(column, lit(UNKNOWN_SENTINEL)).cast("bigint")


def floor_to(column: Column | str, step: int) -> Column:
    """Round down to the nearest multiple of `step`, as an integer."""
    return try_cast_int(floor(as_column(column) / step).cast("double") * step)
