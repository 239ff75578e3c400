"""Date parsing and arithmetic. All expressions are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat,
    concat_ws,
    date_add,
    datediff,
    dayofmonth,
    explode,
    get,
    length,
    lit,
    sequence,
    substring,
    transform,
    try_make_timestamp_ntz,
    when,
)

from landfall.functions.values import as_column, try_cast_int
from landfall.periods import EXTRACT_CENTURY, MONTH_NAMES

# The extracts store SAS dates as days since this epoch.
SAS_EPOCH = date(1960, 1, 1)

_EXTRACT_NAME = rf"\Ai94_({'|'.join(MONTH_NAMES)})\d\d_sub\.parquet\z"


def decode_sas_date(column: Column | str) -> Column:
    """Convert days since 1960-01-01 to a date, or null if outside the years 1 to 9999."""
    days = try_cast_int(column)
    in_range = days.between((date.min - SAS_EPOCH).days, (date.max - SAS_EPOCH).days)
    return when(in_range, date_add(lit(SAS_EPOCH), days))


def iso_date(column: Column | str) -> Column:
    """Parse a strict `YYYY-MM-DD` string, returning null for invalid dates."""
    text = as_column(column)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def compact_date(column: Column | str, fmt: str) -> Column:
    """Parse an eight-digit date in a format such as `YYYYMMDD` or `MMDDYYYY`; null if invalid."""
    parts = [
        substring(column, fmt.index(part) + 1, len(part))
        for part in ("YYYY", "MM", "DD")
    ]
    return when(length(column) == len(fmt), iso_date(concat_ws("-", *parts)))


def split_date(column: Column | str, prefix: str) -> dict[str, Column]:
    """Split a date into day, month and year expressions, keyed by fact table column name."""
    return {
        f"{prefix}_day": dayofmonth(column),
        f"{prefix}_month": F.month(column),
        f"{prefix}_year": F.year(column),
    }


def date_from_parts(prefix: str) -> Column:
    """Rebuild a date from its `split_date` columns, returning null for invalid dates."""
    year, month, day = (
        try_cast_int(f"{prefix}_{part}") for part in ("year", "month", "day")
    )
    midnight = try_make_timestamp_ntz(year, month, day, *[lit(0)] * 3)
    return when(year.between(date.min.year, date.max.year), midnight.cast("date"))


def stay_days(arrival: Column | str, departure: Column | str) -> Column:
    """Return the number of days from arrival to departure. May be negative for bad records."""
    return datediff(departure, arrival).cast("bigint")


def month_index(column: Column | str) -> Column:
    """Convert a date to a sequential month index for month arithmetic."""
    return F.year(column) * 12 + F.month(column) - 1


def month_start(index: Column | str) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return add_months(lit(SAS_EPOCH), as_column(index) - SAS_EPOCH.year * 12)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    offsets = sequence(lit(0), lit((end_date - start_date).days))
    return explode(transform(offsets, lambda offset: date_add(lit(start_date), offset)))


def period_label(year: Column | str, month: Column | str) -> Column:
    """Build the monthly report prefix, such as `jan2016`."""
    return concat(_month_name(month), as_column(year).cast("string"))


def extract_name(year: Column | str, month: Column | str) -> Column:
    """Build a month's extract file name, or null if the year is outside the supported century."""
    year = as_column(year)
    name = concat(
        lit("i94_"), _month_name(month), year.substr(3, 2), lit("_sub.parquet")
    )
    return when(year.between(EXTRACT_CENTURY, EXTRACT_CENTURY + 99), name)


def named_month(file_name: Column | str) -> Column:
    """Parse the month start date from an extract file name, or null if the name does not match."""
    name = as_column(file_name)
    month = array_position(lit(list(MONTH_NAMES)), name.substr(5, 3)).cast("int")
    year = name.substr(8, 2).try_cast("int") + EXTRACT_CENTURY
    return when(name.rlike(_EXTRACT_NAME), month_start(year * 12 + month - 1))


def _month_name(month: Column | str) -> Column:
    return get(lit([None, *MONTH_NAMES]), as_column(month).cast("int"))
