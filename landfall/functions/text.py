"""Country name normalization and numeric string parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, rtrim, trim, upper, when

from landfall.functions.values import as_column


def upper_country(column: Column | str) -> Column:
    """Uppercase a country name to match the code lists, preserving whitespace."""
    return upper(column)


def climate_name(country: Column | str = "country") -> Column:
    """Normalize a temperature history country into a join key for the code list."""
    return rtrim(upper_country(country))


def normalize_country_label(label: Column | str = "country_name") -> Column:
    """Normalize a code list label into a join key for the temperature history."""
    return rtrim(label)


def plain_country_name(label: Column | str) -> Column:
    """Extract the base country name: `RETIRED: Avaria, Rep. (North)` becomes `AVARIA`."""
    return trim(regexp_extract(upper_country(label), r"\A(?:RETIRED: )?([^,(]*)", 1))


def plain_decimal(column: Column | str) -> Column:
    """Parse a decimal string such as `-3.25`. Exponents, plus signs and spaces yield null."""
    text = as_column(column)
    return when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text.try_cast("double"))
