"""CSV I/O for code lists (semicolon-delimited) and temperatures (comma-delimited).

Both formats have one header row, and columns are mapped by position rather than by name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.schemas import TEMPERATURES_SCHEMA, TEXT, columns

_CODE_FILE_SCHEMA = columns(code=TEXT, name=TEXT)

# Spark would otherwise trim whitespace, escape quotes with a backslash and drop NUL characters.
_VERBATIM_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dimension_csv(code_list: DataFrame, path: str) -> None:
    """Overwrite `path` with a code list, using the header `code;name`."""
    code_list.toDF(*_CODE_FILE_SCHEMA.names).write.csv(
        path, mode="overwrite", sep=";", **_VERBATIM_CSV_OPTIONS
    )


def scan_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a code list. Code lists contain no nulls, so empty fields become empty strings."""
    df = spark.read.csv(
        path,
        _CODE_FILE_SCHEMA,
        sep=";",
        multiLine=True,
        mode="FAILFAST",
        **_VERBATIM_CSV_OPTIONS
    )
    return df.fillna("").toDF(*schema.names)


def write_temperature_csv(temperatures: DataFrame, path: str) -> None:
    """Overwrite `path` with the temperature history, one CSV file per partition."""
    temperatures.select(*TEMPERATURES_SCHEMA.names).write.csv(
        path, mode="overwrite", **_VERBATIM_CSV_OPTIONS
    )


def scan_temperature_csv(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read the temperature history. Empty fields become null, and a malformed line fails the job.

    `line_breaks` allows newlines inside quoted fields. This makes files non-splittable, so use
    it for datasets spread across many files.
    """
    return spark.read.csv(
        path,
        TEMPERATURES_SCHEMA,
        multiLine=line_breaks,
        mode="FAILFAST",
        **_VERBATIM_CSV_OPTIONS
    )
