"""Declarative table-level data quality checks, and enforcement that stops a job on failure."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    ifnull,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from landfall.operators.joins import union_all

_MAX_FAILURES_IN_MESSAGE = 100


class QualityError(Exception):
    """Raised when a required data quality check fails. `failures` holds all failed result rows."""

    def __init__(self, message: str, failures: DataFrame | None = None) -> None:
        super().__init__(message)
        self.failures = failures


@dataclass(frozen=True)
class CheckedTable:
    """A table to validate, with its declared key columns."""

    name: str
    rows: DataFrame
    key: Sequence[str] = ()

    def has_complete_key(self) -> Column:
        """True unless a key column is null or NaN. Zeros and empty strings count as present."""
        is_complete = lit(True)
        for name in self.key:
            is_complete &= col(name).isNotNull()
            if isinstance(self.rows.schema[name].dataType, (DoubleType, FloatType)):
                is_complete &= ~isnan(name)
        return is_complete


@dataclass(frozen=True)
class Check:
    """An aggregate table metric (`measure`) and the `condition` it must satisfy."""

    name: str
    measure: Callable[[CheckedTable], Column]
    condition: Callable[[Column], Column]

    @classmethod
    def from_sql(cls, name: str, measure: str, condition: str) -> Check:
        """Build a check from SQL expressions, such as `max(i94bir)` and `observed < 130`."""
        return cls(name, lambda _: expr(measure), lambda _: expr(condition))


def has_rows(name: str = "row_count") -> Check:
    """Build a check that the table is not empty."""
    return Check(name, lambda _: count("*"), lambda row_count: row_count > 0)


def keys_are_complete(tolerance: float = 0.0) -> Check:
    """Build a check that the fraction of rows with an incomplete key is at most `tolerance`."""
    return Check(
        "incomplete_key_share",
        lambda table: try_divide(count_if(~table.has_complete_key()), count("*")),
        lambda fraction: fraction <= tolerance,
    )


def keys_are_unique() -> Check:
    """Build a check that there are no duplicate keys, ignoring incomplete ones."""

    def count_duplicates(table: CheckedTable) -> Column:
        key = when(table.has_complete_key(), struct(*table.key))
        return count(key) - count_distinct(key)

    return Check(
        "repeated_keys", count_duplicates, lambda duplicate_count: duplicate_count == 0
    )


def run_checks(tables: Iterable[CheckedTable], checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check on every table, with one scan per table.

    Returns `table_name`, `check_name`, `observed` and `passed`. Conditions are evaluated on each
    metric's original type, and a null result fails. `observed` is numeric if all metrics are, and
    a string otherwise.
    """
    metrics_by_table = {
        table.name: table.rows.agg(
            *(c.measure(table).alias(f"m{i}") for i, c in enumerate(checks))
        )
        for table in tables
    }
    metric_types = [
        field.dataType for df in metrics_by_table.values() for field in df.schema
    ]
    cast_to_string = not all(isinstance(dtype, NumericType) for dtype in metric_types)

    def evaluate_metrics(table_name: str, df: DataFrame) -> DataFrame:
        observed = col("observed")
        metric_cols = df.columns
        for metric_col, check in zip(metric_cols, checks):
            result = struct(
                lit(check.name).alias("check_name"),
                (observed.cast("string") if cast_to_string else observed).alias(
                    "observed"
                ),
                ifnull(check.condition(observed), lit(False)).alias("passed"),
            )
            df = df.withColumn("observed", col(metric_col)).withColumn(
                metric_col, result
            )
        return df.select(
            lit(table_name).alias("table_name"), inline(array(*metric_cols))
        )

    return union_all(
        evaluate_metrics(name, df) for name, df in metrics_by_table.items()
    )


def check_non_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each of the named tables has at least one row."""
    checked_tables = [CheckedTable(name, df) for name, df in tables.items()]
    return run_checks(checked_tables, [has_rows("non_empty")])


def enforce_checks(results: DataFrame) -> None:
    """Raise a `QualityError` listing the failed checks in `results`, if there are any.

    A truncated message ends with the failure count per check. The error's `failures` attribute
    always holds every failure.
    """
    failures = results.filter(~col("passed"))
    id_cols = [name for name in results.columns if name not in ("observed", "passed")]
    message = format_string("%s (observed %s)", concat_ws(" ", *id_cols), "observed")
    message_rows = (
        failures.select(message.alias("text"))
        .orderBy("text")
        .take(_MAX_FAILURES_IN_MESSAGE)
    )
    if not message_rows:
        return
    counts = dict(sorted(failures.groupBy("check_name").count().collect()))
    total = sum(counts.values())
    details = [row.text for row in message_rows]
    if total > len(message_rows):
        details.append(
            "in all " + ", ".join(f"{n} of {check}" for check, n in counts.items())
        )
    raise QualityError(f"Failed checks ({total}): " + "; ".join(details), failures)
