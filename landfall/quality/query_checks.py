"""SQL-based data quality checks for warehouse tables and published reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import first

from landfall.periods import Month
from landfall.reports import publishing
from landfall.reports.statements import run_statement, resolve_table
from landfall.session import run_concurrently
from landfall.sources.tables import US_ENTRIES
from landfall.sources.warehouse import Warehouse

_RESULT_SCHEMA = "table_name string, check_name string, observed string, passed boolean"


class QueryCheck(NamedTuple):
    """A `query` with a `{table}` placeholder, and a SQL `condition` on its result.

    The condition refers to the first column of the first row as `observed`.
    """

    name: str
    query: str
    condition: str


REPORT_CHECKS = (
    QueryCheck("non_empty", "SELECT count(*) FROM {table}", "observed > 0"),
    QueryCheck(
        "all_labelled", "SELECT count(label) = count(*) FROM {table}", "observed"
    ),
    QueryCheck(
        "repeated_labels",
        "SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY label, detail HAVING count(*) > 1)",
        "observed = 0",
    ),
)

# Reports whose measure is an entry count, and the additional checks that apply to them.
COUNTING_REPORTS = (publishing.STATE_TRIP_REASONS, publishing.FREQS_AND_MEAN_TEMPS)
COUNT_CHECKS = (
    QueryCheck(
        "unreported_entries",
        """SELECT count(*) - (SELECT bigint(zeroifnull(sum(measure))) FROM {table})
        FROM {us_entries} WHERE arrival_year = :year AND arrival_month = :month""",
        "observed = 0",
    ),
    QueryCheck(
        "top_label",
        "SELECT label FROM {table} ORDER BY measure DESC, label NULLS LAST",
        "observed IS NOT NULL",
    ),
)


def run_query_checks(
    warehouse: Warehouse, table_names: Iterable[str], checks: Sequence[QueryCheck]
) -> DataFrame:
    """Evaluate every check on every named table. A query may also read other warehouse tables.

    Returns `table_name`, `check_name`, `observed` as a string, and `passed`, for `enforce_checks`.
    Conditions are evaluated on the observed value's original type. The value is null if the query
    returns no rows, and a condition that evaluates to null fails.
    """
    tables = {name: resolve_table(warehouse, name) for name in table_names}
    jobs = [
        partial(_evaluate_check, warehouse, n, c, {}, table=tables[n])
        for n in tables
        for c in checks
    ]
    return warehouse.spark.createDataFrame(
        run_concurrently(warehouse.spark, *jobs), _RESULT_SCHEMA
    )


def audit_reports(warehouse: Warehouse, months: Sequence[Month]) -> DataFrame:
    """Validate stored reports for `months`, even empty ones, and reconcile with the fact table."""
    jobs, fact = [], warehouse.read(US_ENTRIES)
    for report in publishing.REPORTS:
        report_df = warehouse.read(report.table)
        checks = (
            REPORT_CHECKS + COUNT_CHECKS
            if report in COUNTING_REPORTS
            else REPORT_CHECKS
        )
        for month in months:
            # A monthly report has only one row per code or code pair, so coalesce to avoid shuffles.
            digest_df = publishing.build_report_digest(
                report, report_df.filter(report.table.within([month]))
            )
            name, table_bindings = f"{month.label}_{report.name}", {
                "table": digest_df.coalesce(1),
                "us_entries": fact,
            }
            jobs += [
                partial(
                    _evaluate_check,
                    warehouse,
                    name,
                    c,
                    month._asdict(),
                    **table_bindings,
                )
                for c in checks
            ]
    results = warehouse.spark.createDataFrame(
        run_concurrently(warehouse.spark, *jobs), _RESULT_SCHEMA
    )
    return results.withColumnRenamed("table_name", "report")


def _evaluate_check(
    warehouse: Warehouse,
    name: str,
    check: QueryCheck,
    args: Mapping,
    **slots: DataFrame,
) -> Row:
    query_df = run_statement(warehouse, check.query, args, **slots).limit(1)
    renamed_df = query_df.toDF(*(f"cell_{i}" for i in range(len(query_df.columns))))
    observed_df = renamed_df.agg(first("cell_0").alias("observed"))
    result_df = observed_df.selectExpr(
        "string(observed) AS text", f"({check.condition}) IS TRUE"
    )
    return Row(name, check.name, *result_df.collect()[0])
