"""Load and update the warehouse, and run analyses on border arrivals and climate history."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from landfall.catalog import all_queries
from landfall.climate.homogenize import homogenize
from landfall.model.entries import to_entries
from landfall.model.readings import to_readings
from landfall.periods import Month
from landfall.plans import departures, incremental, temperature_files
from landfall.plans.backfill import backfill
from landfall.plans.deliveries import apply_deliveries
from landfall.plans.dimensions import reload_code_lists
from landfall.plans.migration import migrate_fact
from landfall.plans.monthly import load_shared_tables, refresh_month, require_non_empty
from landfall.plans.quarantine import load_with_quarantine
from landfall.plans.restatement import restate_reports
from landfall.plans.takeover import take_over
from landfall.quality.checks import (
    Check,
    CheckedTable,
    QualityError,
    enforce_checks,
    has_rows,
    run_checks,
)
from landfall.quality.query_checks import QueryCheck, audit_reports, run_query_checks
from landfall.reports.custom import publish_analysis
from landfall.reports.export import export_entries
from landfall.reports.publishing import list_loaded_months, publish_months
from landfall.reports.statements import resolve_table
from landfall.schemas import FACT_SCHEMA
from landfall.session import build_session, materialize
from landfall.sources.delimited import scan_dimension_csv
from landfall.sources.inputs import read_code_lists, read_input
from landfall.sources.merge import compact
from landfall.sources.tables import CORE_TABLES, FULL_TEMPERATURE_DATA, code_list_table
from landfall.sources.warehouse import Warehouse
from landfall.streaming.arrivals import (
    start_daily_channel_counts,
    start_running_entries,
    start_weekly_port_arrivals,
)
from landfall.streaming.deliveries import start_refresh_on_delivery
from landfall.streaming.departures import start_departure_matching
from landfall.streaming.replay import await_all
from landfall.streaming.temperatures import start_running_summary, start_station_status

log = logging.getLogger("landfall")

STREAMS = {
    "deliveries": start_refresh_on_delivery,
    "entries": start_running_entries,
    "channel-counts": start_daily_channel_counts,
    "port-weeks": start_weekly_port_arrivals,
    "temperature-summary": start_running_summary,
    "station-status": start_station_status,
}

# Each command's CLI options are derived from its handler's parameter names.
OPTIONS = {
    "input_dir": dict(required=True, help="folder that holds the input tables"),
    "run_date": dict(required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"),
    "months": dict(
        nargs=2, type=Month.parse, metavar="YYYY-MM", help="first and last month"
    ),
    "resume": dict(
        action="store_true", help="skip the steps that earlier runs have finished"
    ),
    "legacy": dict(
        required=True, help="Parquet path of the fact table in the older format"
    ),
    "name": dict(required=True),
    "sql_file": dict(
        required=True, type=Path, help="statement using {entries}, :year and :month"
    ),
    "keep": dict(
        action="store_true", help="fail instead of replacing a published report"
    ),
    "tables": dict(
        nargs="+", default=CORE_TABLES, metavar="TABLE", help="any stored tables"
    ),
    "check": dict(nargs=3, action="append", metavar=("NAME", "MEASURE", "CONDITION")),
    "query": dict(nargs=3, action="append", metavar=("NAME", "QUERY", "CONDITION")),
    "file": dict(required=True, help="text file with the header code;name"),
    "job": dict(required=True, choices=STREAMS),
    "landing": dict(required=True, help="folder to watch"),
    "notices": dict(required=True, help="folder to watch for departure notices"),
    "every": dict(help="keep running, at an interval such as '5 minutes'"),
    "output": dict(
        help="new folder for the result as Parquet; without it, some rows are shown"
    ),
}


def _backfill(
    warehouse: Warehouse, input_dir: str, months: list[Month] | None, resume: bool
):
    """Load and publish a range of months (default: all delivered months)."""
    published = backfill(
        warehouse, input_dir, months and Month.through(*months), resume
    )
    log.info(
        "Published: %s", ", ".join(month.label for month in published) or "nothing"
    )


def _apply_deliveries(warehouse: Warehouse, input_dir: str):
    """Overwrite months with their corrected deliveries and republish their reports."""
    replaced_months = apply_deliveries(
        warehouse, _read_input(warehouse, input_dir, "resent_arrivals")
    )
    require_non_empty(warehouse)
    publish_months(warehouse, replaced_months)


def _load_day(warehouse: Warehouse, input_dir: str, run_date: date):
    """Incrementally merge the records filed since the last daily run."""
    incremental.load_day(
        warehouse, _read_input(warehouse, input_dir, "raw_arrivals"), run_date
    )


def _upsert_admissions(warehouse: Warehouse, input_dir: str):
    """Upsert extracts and deliveries, keeping one current row per admission number."""
    for name in ("raw_arrivals", "resent_arrivals"):
        incremental.upsert_admissions(
            warehouse, _read_input(warehouse, input_dir, name)
        )


def _merge_departures(warehouse: Warehouse, input_dir: str):
    """Insert new entries, then close or correct their stays from departure notices."""
    departures.insert_new_stays(
        warehouse, to_entries(_read_input(warehouse, input_dir, "raw_arrivals"))
    )
    departures.merge_notices(
        warehouse, _read_input(warehouse, input_dir, "late_departures")
    )


def _quarantine(warehouse: Warehouse, input_dir: str):
    """Load extracts with row-level validation, quarantining invalid records."""
    load_with_quarantine(warehouse, _read_input(warehouse, input_dir, "raw_arrivals"))


def _load_temperature_files(warehouse: Warehouse, input_dir: str):
    """Load raw temperature files, rejecting any file with a malformed line."""
    lines = _read_input(warehouse, input_dir, "temperature_lines")
    temperature_files.load_files_strictly(warehouse, lines)


def _merge_revisions(warehouse: Warehouse, input_dir: str):
    """Merge new and revised readings from raw files into the temperature history."""
    temperature_files.seed_history(
        warehouse, _read_input(warehouse, input_dir, "city_temperatures")
    )
    temperature_files.merge_revisions(
        warehouse, _read_input(warehouse, input_dir, "temperature_lines")
    )


def _homogenize(warehouse: Warehouse):
    """Publish the stored station series, corrected for level shifts."""
    homogenize(warehouse, to_readings(warehouse.read(FULL_TEMPERATURE_DATA)))


def _export(warehouse: Warehouse, input_dir: str):
    """Publish a denormalized entries table with a label for every code."""
    entries = to_entries(_read_input(warehouse, input_dir, "raw_arrivals"))
    export_entries(warehouse, entries, read_code_lists(warehouse.spark, input_dir))


def _migrate(warehouse: Warehouse, legacy: str):
    """Migrate a legacy fact table to the typed schema."""
    migrate_fact(warehouse, warehouse.spark.read.schema(FACT_SCHEMA).parquet(legacy))


def _analyze(
    warehouse: Warehouse, name: str, run_date: date, sql_file: Path, keep: bool
):
    """Run custom SQL on warehouse tables and publish the result as a report for one month."""
    statement = sql_file.read_text(encoding="utf-8")
    table = publish_analysis(warehouse, name, run_date, statement, replace=not keep)
    log.info("Published: %s", table)


def _check(
    warehouse: Warehouse,
    tables: Sequence[str],
    check: list[list[str]] | None,
    query: list[list[str]] | None,
):
    """Run data quality checks (non-empty, SQL expression or query), failing if any check fails."""
    results = run_query_checks(
        warehouse, tables, [QueryCheck(*args) for args in query or []]
    )
    if check or not query:
        checks = [Check.from_sql(*args) for args in check] if check else [has_rows()]
        checked_tables = [
            CheckedTable(name, resolve_table(warehouse, name)) for name in tables
        ]
        results = results.union(run_checks(checked_tables, checks).to(results.schema))
    _show_and_enforce(results)


def _audit_reports(warehouse: Warehouse, months: list[Month] | None):
    """Validate the published reports and reconcile them with the fact table."""
    selected_months = (
        Month.through(*months) if months else list_loaded_months(warehouse)
    )
    _show_and_enforce(audit_reports(warehouse, selected_months))


def _restate(warehouse: Warehouse, input_dir: str):
    """Apply resent months, notices and revised temperatures, and republish the affected reports."""
    input_names = ("resent_arrivals", "late_departures", "temperature_lines")
    republished = restate_reports(
        warehouse, *(_read_input(warehouse, input_dir, name) for name in input_names)
    )
    log.info("Reissued: %s", ", ".join(republished) or "nothing")


def _load_code_list(warehouse: Warehouse, name: str, file: str):
    """Load or replace the code list with the given name."""
    codes_df = scan_dimension_csv(warehouse.spark, file, code_list_table(name).schema)
    reload_code_lists(warehouse, {name: codes_df})


def _compact(warehouse: Warehouse, months: list[Month] | None):
    """Compact the small files appended by daily and streaming merges."""
    merge_targets = (
        incremental.RUNNING_ENTRIES,
        incremental.ADMISSIONS,
        departures.STAYS,
    )
    for table in filter(warehouse.holds, merge_targets):
        compact(
            warehouse,
            table,
            Month.through(*months) if months else warehouse.partitions(table),
        )


def _stream(warehouse: Warehouse, job: str, landing: str, every: str | None):
    """Run a streaming job on the files that have landed since its last run."""
    await_all(STREAMS[job](warehouse, landing, every))


def _stream_departures(
    warehouse: Warehouse, landing: str, notices: str, every: str | None
):
    """Run a streaming job that matches arrivals to departure notices."""
    await_all(start_departure_matching(warehouse, landing, notices, every))


def _query(spark: SparkSession, name: str, input_dir: str, output: str | None):
    """Run a query on an input directory."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}. `landfall list` shows them all.")
    result = queries[name](spark, input_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _list():
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:32} {_get_docstring_summary(query)}")


COMMANDS: dict[str, Callable] = {
    "refresh": refresh_month,
    "backfill": _backfill,
    "load-shared": load_shared_tables,
    "apply-deliveries": _apply_deliveries,
    "restate": _restate,
    "take-over": take_over,
    "load-code-list": _load_code_list,
    "load-day": _load_day,
    "upsert-admissions": _upsert_admissions,
    "merge-departures": _merge_departures,
    "quarantine": _quarantine,
    "load-temperature-files": _load_temperature_files,
    "merge-revisions": _merge_revisions,
    "homogenize": _homogenize,
    "export": _export,
    "migrate": _migrate,
    "analyze": _analyze,
    "check": _check,
    "audit-reports": _audit_reports,
    "compact": _compact,
    "stream": _stream,
    "stream-departures": _stream_departures,
    "query": _query,
    "list": _list,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if a data quality check fails, and 0 otherwise."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    options = vars(_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    if "warehouse" in options:
        options["warehouse"] = Warehouse(
            build_session(), options["warehouse"], options.pop("prefix")
        )
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session()
    try:
        command(**options)
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        for parameter in inspect.signature(command).parameters:
            if parameter == "warehouse":
                subparser.add_argument(
                    "--warehouse", required=True, help="root folder of the tables"
                )
                subparser.add_argument(
                    "--prefix", default="", help="start of every schema name"
                )
            elif parameter != "spark":
                subparser.add_argument(
                    "--" + parameter.replace("_", "-"), **OPTIONS[parameter]
                )
    return parser


def _show_and_enforce(results: DataFrame) -> None:
    results = materialize(results)
    results.show(results.count(), truncate=False)
    enforce_checks(results)


def _read_input(warehouse: Warehouse, input_dir: str, name: str) -> DataFrame:
    return read_input(warehouse.spark, input_dir, name)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
