"""Restate published reports after corrections, retaining every edition.

A report's `basis` is a fingerprint of the corrections that affect it. A new edition is created
whenever the basis changes, even if the report's values do not. Editions are logged only after they
are written, so a rerun completes a failed run and is otherwise a no-op.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, struct, trunc, xxhash64

from landfall.periods import Month
from landfall.plans.deliveries import applied_deliveries, apply_deliveries
from landfall.plans.departures import update_fact_departures
from landfall.plans.monthly import require_non_empty
from landfall.plans.temperature_files import (
    REVISED_HISTORY,
    merge_revisions,
    seed_history,
)
from landfall.reports import publishing
from landfall.reports.publishing import REPORTS, Report
from landfall.schemas import INT, LATE_DEPARTURES_SCHEMA, TEXT, columns
from landfall.session import materialize, run_concurrently
from landfall.sources.merge import insert_new_rows, replace_rows
from landfall.sources.tables import FULL_TEMPERATURE_DATA, IMMIGRATION, OUTPUTS
from landfall.sources.warehouse import Table, Warehouse

# All notices received so far, retained so they can be reapplied when a month is redelivered.
RECEIVED_NOTICES = Table(IMMIGRATION, "received_notices", LATE_DEPARTURES_SCHEMA)

_EDITION_SCHEMA = columns(report=TEXT, edition=INT)
EDITION_LOG = Table(OUTPUTS, "edition_log", columns(_EDITION_SCHEMA, basis=TEXT))
REPORT_EDITIONS = Table(
    OUTPUTS,
    "report_editions",
    columns(_EDITION_SCHEMA, publishing.DIGEST_SCHEMA),
    ("edition",),
)

_UNCORRECTED_BASIS = ""


def restate_reports(
    warehouse: Warehouse, deliveries: DataFrame, notices: DataFrame, lines: DataFrame
) -> list[str]:
    """Apply resent months, departure notices and temperature lines; republish affected reports.

    A delivery affects all reports for its month, a notice affects the stay report for its entry's
    month, and a temperature line affects every climate report. Edition 1 is the originally
    published report. Returns the names of the republished reports. Raises `QualityError` without
    publishing if a core table is empty.
    """
    notice_checksums, revision_checksum = run_concurrently(
        warehouse.spark,
        lambda: _apply_arrival_corrections(warehouse, deliveries, notices),
        lambda: _apply_temperature_corrections(warehouse, lines),
    )
    require_non_empty(warehouse)
    months = publishing.list_loaded_months(warehouse)
    delivery_by_month = applied_deliveries(warehouse)

    def build_basis(month: Month, report: Report) -> str:
        correction_versions = {
            "delivery": delivery_by_month.get(month),
            "notices": (
                notice_checksums.get(month)
                if report is publishing.LENGTH_OF_STAY
                else None
            ),
            "lines": (
                revision_checksum if report is publishing.FREQS_AND_MEAN_TEMPS else None
            ),
        }
        return ", ".join(
            f"{kind} {version}"
            for kind, version in correction_versions.items()
            if version is not None
        )

    basis_by_report = {
        _name(month, report): build_basis(month, report)
        for month in months
        for report in REPORTS
    }
    logged_editions = (
        warehouse.read(EDITION_LOG)
        .groupBy("report")
        .agg(F.max(struct("edition", "basis")))
    )
    latest_editions = dict(logged_editions.collect())
    initial_editions = dict.fromkeys(
        basis_by_report.keys() - latest_editions.keys(), (1, _UNCORRECTED_BASIS)
    )
    _snapshot_editions(warehouse, initial_editions)
    latest_editions |= initial_editions

    pending_editions = {
        name: (latest_editions[name][0] + 1, basis)
        for name, basis in basis_by_report.items()
        if basis != latest_editions[name][1]
    }

    def republish_report(report: Report) -> None:
        affected_months = [
            month for month in months if _name(month, report) in pending_editions
        ]
        publishing.publish_months(warehouse, affected_months, [report])

    run_concurrently(
        warehouse.spark, *(partial(republish_report, report) for report in REPORTS)
    )
    _snapshot_editions(warehouse, pending_editions)
    return list(pending_editions)


def _name(month: Month, report: Report) -> str:
    return f"{month.label}_{report.name}"


def _apply_arrival_corrections(
    warehouse: Warehouse, deliveries: DataFrame, notices: DataFrame
) -> dict[Month, int]:
    """Apply deliveries and notices, and return a checksum for each month with notices in effect."""
    apply_deliveries(warehouse, deliveries)
    insert_new_rows(
        warehouse, RECEIVED_NOTICES, materialize(notices.distinct()), ["notice_id"]
    )
    closed_stays = update_fact_departures(warehouse, warehouse.read(RECEIVED_NOTICES))
    checksums = closed_stays.groupBy(trunc("arrival_date", "month")).agg(
        bit_xor(xxhash64("notice_id"))
    )
    return {
        Month.of(month_start): checksum for month_start, checksum in checksums.collect()
    }


def _apply_temperature_corrections(
    warehouse: Warehouse, lines: DataFrame
) -> int | None:
    """Merge temperature revisions and return a checksum of those in effect, if any."""
    seed_history(warehouse, warehouse.read(FULL_TEMPERATURE_DATA))
    merge_revisions(warehouse, lines)
    revisions = warehouse.read(REVISED_HISTORY).filter("line_pos IS NOT NULL")
    return revisions.agg(bit_xor(xxhash64("line_pos"))).first()[0]


def _snapshot_editions(
    warehouse: Warehouse, editions: Mapping[str, tuple[int, str]]
) -> None:
    """Snapshot the published rows of the named reports under the given edition and basis."""
    if editions:
        log_entries = [(name, *edition) for name, edition in editions.items()]
        log_df = materialize(
            warehouse.spark.createDataFrame(
                log_entries, EDITION_LOG.schema
            ).repartition(1)
        )
        snapshot = publishing.read_published_digest(warehouse).join(log_df, "report")
        replace_rows(warehouse, REPORT_EDITIONS, snapshot, _EDITION_SCHEMA.names)
        warehouse.append(EDITION_LOG, log_df)
