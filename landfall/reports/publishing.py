"""Publish the monthly reports to the warehouse.

Each report is one table partitioned by month, so a single write covers any number of months.
Each published month is also exposed as a view, such as `outputs.jan2016_length_of_stay`.
"""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from landfall.functions.dates import period_label
from landfall.operators.joins import union_all
from landfall.periods import Month
from landfall.reports import monthly
from landfall.schemas import (
    DOUBLE,
    FACT_SCHEMA,
    LONG,
    PERIOD_COLUMNS,
    TEXT,
    columns,
    select_fields,
)
from landfall.session import materialize, run_concurrently
from landfall.sources.tables import CORE_TABLES, OUTPUTS, US_ENTRIES
from landfall.sources.warehouse import Table, Warehouse

# Common schema used to union all reports. These columns follow the report name.
DIGEST_SCHEMA = columns(
    label=TEXT, detail=TEXT, measure=DOUBLE, mean_temp=DOUBLE, stddev_temp=DOUBLE
)


@dataclass(frozen=True)
class Report:
    """A monthly report. `build` takes the fact DataFrame, then the core tables named in `needs`."""

    build: Callable[..., DataFrame]
    needs: tuple[str, ...]
    schema: StructType
    digest_columns: tuple[str, ...]

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def table(self) -> Table:
        return Table(
            OUTPUTS,
            self.name,
            columns(select_fields(FACT_SCHEMA, *PERIOD_COLUMNS), self.schema),
            PERIOD_COLUMNS,
        )


DEMOGRAPHICS_BY_CHANNEL = Report(
    monthly.demographics_by_channel,
    needs=("entry_channel_codes",),
    schema=columns(entry_channel=TEXT, gender=TEXT, average_age=DOUBLE),
    digest_columns=("label", "detail", "measure"),
)
LENGTH_OF_STAY = Report(
    monthly.length_of_stay,
    needs=("country_codes",),
    schema=columns(country_name=TEXT, average_stay=LONG),
    digest_columns=("label", "measure"),
)
STATE_TRIP_REASONS = Report(
    monthly.state_trip_reasons,
    needs=("state_codes", "trip_reason_codes"),
    schema=columns(state_name=TEXT, trip_reason=TEXT, count=LONG),
    digest_columns=("label", "detail", "measure"),
)
FREQS_AND_MEAN_TEMPS = Report(
    monthly.freqs_and_mean_temps,
    needs=("country_codes", "temp_summary"),
    schema=columns(
        country_name=TEXT, visitor_count=LONG, mean_temp=DOUBLE, stddev_temp=DOUBLE
    ),
    digest_columns=("label", "measure", "mean_temp", "stddev_temp"),
)
REPORTS = (
    DEMOGRAPHICS_BY_CHANNEL,
    LENGTH_OF_STAY,
    STATE_TRIP_REASONS,
    FREQS_AND_MEAN_TEMPS,
)


def publish_report(
    warehouse: Warehouse,
    report: Report,
    df: DataFrame,
    months: Collection[Month] | None = None,
) -> None:
    """Overwrite the report's partitions for `months` (all months by default) with `df`.

    A previously published month that now has no rows is left with an empty report.
    """
    table = report.table
    stale_partitions = warehouse.partitions(table)
    if months is not None:
        stale_partitions &= set(months)
    if stale_partitions:
        df = materialize(df)
        stale_partitions -= table.partitions_of(df)
    warehouse.overwrite(table, df)
    warehouse.clear(table, stale_partitions)

    if months is None:
        months = [Month(*partition) for partition in warehouse.partitions(table)]
    run_concurrently(
        warehouse.spark, *(partial(_name_month, warehouse, report, m) for m in months)
    )


def publish_months(
    warehouse: Warehouse, months: Collection[Month], reports: Iterable[Report] = REPORTS
) -> None:
    """Build and publish the reports for `months` from the warehouse tables."""
    if not months:
        return
    fact = warehouse.read(US_ENTRIES).filter(US_ENTRIES.within(months))

    def publish(report: Report) -> None:
        report_df = report.build(
            fact, *(warehouse.read(CORE_TABLES[name]) for name in report.needs)
        )
        publish_report(warehouse, report, report_df, months)

    run_concurrently(warehouse.spark, *(partial(publish, report) for report in reports))


def list_loaded_months(warehouse: Warehouse) -> list[Month]:
    """List the months in the fact table, excluding the undated partition left by legacy loads."""
    return sorted(
        Month(*partition)
        for partition in warehouse.partitions(US_ENTRIES)
        if min(partition) > 0
    )


def build_report_digest(report: Report, df: DataFrame) -> DataFrame:
    """Map a report's rows to `DIGEST_SCHEMA` and prepend a column with the full report name."""
    column_map = dict(zip(report.digest_columns, map(col, report.schema.names)))
    return df.select(
        concat_ws("_", period_label(*PERIOD_COLUMNS), lit(report.name)).alias("report"),
        *(
            column_map.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in DIGEST_SCHEMA
        ),
    )


def read_published_digest(warehouse: Warehouse) -> DataFrame:
    """Return the union of the four published reports in the common digest schema."""
    return union_all(
        build_report_digest(report, warehouse.read(report.table)) for report in REPORTS
    )


def _name_month(warehouse: Warehouse, report: Report, month: Month) -> None:
    view = f"{warehouse.create_namespace(OUTPUTS)}.{month.label}_{report.name}"
    warehouse.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {view} AS "
        f"SELECT {', '.join(report.schema.names)} FROM {warehouse.name_of(report.table)} "
        f"WHERE arrival_year = {month.year:d} AND arrival_month = {month.month:d}"
    )
