"""Run the streaming jobs end to end in a fresh scratch warehouse.

Each function replays tables from an input directory, stopping and restarting the job partway
through, and returns the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.plans.dimensions import reload_code_lists
from landfall.plans.incremental import RUNNING_ENTRIES
from landfall.reports.publishing import STATE_TRIP_REASONS
from landfall.sources.inputs import read_input
from landfall.sources.warehouse import Table, Warehouse
from landfall.streaming import arrivals, deliveries, departures, temperatures
from landfall.streaming.replay import await_all, replay


def stream_refresh_on_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip-reason report after ingesting the extracts, then the corrected deliveries."""
    warehouse = Warehouse.scratch(spark)
    report = STATE_TRIP_REASONS
    reload_code_lists(
        warehouse, {name: read_input(spark, data_dir, name) for name in report.needs}
    )
    landing = warehouse.path("landing")
    for name in ("raw_arrivals", "resent_arrivals"):
        deliveries.land_deliveries(read_input(spark, data_dir, name), landing)
        await_all(
            deliveries.start_refresh_on_delivery(warehouse, landing, reports=[report])
        )
    return warehouse.read(report.table)


def stream_entries_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows produced by streaming the arrival records."""
    start_job = arrivals.start_running_entries
    return _replay_and_read(
        spark, data_dir, start_job, RUNNING_ENTRIES, "raw_arrivals"
    ).drop("src_pos")


def stream_daily_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time admissions and late records per day and entry channel."""
    start_job = arrivals.start_daily_channel_counts
    table = arrivals.DAILY_CHANNEL_COUNTS
    return _replay_and_read(spark, data_dir, start_job, table, "raw_arrivals").drop(
        "month_no"
    )


def stream_weekly_port_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions per port over a sliding seven-day window."""
    start_job = arrivals.start_weekly_port_arrivals
    table = arrivals.WEEKLY_PORT_ARRIVALS
    return _replay_and_read(spark, data_dir, start_job, table, "raw_arrivals").drop(
        "month_no"
    )


def stream_match_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join open arrivals to their candidate departure notices."""
    start_job = departures.start_departure_matching
    table = departures.MATCHED_DEPARTURES
    return _replay_and_read(
        spark, data_dir, start_job, table, "raw_arrivals", "late_departures"
    )


def stream_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country temperature summary, aggregated incrementally from streamed readings."""
    start_job = temperatures.start_running_summary
    table = temperatures.RUNNING_SUMMARY
    return _replay_and_read(spark, data_dir, start_job, table, "city_temperatures")


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station from the streamed lines."""
    start_job = temperatures.start_station_status
    table = temperatures.STATION_STATUS
    return _replay_and_read(
        spark, data_dir, start_job, table, "temperature_lines"
    ).drop("shard")


def _replay_and_read(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable,
    output_table: Table,
    *input_names: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    replay(
        warehouse,
        start_job,
        *(read_input(spark, data_dir, name) for name in input_names)
    )
    return warehouse.read(output_table)
