"""Streaming restart and failure tests. Full results are compared with SQL in `test_against_sql`."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from landfall.operators import joins
from landfall.plans.arrivals import REJECTED_BATCHES
from landfall.plans.incremental import RUNNING_ENTRIES
from landfall.reports.publishing import STATE_TRIP_REASONS
from landfall.session import settings
from landfall.sources.tables import US_ENTRIES
from landfall.streaming import arrivals, deliveries, departures, temperatures
from landfall.streaming.replay import await_all, replay
from landfall.streaming.runtime import STATE_STORE_CONFIG
from tests.building import (
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
)
from tests.comparing import assert_same_rows


def append_input_rows(spark, input_dir, input_name, rows):
    create_input_df(spark, input_name, rows).write.parquet(
        str(input_dir), mode="append"
    )


def run_with_crash_after_first_write(warehouse, monkeypatch, start_stream):
    """Crash after a micro-batch is written but before it commits, then restart to replay it."""
    original_overwrite = warehouse.overwrite

    def write_and_crash(table, df):
        original_overwrite(table, df)
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "overwrite", write_and_crash)
        with pytest.raises(StreamingQueryException, match="made up"):
            await_all(start_stream())
    await_all(start_stream())


@pytest.mark.parametrize(
    "start, table, expression, expected",
    [
        (arrivals.start_running_entries, RUNNING_ENTRIES, "sum(i94bir)", 1 + 4 + 8),
        (
            arrivals.start_weekly_port_arrivals,
            arrivals.WEEKLY_PORT_ARRIVALS,
            "sum(admissions)",
            21,
        ),
        (
            arrivals.start_daily_channel_counts,
            arrivals.DAILY_CHANNEL_COUNTS,
            "sum(admissions)",
            2,
        ),
        (
            arrivals.start_daily_channel_counts,
            arrivals.LATE_RECORDS,
            "sum(i94bir)",
            8 + 16,
        ),
    ],
    ids=["entries", "weeks", "days", "late_records"],
)
def test_micro_batch_replay_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, start, table, expression, expected
):
    original = make_arrival_record(1, i94bir=1)
    duplicate = make_arrival_record(1, i94bir=2)
    other = make_arrival_record(2, i94bir=4)
    late_records = [
        make_arrival_record(3, i94bir=age, dtadfile="20160118") for age in (8, 16)
    ]
    append_input_rows(spark, tmp_path, "raw_arrivals", [duplicate, late_records[1]])
    await_all(start(warehouse, str(tmp_path)))

    append_input_rows(
        spark, tmp_path, "raw_arrivals", [original, other, late_records[0]]
    )
    run_with_crash_after_first_write(
        warehouse, monkeypatch, lambda: start(warehouse, str(tmp_path))
    )
    assert warehouse.read(table).selectExpr(expression).first()[0] == expected


def test_running_summary_resumes_without_rereading_processed_files(
    spark, warehouse, tmp_path, monkeypatch
):
    def start_stream():
        return temperatures.start_running_summary(warehouse, str(tmp_path))

    append_input_rows(
        spark, tmp_path, "city_temperatures", [make_temperature_reading(None, 10.0)]
    )
    await_all(start_stream())
    # Corrupt the processed files so that any attempt to reread them fails.
    for file in tmp_path.glob("part-*"):
        file.write_text("gone")

    append_input_rows(
        spark, tmp_path, "city_temperatures", [make_temperature_reading(None, 14.0)]
    )
    run_with_crash_after_first_write(warehouse, monkeypatch, start_stream)
    summary = warehouse.read(temperatures.RUNNING_SUMMARY).collect()
    assert summary == [("France", "FRANCE", 2, 12.0, 2.0)]


def test_state_store_writes_changelog_without_changing_session_config(
    spark, warehouse, tmp_path
):
    append_input_rows(
        spark,
        tmp_path,
        "temperature_lines",
        [(1, "a.csv", "2016-01-01,8,,Ash,France,1N,2E")],
    )
    await_all(temperatures.start_station_status(warehouse, str(tmp_path)))
    assert list(Path(urlparse(warehouse.path("checkpoints")).path).rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_state_partition_count_matches_shuffle_partitions(spark, warehouse):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    readings_df = create_input_df(
        spark, "city_temperatures", [make_temperature_reading(None, 10.0)]
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        replay(warehouse, temperatures.start_running_summary, readings_df)
    checkpoint_dir = Path(urlparse(warehouse.path("checkpoints")).path)
    assert len(list(checkpoint_dir.glob("*/state/0/[0-9]*"))) == num_partitions


def test_join_key_that_becomes_skewed_in_later_batch_is_split(
    spark, warehouse, tmp_path, as_if_large, monkeypatch
):
    split_counts = []
    original_hot_keys = joins.hot_keys

    def hot_keys_spy(df, keys):
        split_counts.extend((hot_keys := original_hot_keys(df, keys)).values())
        return hot_keys

    monkeypatch.setattr(joins, "hot_keys", hot_keys_spy)
    input_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    append_input_rows(
        spark, input_dirs[0], "raw_arrivals", [make_arrival_record(7, depdate=None)]
    )
    for notice_ids, expect_split in ((range(1), False), (range(1, 500), True)):
        notices = [
            (n, datetime(2016, 6, 1), 7, to_sas_date(2016, 1, 10) + n)
            for n in notice_ids
        ]
        append_input_rows(spark, input_dirs[1], "late_departures", notices)
        await_all(departures.start_departure_matching(warehouse, *input_dirs))
        assert bool(split_counts) == expect_split
    assert warehouse.read(departures.MATCHED_DEPARTURES).count() == 366


def test_matched_departure_is_appended_once_regardless_of_input_order(
    spark, warehouse, tmp_path
):
    def make_notice(admnum):
        return (admnum, datetime(2016, 6, 1), admnum, to_sas_date(2016, 1, 12))

    def run_batch(arrival_admnums, notice_admnums):
        append_input_rows(
            spark,
            tmp_path / "in",
            "raw_arrivals",
            [make_arrival_record(n, depdate=None) for n in arrival_admnums],
        )
        append_input_rows(
            spark,
            tmp_path / "out",
            "late_departures",
            list(map(make_notice, notice_admnums)),
        )
        input_dirs = str(tmp_path / "in"), str(tmp_path / "out")
        await_all(departures.start_departure_matching(warehouse, *input_dirs))
        return warehouse.read(departures.MATCHED_DEPARTURES).collect()

    expected_matches = [(n, date(2016, 1, 10), n, date(2016, 1, 12), 2) for n in (1, 2)]
    assert run_batch([1], [2]) == []
    assert_same_rows(run_batch([2, 2], [1, 1]), expected_matches)
    assert_same_rows(run_batch([1, 2], [1, 2]), expected_matches)


def test_only_completed_valid_deliveries_overwrite_month_partition(
    spark, warehouse, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path)

    def start_stream():
        return deliveries.start_refresh_on_delivery(
            warehouse, landing_dir, reports=[STATE_TRIP_REASONS]
        )

    deliveries.land_deliveries(
        create_input_df(
            spark, "raw_arrivals", [make_arrival_record(1), make_arrival_record(2)]
        ),
        landing_dir,
    )
    await_all(start_stream())
    assert warehouse.read(STATE_TRIP_REASONS.table).select("count").collect() == [(2,)]

    append_input_rows(
        spark,
        tmp_path / "records" / "unfinished",
        "resent_arrivals",
        [make_arrival_record(9, delivery_no=9)],
    )
    resent_records = [
        make_arrival_record(3, delivery_no=1, i94visa=None),
        make_arrival_record(0, delivery_no=2),
    ]
    deliveries.land_deliveries(
        create_input_df(spark, "resent_arrivals", resent_records), landing_dir
    )
    run_with_crash_after_first_write(warehouse, monkeypatch, start_stream)

    assert warehouse.read(US_ENTRIES).select("admnum").collect() == [(3,)]
    assert warehouse.read(STATE_TRIP_REASONS.table).isEmpty()
    assert warehouse.read(REJECTED_BATCHES).select("delivery_no").collect() == [(2,)]
