"""Tests for rerunning jobs after new input files arrive."""

from datetime import date

import pyarrow.parquet as pq

from landfall.plans import incremental, temperature_files
from landfall.plans.backfill import backfill, get_latest_statuses
from landfall.schemas import EXTRACT_SCHEMA
from landfall.sources.inputs import read_input
from tests import golden
from tests.building import FEBRUARY, JANUARY, make_arrival_record, to_arrow


def write_and_read_arrivals(spark, input_dir, file_name, records):
    (input_dir / "extracts").mkdir(exist_ok=True)
    arrow_table = to_arrow("raw_arrivals", records).select(EXTRACT_SCHEMA.names)
    pq.write_table(arrow_table, input_dir / "extracts" / file_name)
    return read_input(spark, str(input_dir), "raw_arrivals")


def test_late_arriving_original_replaces_duplicate_after_next_extract(
    spark, warehouse, tmp_path
):
    january_records = [
        make_arrival_record(1, i94bir=1, dtadfile="20160301"),
        make_arrival_record(1, i94bir=2),
    ]
    records = write_and_read_arrivals(
        spark, tmp_path, JANUARY.extract_file, january_records
    )
    incremental.load_day(warehouse, records, date(2016, 1, 31))
    records = write_and_read_arrivals(
        spark,
        tmp_path,
        FEBRUARY.extract_file,
        [make_arrival_record(2, FEBRUARY, i94bir=3)],
    )
    incremental.load_day(warehouse, records, date(2016, 3, 31))
    stored_entries = warehouse.read(incremental.RUNNING_ENTRIES).select(
        "admnum", "i94bir"
    )
    assert sorted(stored_entries.collect()) == [(1, 1), (2, 3)]


def test_upsert_keeps_admission_from_latest_month(spark, warehouse, tmp_path):
    for month in (JANUARY, FEBRUARY):
        records = write_and_read_arrivals(
            spark, tmp_path, month.extract_file, [make_arrival_record(1, month)]
        )
        incremental.upsert_admissions(warehouse, records)
    assert warehouse.read(incremental.ADMISSIONS).select("arrival_month").collect() == [
        (2,)
    ]


def test_merge_applies_latest_revision_and_ignores_replayed_files(
    spark, warehouse, tmp_path
):
    deliveries = [("b.csv", 8, 8), ("a.csv", 9, 9), ("b.csv", 8, 9), ("b.csv", 7, 7)]
    for i, (file_name, temperature, expected) in enumerate(deliveries):
        delivery_dir = tmp_path / str(i) / "temperature_files"
        delivery_dir.mkdir(parents=True)
        (delivery_dir / file_name).write_text(
            f"header\n2017-01-01,{temperature},,Ash,France,1N,1E\n"
        )
        lines = read_input(spark, str(delivery_dir.parent), "temperature_lines")
        temperature_files.merge_revisions(warehouse, lines)
        history = warehouse.read(temperature_files.REVISED_HISTORY)
        assert history.select("averagetemperature").collect() == [(expected,)]


def test_misnamed_extract_is_logged_as_rejected(spark, warehouse, tmp_path):
    for name, rows in golden.SHARED_TABLES.items():
        pq.write_table(to_arrow(name, rows), tmp_path / f"{name}.parquet")
    write_and_read_arrivals(
        spark, tmp_path, "january (final).parquet", [make_arrival_record(1)]
    )
    assert backfill(warehouse, str(tmp_path)) == []
    assert get_latest_statuses(warehouse).collect() == [
        ("january (final).parquet", "rejected", 1)
    ]
