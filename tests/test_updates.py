"""Tests for jobs that update stored tables: write scope, order independence and idempotency."""

import re
from datetime import date, datetime

from landfall.model.entries import to_entries
from landfall.plans import departures, incremental, quarantine, temperature_files
from landfall.plans.arrivals import REJECTED_BATCHES
from landfall.plans.deliveries import apply_deliveries, read_entries_with_delivery
from landfall.plans.migration import MIGRATED_ENTRIES, migrate_fact
from landfall.reports.export import LABELLED_ENTRIES, export_entries
from landfall.schemas import CODE_LIST_SCHEMAS, FACT_SCHEMA
from landfall.session import materialize
from landfall.sources.merge import compact
from landfall.sources.tables import TEMP_SUMMARY, US_ENTRIES
from tests import golden
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
    list_data_files,
)
from tests.comparing import assert_same_rows, get_query_plan


def collect_table_rows(warehouse, table, *columns):
    return warehouse.read(table).select(*columns).collect()


def test_stale_or_invalid_delivery_does_not_overwrite_latest_valid_delivery(
    spark, warehouse
):
    apply_deliveries(
        warehouse,
        create_input_df(
            spark,
            "raw_arrivals",
            [make_arrival_record(1), make_arrival_record(1, MARCH)],
        ),
    )
    march_files = list_data_files(warehouse, US_ENTRIES, "arrival_month=3")
    newer = make_arrival_record(3, delivery_no=3)
    older = make_arrival_record(2, delivery_no=2)
    invalid = make_arrival_record(4, delivery_no=4, arrdate=None)
    for records in ([newer], [older, invalid], [invalid, newer]):
        apply_deliveries(warehouse, create_input_df(spark, "resent_arrivals", records))

    stored_df = read_entries_with_delivery(warehouse).select(
        "arrival_month", "admnum", "delivery_no"
    )
    assert_same_rows(stored_df.collect(), [(1, 3, 3), (3, 1, None)])
    assert list_data_files(warehouse, US_ENTRIES, "arrival_month=3") == march_files
    assert collect_table_rows(warehouse, REJECTED_BATCHES, "delivery_no") == [(4,)]


def test_late_arriving_record_replaces_duplicate_in_another_partition(spark, warehouse):
    original = make_arrival_record(1, dtadfile="20160420")
    february_duplicate = make_arrival_record(
        1, arrdate=to_sas_date(2016, 2, 1), dtadfile="20160201"
    )
    arrivals_df = create_input_df(
        spark,
        "raw_arrivals",
        [original, february_duplicate, make_arrival_record(2, MARCH, dtadfile="bad")],
    )
    table = incremental.RUNNING_ENTRIES

    incremental.load_day(warehouse, arrivals_df, date(2016, 2, 1))
    assert_same_rows(
        collect_table_rows(warehouse, table, "admnum", "arrival_month"),
        [(1, 2), (2, 3)],
    )
    march_files = list_data_files(warehouse, table, "arrival_month=3")

    incremental.load_day(warehouse, arrivals_df, date(2016, 5, 1))
    assert_same_rows(
        collect_table_rows(warehouse, table, "admnum", "arrival_month"),
        [(1, 1), (2, 3)],
    )
    assert list_data_files(warehouse, table, "arrival_month=3") == march_files

    files_before_rerun = list_data_files(warehouse, table)
    incremental.load_day(warehouse, arrivals_df, date(2016, 5, 1))
    incremental.merge_records(warehouse, arrivals_df)
    assert list_data_files(warehouse, table) == files_before_rerun
    assert incremental.read_daily_run_history(warehouse).count() == 4


def test_retry_repairs_merge_interrupted_before_clearing_partition(
    spark, warehouse, monkeypatch
):
    original = make_arrival_record(1)
    february_duplicate = make_arrival_record(1, arrdate=to_sas_date(2016, 2, 1))
    incremental.merge_records(
        warehouse, create_input_df(spark, "raw_arrivals", [february_duplicate])
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "clear", lambda table, partitions: None)
        incremental.merge_records(
            warehouse, create_input_df(spark, "raw_arrivals", [original])
        )

    incremental.merge_records(
        warehouse, create_input_df(spark, "raw_arrivals", [original])
    )
    assert collect_table_rows(
        warehouse, incremental.RUNNING_ENTRIES, "arrival_month"
    ) == [(1,)]


def test_new_keys_are_appended_without_rewriting_files_until_compaction(
    spark, warehouse
):
    table, files = incremental.RUNNING_ENTRIES, set()
    for admnum in (1, 2, 3):
        incremental.merge_records(
            warehouse,
            create_input_df(spark, "raw_arrivals", [make_arrival_record(admnum)]),
        )
        assert files < (files := list_data_files(warehouse, table))
    compact(warehouse, table, [JANUARY])
    assert len(list_data_files(warehouse, table)) == 1
    assert_same_rows(collect_table_rows(warehouse, table, "admnum"), [[1], [2], [3]])


def test_small_notice_batch_filters_stays_with_semi_join_before_shuffle(
    spark, warehouse, monkeypatch
):
    departures.insert_new_stays(
        warehouse,
        to_entries(create_input_df(spark, "raw_arrivals", [make_arrival_record(1)])),
    )
    plans = []

    def materialize_spy(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    for module in ("landfall.plans.departures", "landfall.sources.merge"):
        monkeypatch.setattr(f"{module}.materialize", materialize_spy)
    notice = (1, datetime(2016, 6, 1), 1, to_sas_date(2016, 1, 12))
    departures.merge_notices(
        warehouse, create_input_df(spark, "late_departures", [notice])
    )

    fragments_above_scan = [
        plan.split(".stays")[0] for plan in plans if ".stays" in plan
    ]
    operators_nearest_scan = [
        re.findall(r"Exchange|LeftSemi", fragment)[-1]
        for fragment in fragments_above_scan
    ]
    assert operators_nearest_scan == ["LeftSemi", "LeftSemi"]


def test_upsert_admissions_keeps_latest_batch_regardless_of_load_order(
    spark, warehouse
):
    original_df = create_input_df(
        spark,
        "raw_arrivals",
        [make_arrival_record(1), make_arrival_record(2), make_arrival_record(2, MARCH)],
    )
    earlier_df = create_input_df(
        spark,
        "resent_arrivals",
        [
            make_arrival_record(1, delivery_no=-1),
            make_arrival_record(3, delivery_no=-1),
        ],
    )
    later_df = create_input_df(
        spark,
        "resent_arrivals",
        [make_arrival_record(1, FEBRUARY, delivery_no=0, gender=None)],
    )
    for batch_df in (later_df, original_df, earlier_df, later_df):
        incremental.upsert_admissions(warehouse, batch_df)
    assert_same_rows(
        collect_table_rows(
            warehouse, incremental.ADMISSIONS, "admnum", "arrival_month", "gender"
        ),
        [(1, 2, None), (2, 3, "F"), (3, 1, "F")],
    )


def test_latest_received_notice_takes_precedence_across_merges(spark, warehouse):
    def make_notice(notice_id, received_day, admnum, departure_date):
        return (notice_id, datetime(2016, 6, received_day), admnum, departure_date)

    entries_df = to_entries(
        create_input_df(
            spark,
            "raw_arrivals",
            [make_arrival_record(1, depdate=None), make_arrival_record(1, MARCH)],
        )
    )
    latest = make_notice(1, 9, 1, to_sas_date(2016, 1, 12))
    earlier = make_notice(2, 5, 1, to_sas_date(2016, 1, 30))
    unmatched = [
        make_notice(3, 1, 1, to_sas_date(2015, 1, 1)),
        make_notice(4, 1, 8, 20500),
        make_notice(5, 1, None, None),
    ]
    for notices in ([latest, *unmatched, *unmatched], [earlier, *unmatched]):
        departures.insert_new_stays(warehouse, entries_df)
        departures.merge_notices(
            warehouse, create_input_df(spark, "late_departures", notices)
        )

    stays = collect_table_rows(
        warehouse, departures.STAYS, "arrival_month", "length_of_stay", "notice_id"
    )
    assert_same_rows(stays, [(1, 2, 1), (3, 5, None)])
    assert_same_rows(
        collect_table_rows(warehouse, departures.UNMATCHED_NOTICES, "notice_id"),
        [[3], [4], [5]],
    )


def test_quarantine_load_routes_each_record_once_and_overwrites_both_tables(
    spark, warehouse
):
    quarantine.load_with_quarantine(
        warehouse,
        create_input_df(
            spark,
            "raw_arrivals",
            [make_arrival_record(1, MARCH), make_arrival_record(0)],
        ),
    )
    accepted = make_arrival_record(5.5)
    duplicate = make_arrival_record(5.9, gender="m", i94bir=-1.0, occup="long " * 1000)
    arrivals_df = create_input_df(spark, "raw_arrivals", [accepted, duplicate])
    quarantine.load_with_quarantine(warehouse, arrivals_df)

    assert collect_table_rows(
        warehouse, quarantine.ACCEPTED_ENTRIES, "admnum", "arrival_month"
    ) == [(5, 1)]
    assert warehouse.read(quarantine.QUARANTINED_RECORDS).collect() == [
        (*arrivals_df.collect()[1], "repeat", accepted["src_pos"])
    ]


def test_export_drops_partitions_missing_from_source(spark, warehouse):
    code_lists = {
        name: create_input_df(spark, name, golden.SHARED_TABLES[name])
        for name in CODE_LIST_SCHEMAS
    }
    for records in (
        [make_arrival_record(1, MARCH)],
        [make_arrival_record(2), make_arrival_record(3, arrdate=None)],
    ):
        export_entries(
            warehouse,
            to_entries(create_input_df(spark, "raw_arrivals", records)),
            code_lists,
        )
    assert warehouse.partitions(LABELLED_ENTRIES) == {JANUARY, (-9999, -9999)}
    assert_same_rows(
        collect_table_rows(warehouse, LABELLED_ENTRIES, "admnum"), [[2], [3]]
    )


def test_revisions_rewrite_only_affected_year_and_keep_latest_valid_line(
    spark, warehouse
):
    history = [
        make_temperature_reading("2015-01-01", 4.0),
        make_temperature_reading("2016-01-01", 1.0),
        make_temperature_reading("2016-01-01", 2.0),
    ]
    # The malformed lines are synthetic test data.
    newer_lines = [
        (10, "b.csv", "header"),
        (11, "b.csv", "2016-01-01,8,,Ash,France,45.00N,2.00E"),
        (12, "b.csv", "2016-01-01,warm,,Ash,France,45.00N,2.00E"),
        (13, "b.csv", "2016-01-01,9,,,France,45.00N,2.00E"),
        (14, "b.csv", ""),
    ]
    older_lines = [
        (1, "a.csv", "header"),
        (2, "a.csv", "2016-01-01,7,,Ash,France,45.00N,2.00E"),
    ]
    table = temperature_files.REVISED_HISTORY

    temperature_files.seed_history(
        warehouse, create_input_df(spark, "city_temperatures", history)
    )
    prior_year_files = list_data_files(warehouse, table, "year=2015")
    for lines in (newer_lines, older_lines, newer_lines):
        temperature_files.merge_revisions(
            warehouse, create_input_df(spark, "temperature_lines", lines)
        )

    assert_same_rows(
        collect_table_rows(warehouse, table, "averagetemperature"), [[4.0], [8.0]]
    )
    assert list_data_files(warehouse, table, "year=2015") == prior_year_files != set()
    assert warehouse.read(TEMP_SUMMARY).collect() == [("FRANCE", 6.0, 2.0)]
    assert_same_rows(
        collect_table_rows(
            warehouse, temperature_files.QUARANTINED_LINES, "line_pos", "defect"
        ),
        [(12, "bad_number"), (13, "empty_key_field"), (14, "wrong_field_count")],
    )


def test_migration_normalizes_code_formats_and_counts_duplicates(spark, warehouse):
    open_stay = (
        1,
        None,
        "F",
        "2.0",
        "nan",
        "582.0",
        "CA",
        "1.0",
        29,
        2,
        2016,
        *[-9999] * 4,
    )
    reformatted_duplicate = (
        1,
        None,
        "F",
        "2",
        None,
        "582",
        "CA",
        "1",
        29,
        2,
        2016,
        *[-9999] * 4,
    )
    negative_stay = (
        2,
        3.0,
        None,
        "1.0",
        "1.0",
        "1.0",
        None,
        "9.0",
        18,
        5,
        2027,
        1,
        1,
        2000,
        -9999,
    )
    migrate_fact(
        warehouse,
        spark.createDataFrame(
            [open_stay, reformatted_duplicate, negative_stay], FACT_SCHEMA
        ),
    )
    assert_same_rows(
        warehouse.read(MIGRATED_ENTRIES).collect(),
        [
            (1, None, "F", 2, None, 582, "CA", 1, date(2016, 2, 29), None, None, 2),
            (
                2,
                3.0,
                None,
                1,
                1,
                1,
                None,
                9,
                date(2027, 5, 18),
                date(2000, 1, 1),
                -9999,
                1,
            ),
        ],
    )
