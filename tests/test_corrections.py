"""Tests for corrections, reruns, legacy table adoption and custom SQL on an existing warehouse."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import concat, raise_error

from landfall.plans import restatement
from landfall.plans.backfill import backfill
from landfall.plans.deliveries import read_entries_with_delivery
from landfall.plans.dimensions import reload_code_lists
from landfall.plans.monthly import load_shared_tables, refresh_month
from landfall.plans.takeover import digest_with_origin, take_over
from landfall.plans.temperatures import rebuild_summary
from landfall.quality.query_checks import QueryCheck, run_query_checks
from landfall.reports.custom import publish_analysis
from landfall.reports.publishing import STATE_TRIP_REASONS, read_published_digest
from landfall.reports.statements import resolve_table
from landfall.schemas import FACT_SCHEMA
from landfall.sources.tables import DIMENSIONS, TEMP_SUMMARY, US_ENTRIES
from landfall.sources.warehouse import Warehouse
from tests import golden
from tests.building import (
    FEBRUARY,
    MARCH,
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
    list_data_files,
    write_inputs,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    records = [make_arrival_record(1), make_arrival_record(2, FEBRUARY)]
    return write_inputs(tmp_path, raw_arrivals=records, **golden.SHARED_TABLES)


def restate(warehouse, deliveries=(), notices=(), lines=()):
    tables = {
        "resent_arrivals": deliveries,
        "late_departures": notices,
        "temperature_lines": lines,
    }
    input_dfs = (
        create_input_df(warehouse.spark, name, rows) for name, rows in tables.items()
    )
    return restatement.restate_reports(warehouse, *input_dfs)


def test_reruns_preserve_applied_deliveries_and_revisions(warehouse, folder):
    backfill(warehouse, folder)
    lines = [
        (1, "a.csv", "header"),
        (2, "a.csv", "2000-01-01,30,,Ash,Japan,45.00N,2.00E"),
    ]
    restate(warehouse, [make_arrival_record(7, delivery_no=3, i94res=209)], lines=lines)
    reports = read_published_digest(warehouse).collect()
    assert ("jan2016_freqs_and_mean_temps", "JAPAN", None, 1, 30, 0) in reports

    refresh_month(warehouse, folder, date(2016, 1, 1))
    assert len(backfill(warehouse, folder)) == 2
    stored_entries = read_entries_with_delivery(warehouse).select(
        "admnum", "delivery_no"
    )
    assert_same_rows(stored_entries.collect(), [(7, 3), (2, None)])
    assert_same_rows(read_published_digest(warehouse).collect(), reports)


def test_only_new_corrections_create_report_versions(warehouse, folder):
    backfill(warehouse, folder)
    original_files = list_data_files(warehouse, STATE_TRIP_REASONS.table)
    resent_arrivals = [make_arrival_record(3, MARCH, delivery_no=1)]
    first_notices, second_notices = (
        [(n, datetime(2016, 6, n), 1, to_sas_date(2016, 1, 10 + n))] for n in (1, 2)
    )

    assert len(restate(warehouse, resent_arrivals, first_notices)) == 5
    assert restate(warehouse, resent_arrivals, first_notices) == []
    assert restate(warehouse, notices=second_notices) == ["jan2016_length_of_stay"]

    stay_reports = warehouse.read(restatement.REPORT_EDITIONS).filter(
        "report LIKE '%stay'"
    )
    assert_same_rows(
        stay_reports.selectExpr("left(report, 3)", "edition", "measure").collect(),
        [
            ("jan", 1, 5.0),
            ("jan", 2, 1.0),
            ("jan", 3, 2.0),
            ("feb", 1, 5.0),
            ("mar", 2, 5.0),
        ],
    )
    assert original_files < list_data_files(warehouse, STATE_TRIP_REASONS.table)


def test_failed_rebuild_preserves_existing_summary(spark, warehouse):
    history = create_input_df(
        spark, "city_temperatures", [make_temperature_reading(None, 10.0)]
    ).repartition(2)
    rebuild_summary(warehouse, history)
    with pytest.raises(Exception, match="made up"):
        failing_col = concat("country", raise_error("failure made up for the test"))
        rebuild_summary(warehouse, history.withColumn("country", failing_col))
    assert warehouse.read(TEMP_SUMMARY).collect() == [("FRANCE", 10.0, 0.0)]


def test_take_over_normalizes_codes_in_reports_without_rewriting_files(
    spark, warehouse, folder
):
    def make_fact_row(admnum, visa, residence, mode):
        return (
            admnum,
            30.0,
            "F",
            visa,
            residence,
            residence,
            "CA",
            mode,
            1,
            1,
            2016,
            5,
            1,
            2016,
            4,
        )

    legacy_rows = [
        make_fact_row(1, "2.0", "111.0", "1.0"),
        make_fact_row(2, "2", "111", "1"),
        make_fact_row(3, "nan", "nan", "nan"),
    ]
    warehouse.overwrite(US_ENTRIES, spark.createDataFrame(legacy_rows, FACT_SCHEMA))
    for name, table in DIMENSIONS.items():
        warehouse.overwrite(
            table, create_input_df(spark, name, golden.SHARED_TABLES[name] * 6)
        )
    legacy_files = list_data_files(warehouse, US_ENTRIES)

    take_over(warehouse, folder)
    files_after_first_run = list_data_files(warehouse, US_ENTRIES)
    take_over(warehouse, folder)
    assert (
        legacy_files < files_after_first_run == list_data_files(warehouse, US_ENTRIES)
    )
    rows = digest_with_origin(warehouse).collect()
    assert sum(not row.inherited for row in rows) == 4
    assert_same_rows(
        [(row.label, row.measure) for row in rows if row.inherited],
        [
            ("Air", 30.0),
            ("FRANCE", 4.0),
            (None, 4.0),
            ("CALIFORNIA", 2.0),
            ("FRANCE", 2.0),
        ],
    )
    assert resolve_table(warehouse, "feb2016_length_of_stay").collect() == [
        ("FRANCE", 5)
    ]


def test_custom_sql_and_checks_resolve_tables_in_reopened_warehouse(
    spark, warehouse, folder
):
    load_shared_tables(warehouse, folder)
    reload_code_lists(warehouse, {"region_codes": {111: "Old"}})
    reload_code_lists(warehouse, {"region_codes": {111: "West; far ", 20: "East"}})

    reopened = Warehouse(spark, warehouse.root, warehouse.prefix + "again_")
    sql = f"""
        SELECT '{{entries}}' AS text, region_name, mean_temp
        FROM {reopened.prefix}immigration.country_codes -- the analyst's {{comment}}
        JOIN {{region_codes}} USING (code) JOIN {{temperature.temp_summary}} USING (country_name)
        WHERE code RLIKE '^1{{3}}$' AND :month = 1
    """
    table_name = publish_analysis(reopened, "regions", date(2016, 1, 1), sql)
    assert spark.table(table_name).collect() == [("{entries}", "West; far ", 12.0)]

    checks = [
        QueryCheck("number", "SELECT 10, * FROM {table}", "observed > 9"),
        QueryCheck("text", "SELECT '10' FROM {table}", "observed > '9'"),
        QueryCheck(
            "date",
            "SELECT date(dt) FROM {full_temperature_data}",
            "year(observed) = 2000",
        ),
        QueryCheck("none", "SELECT true FROM {table} WHERE mean_temp < 0", "observed"),
    ]
    results = run_query_checks(reopened, ["jan2016_regions"], checks).collect()
    expected = [("10", True), ("10", False), ("2000-01-01", True), (None, False)]
    assert [row[2:] for row in results] == expected
    with pytest.raises(LookupError):
        resolve_table(reopened, "nothing")
