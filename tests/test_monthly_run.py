from datetime import date

import pytest

from landfall.periods import Month
from landfall.plans import backfill as backfills
from landfall.plans import queries
from landfall.plans.arrivals import (
    REJECTED_BATCHES,
    load_entries,
    stage_arrivals,
    read_staged_entries,
)
from landfall.plans.monthly import refresh_month
from landfall.quality.checks import QualityError
from landfall.reports.custom import publish_analysis
from landfall.reports.publishing import STATE_TRIP_REASONS, read_published_digest
from landfall.session import settings
from landfall.sources.tables import CORE_TABLES, TEMP_SUMMARY, US_ENTRIES
from landfall.sources.warehouse import Warehouse
from tests import golden
from tests.building import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    create_input_df,
    make_arrival_record,
    list_data_files,
    write_inputs,
)
from tests.comparing import run_sql, assert_same_rows

MID_JANUARY = date(2016, 1, 15)


def write_monthly_inputs(data_dir, records, **overrides):
    return write_inputs(
        data_dir, raw_arrivals=records, **{**golden.SHARED_TABLES, **overrides}
    )


def collect_warehouse_rows(warehouse):
    tables = [
        *map(warehouse.read, CORE_TABLES.values()),
        read_published_digest(warehouse),
    ]
    return [row for table in tables for row in table.collect()]


def published(warehouse, report_name):
    return warehouse.spark.table(f"{warehouse.prefix}outputs.{report_name}").collect()


def test_refresh_month_matches_golden_data_and_is_idempotent(warehouse, tmp_path):
    data_dir = write_monthly_inputs(
        tmp_path, [*golden.january(), make_arrival_record(1, FEBRUARY)]
    )
    refresh_month(warehouse, data_dir, MID_JANUARY)

    stays = warehouse.read(US_ENTRIES).orderBy("admnum").collect()
    assert [row.length_of_stay for row in stays] == [10, 5, 0, -9999, -2, 50, 3, 4]
    assert_same_rows(warehouse.read(TEMP_SUMMARY).collect(), golden.EXPECTED_SUMMARY)
    for name, rows in golden.EXPECTED_REPORTS.items():
        assert_same_rows(published(warehouse, f"jan2016_{name}"), rows)

    rows_before = collect_warehouse_rows(warehouse)
    refresh_month(warehouse, data_dir, date(2016, 1, 31))
    assert_same_rows(collect_warehouse_rows(warehouse), rows_before)


def test_empty_report_overwrites_only_refreshed_month(warehouse, tmp_path):
    backfills.backfill(
        warehouse,
        write_monthly_inputs(
            tmp_path / "first",
            [make_arrival_record(1), make_arrival_record(1, FEBRUARY)],
        ),
    )
    refresh_month(
        warehouse,
        write_monthly_inputs(
            tmp_path / "second", [make_arrival_record(1, depdate=None)]
        ),
        MID_JANUARY,
    )
    assert published(warehouse, "jan2016_length_of_stay") == []
    assert published(warehouse, "feb2016_length_of_stay") == [("FRANCE", 5)]


@pytest.mark.parametrize(
    "records, changes, message",
    [
        ([make_arrival_record(1, FEBRUARY)], {}, "absent"),
        (golden.january(4, arrdate=20485), {}, "date_mismatches"),
        (
            golden.january(),
            {"port_codes": [], "city_temperatures": []},
            "port_codes.*temp_summary",
        ),
    ],
)
def test_failed_quality_check_blocks_publishing(
    warehouse, tmp_path, records, changes, message
):
    with pytest.raises(QualityError, match=message):
        refresh_month(
            warehouse, write_monthly_inputs(tmp_path, records, **changes), MID_JANUARY
        )
    assert read_published_digest(warehouse).isEmpty()


@pytest.mark.parametrize(
    "records, failed",
    [
        ([make_arrival_record(0)], "distinct_years,distinct_months"),
        (
            golden.january(4, i94mon=2),
            "distinct_months,date_mismatches,name_mismatches",
        ),
        (golden.january(4, arrdate=None), "date_mismatches"),
        (golden.january(4, admnum=NAN), "missing_fields"),
        (golden.january(2, i94yr=None), "missing_fields"),
        (
            [make_arrival_record(1, FEBRUARY, extract_file=JANUARY.extract_file)],
            "name_mismatches",
        ),
    ],
)
def test_invalid_extract_does_not_overwrite_staged_month(
    spark, warehouse, records, failed
):
    stage_arrivals(
        warehouse, create_input_df(spark, "raw_arrivals", [make_arrival_record(42)])
    )
    assert not stage_arrivals(
        warehouse, create_input_df(spark, "raw_arrivals", records)
    )
    assert warehouse.read(REJECTED_BATCHES).collect() == [
        (JANUARY.extract_file, None, failed)
    ]
    assert [
        row.admnum for row in read_staged_entries(warehouse, [JANUARY]).collect()
    ] == [42]


@pytest.mark.parametrize("row", [2, 3])
def test_staging_ignores_date_mismatch_on_dropped_record(spark, warehouse, row):
    records_df = create_input_df(
        spark, "raw_arrivals", golden.january(row, arrdate=20485)
    )
    assert list(stage_arrivals(warehouse, records_df)) == [JANUARY]


def test_staging_avoids_small_files(spark, warehouse, as_if_large):
    months = JANUARY.through(Month(2016, 12))
    records_df = create_input_df(
        spark,
        "raw_arrivals",
        [make_arrival_record(n, m) for m in months for n in range(1, 99)],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        stage_arrivals(warehouse, records_df)
    assert len(read_staged_entries(warehouse, months).inputFiles()) == 12
    assert read_staged_entries(warehouse, months).count() == records_df.count()


def test_load_overwrites_or_appends_to_target_partitions_only(spark, warehouse):
    months = stage_arrivals(
        warehouse,
        create_input_df(
            spark,
            "raw_arrivals",
            [make_arrival_record(1), make_arrival_record(1, MARCH)],
        ),
    )
    load_entries(warehouse, months)
    march_files = list_data_files(warehouse, US_ENTRIES, "arrival_month=3")

    load_entries(warehouse, [JANUARY])
    assert warehouse.read(US_ENTRIES).count() == 2
    load_entries(warehouse, [JANUARY], append=True)
    assert warehouse.read(US_ENTRIES).count() == 3
    assert (
        list_data_files(warehouse, US_ENTRIES, "arrival_month=3")
        == march_files
        != set()
    )


@pytest.fixture
def quarter(tmp_path):
    misnamed = make_arrival_record(9, extract_file="extra.parquet")
    return write_monthly_inputs(
        tmp_path,
        [
            *golden.january(),
            make_arrival_record(1, FEBRUARY),
            make_arrival_record(1, MARCH),
            misnamed,
        ],
    )


def test_range_backfill_matches_individual_monthly_runs(spark, warehouse, quarter):
    assert backfills.backfill(warehouse, quarter, JANUARY.through(FEBRUARY)) == [
        JANUARY,
        FEBRUARY,
    ]
    monthly_warehouse = Warehouse.scratch(spark)
    for month in (FEBRUARY, JANUARY):
        refresh_month(monthly_warehouse, quarter, date(*month, 1))
    assert_same_rows(
        collect_warehouse_rows(warehouse), collect_warehouse_rows(monthly_warehouse)
    )


def test_interrupted_backfill_resumes_from_persisted_files(spark, warehouse, quarter):
    def interrupt_at_february(loaded, remaining):
        if FEBRUARY in loaded:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        backfills.backfill(
            warehouse, quarter, months_per_wave=1, after_load=interrupt_at_february
        )
    tables = (US_ENTRIES, STATE_TRIP_REASONS.table)
    files_before = [list_data_files(warehouse, table) for table in tables]

    reopened = Warehouse(spark, warehouse.root, prefix=warehouse.prefix + "again_")
    assert backfills.backfill(reopened, quarter, resume=True) == [FEBRUARY, MARCH]
    assert all(
        files < list_data_files(reopened, table)
        for files, table in zip(files_before, tables)
    )
    assert_same_rows(
        backfills.reconcile(reopened).collect(),
        [
            (JANUARY.extract_file, "published", 8, 7, 1),
            (FEBRUARY.extract_file, "published", 1, 1, 2),
            (MARCH.extract_file, "published", 1, 1, 2),
            ("extra.parquet", "rejected", 0, 0, 1),
        ],
    )

    uninterrupted = Warehouse.scratch(spark)
    backfills.backfill(uninterrupted, quarter)
    assert_same_rows(
        collect_warehouse_rows(reopened), collect_warehouse_rows(uninterrupted)
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_simulated_restart_publishes_or_rejects_every_extract(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.resume_stopped_backfill(spark, data_dir).collect()
    expected = run_sql(
        data_dir,
        """SELECT extract_file, if(sound, 'published', 'rejected'), count(admnum), count(i94visa)
        FROM batches LEFT JOIN sound_entries USING (extract_file)
        WHERE batches.delivery_no IS NULL GROUP BY ALL""",
    )
    assert_same_rows([row[:-1] for row in result], expected)
    assert {row.settled_in_run for row in result if row.status == "published"} == {1, 2}


@pytest.mark.parametrize(
    "records",
    [[make_arrival_record(1)], [make_arrival_record(0)]],
    ids=["sound", "unsound"],
)
def test_backfill_fails_on_empty_lookup_table(warehouse, tmp_path, records):
    with pytest.raises(QualityError, match="state_codes"):
        backfills.backfill(
            warehouse, write_monthly_inputs(tmp_path, records, state_codes=[])
        )
    assert read_published_digest(warehouse).isEmpty()


def test_custom_report_is_replaced_on_success_and_preserved_on_error(spark, warehouse):
    months = stage_arrivals(
        warehouse,
        create_input_df(
            spark,
            "raw_arrivals",
            [make_arrival_record(1), make_arrival_record(2, MARCH)],
        ),
    )
    load_entries(warehouse, months)
    query = "SELECT admnum FROM {entries} WHERE arrival_year = :year AND arrival_month = :month"

    table = publish_analysis(warehouse, "mine", date(2016, 3, 9), query)
    assert table.endswith("outputs.mar2016_mine")
    with pytest.raises(FileExistsError):
        publish_analysis(
            warehouse, "mine", date(2016, 3, 1), "SELECT 0 AS n", replace=False
        )
    with pytest.raises(Exception, match="broken"):
        publish_analysis(
            warehouse, "mine", date(2016, 3, 1), "SELECT 1 + raise_error('broken')"
        )
    assert spark.table(table).collect() == [(2,)]

    publish_analysis(warehouse, "mine", date(2016, 3, 1), "SELECT 'new' AS text")
    assert spark.table(table).collect() == [("new",)]
    with pytest.raises(ValueError):
        publish_analysis(warehouse, "../mine", date(2016, 3, 1), query)
