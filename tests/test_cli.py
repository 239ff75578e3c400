from datetime import datetime

import pytest

from landfall.catalog import all_queries
from landfall.cli import main
from landfall.sources.tables import US_ENTRIES
from tests import golden
from tests.building import FEBRUARY, create_input_df, make_arrival_record, write_inputs


@pytest.fixture
def folder(tmp_path):
    return write_inputs(
        tmp_path / "input",
        raw_arrivals=[*golden.january(), make_arrival_record(1, FEBRUARY)],
        resent_arrivals=[make_arrival_record(2, FEBRUARY, delivery_no=1, i94res=209)],
        late_departures=[(1, datetime(2016, 6, 1), 55000000004, 20470)],
        temperature_lines=[
            (1, "a.csv", "header"),
            (2, "a.csv", "2017-01-01,1,,Ash,France,1N,1E"),
        ],
        **golden.SHARED_TABLES,
    )


@pytest.fixture
def run(warehouse):
    return lambda *args: main(
        [*args, "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    )


def table(warehouse, name):
    warehouse.spark.catalog.refreshTable(warehouse.prefix + name)
    return warehouse.spark.table(warehouse.prefix + name).collect()


def test_monthly_workflow_from_initial_load_to_correction(
    run, warehouse, folder, tmp_path
):
    assert run("check") == 1
    assert run("refresh", "--input-dir", folder, "--run-date", "2016-03-01") == 1
    assert run("backfill", "--input-dir", folder, "--months", "2016-02", "2016-12") == 0
    assert table(warehouse, "outputs.feb2016_length_of_stay") == [("FRANCE", 5)]
    assert run("check") == 0
    age_check_args = ("--check", "young", "max(i94bir)", "observed < 18")
    assert run("check", "--tables", "us_entries", *age_check_args) == 1
    label_check_args = (
        "--query",
        "labelled",
        "SELECT country_name FROM {table}",
        "observed = 'FRANCE'",
    )
    assert run("check", "--tables", "feb2016_length_of_stay", *label_check_args) == 0
    assert run("audit-reports") == 0

    assert run("apply-deliveries", "--input-dir", folder) == 0
    assert table(warehouse, "outputs.feb2016_length_of_stay") == [("JAPAN", 5)]

    (tmp_path / "mine.sql").write_text(
        "SELECT admnum FROM {entries} WHERE arrival_month = :month"
    )
    report_args = (
        "--name",
        "mine",
        "--run-date",
        "2016-02-01",
        "--sql-file",
        str(tmp_path / "mine.sql"),
    )
    assert run("analyze", *report_args) == 0
    assert table(warehouse, "outputs.feb2016_mine") == [(2,)]

    assert (
        run(
            "migrate", "--legacy", warehouse.path(US_ENTRIES.namespace, US_ENTRIES.name)
        )
        == 0
    )
    assert len(table(warehouse, "immigration.migrated_entries")) == 1
    assert run("homogenize") == 0
    assert len(table(warehouse, "temperature.homogenized_series")) == 5


@pytest.mark.parametrize(
    "command, written, rows",
    [
        ("load-shared", "temperature.temp_summary", 5),
        ("load-day --run-date 2016-01-31", "immigration.running_entries", 8),
        ("upsert-admissions", "immigration.admissions", 10),
        ("merge-departures", "immigration.stays", 9),
        ("quarantine", "immigration.quarantined_records", 2),
        ("load-temperature-files", "temperature.file_readings", 1),
        ("merge-revisions", "temperature.revised_history", 9),
        ("export", "outputs.labelled_entries", 9),
    ],
)
def test_command_populates_target_table(run, warehouse, folder, command, written, rows):
    assert run(*command.split(), "--input-dir", folder) == 0
    assert len(table(warehouse, written)) == rows


def test_stream_processes_available_data_and_terminates(
    spark, run, warehouse, tmp_path
):
    create_input_df(spark, "raw_arrivals", golden.january()).write.parquet(
        str(tmp_path / "landing")
    )
    assert (
        run("stream", "--job", "entries", "--landing", str(tmp_path / "landing")) == 0
    )
    assert len(table(warehouse, "immigration.running_entries")) == 8


def test_lists_queries_and_writes_query_output(spark, folder, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "--name",
            "cleaning_audit",
            "--input-dir",
            folder,
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).count() == 2
