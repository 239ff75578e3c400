from itertools import cycle, product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from landfall.model.entries import to_entries
from landfall.plans import dimensions, temperatures
from landfall.plans.arrivals import filter_by_extract_months
from landfall.schemas import CODE_LIST_SCHEMAS, LOADED_FIELDS_SCHEMA
from landfall.session import new_scratch_path, settings
from landfall.sources import delimited
from landfall.sources.inputs import read_input
from landfall.sources.tables import DIMENSIONS, FULL_TEMPERATURE_DATA, create_tables
from landfall.sources.warehouse import Warehouse
from tests.building import (
    FEBRUARY,
    INF,
    JANUARY,
    NAN,
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_arrow,
)
from tests.comparing import assert_same_rows

# All strings of up to three characters drawn from a set of CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    "".join(characters)
    for length in range(4)
    for characters in product(" \t\r\n\\\"';,#0é😀\ufeff\x00", repeat=length)
]


def test_code_list_csv_round_trip(spark):
    rows = [("code", "name"), *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)]
    path = new_scratch_path(spark)
    delimited.write_dimension_csv(create_input_df(spark, "port_codes", rows), path)
    actual_df = delimited.scan_dimension_csv(
        spark, path, CODE_LIST_SCHEMAS["port_codes"]
    )
    assert_same_rows(actual_df.collect(), rows)


def test_temperature_csv_round_trip(spark):
    numbers = cycle([None, NAN, INF, -INF, 0.1 + 0.2, -0.0, 5e-324, 1.7e308, 2e23])
    rows = [
        (text, n, n, None, text, None, text)
        for text, n in zip(EDGE_CASE_TEXTS, numbers)
    ]
    path = new_scratch_path(spark)
    delimited.write_temperature_csv(
        create_input_df(spark, "city_temperatures", rows), path
    )
    actual = delimited.scan_temperature_csv(spark, path, line_breaks=True).collect()
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))


def test_code_mapping_is_staged_with_standard_header_and_can_be_appended(warehouse):
    dimensions.reload_code_lists(warehouse, {"trip_reason_codes": {1: "Business"}})
    staging_dir = Path(
        urlparse(dimensions.staging_path(warehouse, "trip_reason_codes")).path
    )
    assert "code;name\n1;Business\n" in [
        file.read_text() for file in staging_dir.glob("part-*")
    ]

    dimensions.load_dimensions(warehouse, ["trip_reason_codes"], append=True)
    rows = warehouse.read(DIMENSIONS["trip_reason_codes"]).collect()
    assert [row.asDict() for row in rows] == [
        {"code": "1", "trip_reason": "Business"}
    ] * 2


# The malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "line", ["2000-01-01,warm,1,a,b,c,d", "2000-01-01,1", ",1,1,a,b,c,d,e"]
)
def test_malformed_line_fails_without_modifying_table(spark, warehouse, tmp_path, line):
    def reload_temperatures(text):
        (tmp_path / "city_temperatures.csv").write_text(
            f"Any,Header,Will,Do,As,It,Is\n{text}\n"
        )
        source_df = read_input(spark, str(tmp_path), "city_temperatures")
        temperatures.stage_temperatures(warehouse, source_df)
        temperatures.load_temperatures(warehouse)

    reload_temperatures("2000-01-01,1.5,0.5,Ash,France,45.00N,2.00E")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        reload_temperatures(line)
    assert warehouse.read(FULL_TEMPERATURE_DATA).collect() == [
        make_temperature_reading("2000-01-01", 1.5)
    ]


def test_temperatures_are_sorted_by_country_with_duplicates_split_across_files(
    spark, warehouse, as_if_large
):
    rows = [
        make_temperature_reading("2000-01-01", 1.0, country=name)
        for name in ["C", "A", "B", "B", "B"] * 200
    ]
    temperatures.stage_temperatures(
        warehouse, create_input_df(spark, "city_temperatures", rows)
    )
    temperatures.load_temperatures(warehouse)
    paths = sorted(warehouse.read(FULL_TEMPERATURE_DATA).inputFiles())
    countries_per_file = [
        pq.read_table(urlparse(path).path)["country"].to_pylist() for path in paths
    ]
    assert sum(countries_per_file, []) == sorted(row[4] for row in rows)
    assert max(map(len, countries_per_file)) < 400


def test_monthly_extracts_are_read_in_file_order(spark, tmp_path):
    def write_extract(path, records):
        path.parent.mkdir(parents=True, exist_ok=True)
        table = to_arrow("raw_arrivals", records).select(LOADED_FIELDS_SCHEMA.names)
        pq.write_table(
            table.append_column("unused", table["gender"]), path, row_group_size=2
        )

    input_dir = tmp_path / "in put+%20é"
    extracts_dir = input_dir / "extracts"
    write_extract(
        extracts_dir / JANUARY.extract_file,
        [make_arrival_record(n % 3 + 1, i94bir=n) for n in range(9)],
    )
    for part in (2, 0, 1):
        write_extract(
            extracts_dir / FEBRUARY.extract_file / f"part-{part}",
            [make_arrival_record(1, FEBRUARY, i94bir=part)],
        )

    arrivals_df = read_input(spark, str(input_dir), "raw_arrivals")
    assert arrivals_df.select("src_pos").dropna().distinct().count() == 12
    deduplicated_rows = (
        to_entries(arrivals_df).select("extract_file", "admnum", "i94bir").collect()
    )
    january_rows = [(JANUARY.extract_file, n + 1, float(n)) for n in range(3)]
    assert_same_rows(
        deduplicated_rows, [*january_rows, (FEBRUARY.extract_file, 1, 0.0)]
    )

    # A deliberately corrupt extract verifies that files for other months are not opened.
    (extracts_dir / "i94_mar16_sub.parquet").write_text("not Parquet")
    assert (
        len(
            filter_by_extract_months(
                read_input(spark, str(input_dir), "raw_arrivals"), [JANUARY]
            ).collect()
        )
        == 9
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {n}" for n in range(60)],
        "b.csv": ["header", *[""] * 200, "end"],
    }
    (tmp_path / "temperature_files").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "temperature_files" / name).write_text("\n".join(lines))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        rows = (
            read_input(spark, str(tmp_path), "temperature_lines")
            .orderBy("line_pos")
            .collect()
        )
    assert len({row.line_pos for row in rows}) == len(rows)
    expected = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    assert [(row.file_name, row.line_text) for row in rows] == expected


def test_create_tables_rejects_schema_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    create_tables(warehouse)
    with pytest.raises(ValueError, match="another prefix"):
        create_tables(Warehouse(spark, str(tmp_path), warehouse.prefix))


def test_warehouse_path_supports_special_characters(spark, warehouse, tmp_path):
    special_path_warehouse = Warehouse(
        spark, str(tmp_path / "it's 100% é"), warehouse.prefix
    )
    dimensions.reload_code_lists(
        special_path_warehouse, {"state_codes": {"CA": "Calla"}}
    )
    assert special_path_warehouse.read(DIMENSIONS["state_codes"]).collect() == [
        ("CA", "Calla")
    ]
