"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from landfall.catalog import all_queries
from landfall.model.entries import to_entries
from landfall.plans import incremental
from landfall.plans.arrivals import (
    load_entries,
    filter_by_extract_months,
    stage_arrivals,
)
from landfall.reports import monthly
from landfall.session import settings
from landfall.sources.inputs import read_input
from landfall.sources.tables import US_ENTRIES
from tests.building import JANUARY, MARCH, create_input_df, make_arrival_record
from tests.comparing import get_query_plan

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def test_entries_are_partially_deduplicated_before_single_shuffle(spark, tiny_dir):
    plan = get_query_plan(to_entries(read_input(spark, tiny_dir, "raw_arrivals")))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name, fields",
    [
        ("avg_age", {"i94mode", "i94bir", "gender", "arrdate"}),
        ("origin_residence_flows", {"i94cit", "i94res"}),
        ("overstay_rates", {"arrdate", "depdate", "dtaddto", "visatype"}),
    ],
)
def test_query_scans_once_with_column_pruning(spark, tiny_dir, name, fields):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(QUERIES[name](spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == {
        "src_pos",
        "extract_file",
        "admnum",
        *fields,
    }


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stay_percentiles", 3),
        ("approx_temperature_quantiles", 1),
    ],
)
def test_query_avoids_redundant_shuffles(spark, tiny_dir, name, shuffles):
    assert get_query_plan(QUERIES[name](spark, tiny_dir)).count("Exchange") == shuffles


def test_non_empty_check_deduplicates_entries_once(spark, tiny_dir):
    plan = get_query_plan(QUERIES["check_tables_non_empty"](spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning(admnum") == 1


def test_extract_filter_is_pushed_down(spark, tiny_dir):
    records_df = filter_by_extract_months(
        read_input(spark, tiny_dir, "raw_arrivals"), [JANUARY]
    )
    assert re.search(
        r"PushedFilters: .*extract_file,i94_jan16",
        get_query_plan(to_entries(records_df)),
    )


def test_daily_load_pushes_down_filing_date_filter(
    spark, warehouse, tiny_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        incremental, "merge_records", lambda _, df: plans.append(get_query_plan(df))
    )
    for day in (1, 2):
        records_df = read_input(spark, tiny_dir, "raw_arrivals")
        incremental.load_day(warehouse, records_df, date(2016, 7, day))
    assert "GreaterThan(dtadfile,20160701)" in plans[1]
    assert "LessThanOrEqual(dtadfile,20160702)" in plans[1]


def test_report_prunes_partitions_and_joins_labels_after_aggregation(
    spark, warehouse, tiny_dir
):
    records_df = create_input_df(
        spark, "raw_arrivals", [make_arrival_record(1), make_arrival_record(1, MARCH)]
    )
    load_entries(warehouse, stage_arrivals(warehouse, records_df))
    fact_df = warehouse.read(US_ENTRIES).filter(US_ENTRIES.within([MARCH]))
    assert ["arrival_month=3" in file for file in fact_df.inputFiles()] == [True]

    plan = get_query_plan(
        monthly.length_of_stay(fact_df, read_input(spark, tiny_dir, "country_codes"))
    )
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")
