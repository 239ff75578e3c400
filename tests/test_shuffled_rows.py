"""Test that joins avoid a full-table shuffle when the key set is too large to broadcast."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import struct

from landfall.operators import joins
from landfall.plans import departures, incremental, quarantine, temperature_files
from landfall.plans.deliveries import apply_deliveries
from landfall.session import settings
from landfall.sources.tables import US_ENTRIES
from tests.building import (
    MARCH,
    NAN,
    create_input_df,
    make_temperature_reading,
    make_arrival_record,
    to_sas_date,
)
from tests.comparing import assert_same_rows, get_query_plan


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256"}):
        yield


@pytest.fixture
def shuffled(monkeypatch):
    """Record the left-side row count of each salted (shuffle) join."""
    row_counts, original_join = [], joins.salted_join

    def salted_join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    monkeypatch.setattr("landfall.sources.merge.salted_join", salted_join_spy)
    return row_counts


def test_quarantine_joins_only_candidate_duplicates(spark, warehouse, shuffled):
    originals = [make_arrival_record(admnum) for admnum in range(1, 2001)]
    duplicates = [make_arrival_record(admnum) for admnum in range(1, 51)]
    zero_key = make_arrival_record(0)
    null_key = make_arrival_record(None)
    records_df = create_input_df(
        spark, "raw_arrivals", [*originals, *duplicates, zero_key, null_key]
    )
    quarantine.load_with_quarantine(warehouse, records_df)

    quarantined_df = warehouse.read(quarantine.QUARANTINED_RECORDS)
    assert_same_rows(
        quarantined_df.select("src_pos", "reason", "first_pos").collect(),
        [
            (duplicate["src_pos"], "repeat", original["src_pos"])
            for duplicate, original in zip(duplicates, originals)
        ]
        + [
            (zero_key["src_pos"], "zero_key", None),
            (null_key["src_pos"], "missing_field", None),
        ],
    )
    accepted = warehouse.read(quarantine.ACCEPTED_ENTRIES).collect()
    assert sorted(row.admnum for row in accepted) == list(range(1, 2001))
    assert 100 <= sum(shuffled) < 200


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("size", [40, 900, 1500])
def test_sparse_lookup_matches_plain_join_at_any_bloom_filter_saturation(
    spark, how, size
):
    df = spark.range(4000).selectExpr(
        "int(nullif(id % 3500, 6)) AS key", "id % 2 AS kind"
    )
    lookup_df = spark.range(size).selectExpr("nullif(id * 2, 4) AS key", "id AS value")
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, sparse=True)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "key", how).collect())


def test_bloom_filter_respects_join_key_equality(spark):
    def make_keys_df(*values):
        values_df = spark.createDataFrame(
            [(value,) for value in values], "value double"
        )
        return values_df.select(struct("value").alias("key"))

    df = make_keys_df(-0.0, NAN, None, 7.0)
    assert [
        part.count()
        for part in joins.split_by_bloom_filter(df, make_keys_df(0.0, -NAN, None))
    ] == [3, 1]
    assert [
        part.count() for part in joins.split_by_bloom_filter(df, make_keys_df())
    ] == [0, 4]


def test_prefilter_reduces_rows_when_keys_exceed_broadcast_threshold(spark):
    filtered_ids = {
        row.id
        for row in joins.prefilter_by_keys(spark.range(2000), spark.range(50)).collect()
    }
    assert filtered_ids >= set(range(50))
    assert len(filtered_ids) < 150


def test_departure_updates_avoid_shuffling_unaffected_entries(
    spark, warehouse, shuffled
):
    apply_deliveries(
        warehouse,
        create_input_df(
            spark, "raw_arrivals", [make_arrival_record(n) for n in range(1, 2001)]
        ),
    )
    notices = [
        (n, datetime(2016, 6, 1), n, to_sas_date(2016, 1, 12)) for n in range(1, 51)
    ]
    departures.update_fact_departures(
        warehouse, create_input_df(spark, "late_departures", notices)
    )

    stays = warehouse.read(US_ENTRIES).select("admnum", "length_of_stay").collect()
    assert sorted(stays) == [(n, 2 if n <= 50 else 5) for n in range(1, 2001)]
    assert 50 <= max(shuffled) < 150


def test_revisions_avoid_shuffling_unaffected_readings(spark, warehouse, shuffled):
    readings = [
        make_temperature_reading("2016-01-01", 1.0, f"Ash{n}") for n in range(1000)
    ] * 2
    history_df = create_input_df(spark, "city_temperatures", readings)
    lines = [
        (n, "a.csv", f"2016-01-01,8,0.5,Ash{n},France,45.00N,2.00E") for n in range(50)
    ]
    temperature_files.seed_history(warehouse, history_df)
    temperature_files.merge_revisions(
        warehouse,
        create_input_df(spark, "temperature_lines", [(-1, "a.csv", "header"), *lines]),
    )

    expected = [
        make_temperature_reading("2016-01-01", 8.0, f"Ash{n}") for n in range(50)
    ] + readings[50:1000] * 2
    merged_df = warehouse.read(temperature_files.REVISED_HISTORY).select(
        history_df.columns
    )
    assert_same_rows(merged_df.collect(), expected)
    assert_same_rows(
        temperature_files.with_revisions(warehouse, history_df).collect(), expected
    )
    assert 100 <= max(shuffled) < 200


@pytest.fixture
def offer_plans(monkeypatch):
    """Record the query plan of the source DataFrame in each admissions upsert."""
    plans, original_upsert = [], incremental.upsert

    def upsert_spy(warehouse, table, source_df, *args):
        plans.append(get_query_plan(source_df))
        original_upsert(warehouse, table, source_df, *args)

    monkeypatch.setattr(incremental, "upsert", upsert_spy)
    return plans


def test_admissions_are_deduplicated_in_one_shuffle(
    spark, warehouse, shuffled, offer_plans
):
    original = [make_arrival_record(n) for n in range(1, 2001)]
    resent = [make_arrival_record(n, MARCH, delivery_no=1) for n in range(1951, 2011)]
    incremental.upsert_admissions(
        warehouse, create_input_df(spark, "raw_arrivals", original)
    )
    incremental.upsert_admissions(
        warehouse, create_input_df(spark, "resent_arrivals", resent)
    )

    months = (
        warehouse.read(incremental.ADMISSIONS)
        .select("admnum", "arrival_month")
        .collect()
    )
    assert sorted(months) == [(n, 1 if n <= 1950 else 3) for n in range(1, 2011)]
    assert [plan.count("Exchange") for plan in offer_plans] == [1, 1]
    assert 50 <= max(shuffled) < 150


def test_hot_admission_number_is_partially_deduplicated_before_shuffle(
    spark, warehouse, offer_plans, as_if_large
):
    for name, batch_fields in (
        ("raw_arrivals", {}),
        ("resent_arrivals", {"delivery_no": 1}),
    ):
        unique_records = [make_arrival_record(n, **batch_fields) for n in range(1, 21)]
        hot_key_records = [
            make_arrival_record(20, MARCH, **batch_fields) for _ in range(200)
        ]
        records_df = create_input_df(
            spark,
            name,
            [
                *unique_records,
                *hot_key_records,
                make_arrival_record(20, **batch_fields),
            ],
        )
        incremental.upsert_admissions(warehouse, records_df)

        stored = (
            warehouse.read(incremental.ADMISSIONS).select("admnum", "src_pos").collect()
        )
        assert sorted(stored) == [
            (r["admnum"], r["src_pos"])
            for r in (*unique_records[:-1], hot_key_records[0])
        ]
        assert re.search(
            r"Exchange hash.*\n.*WindowGroupLimit.*Partial", offer_plans[-1]
        )
