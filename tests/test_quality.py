import json
from collections import Counter

import pytest

from landfall.model.entries import to_entries
from landfall.quality import checks, queries
from landfall.quality.batches import check_batches
from landfall.quality.profiles import preview
from tests import golden
from tests.building import NAN, create_input_df
from tests.comparing import assert_same_rows


def test_all_checks_run_and_quality_error_lists_failures(spark):
    df = spark.createDataFrame(
        [(0.0, ""), (0.0, ""), (NAN, "a"), (1.0, None)], "n double, t string"
    )
    tables = [
        checks.CheckedTable("some", df, ["n", "t"]),
        checks.CheckedTable("none", df.limit(0), ["n"]),
    ]
    quality_checks = [
        checks.keys_are_complete(tolerance=0.5),
        checks.keys_are_unique(),
        checks.Check.from_sql("short_text", "max(length(t))", "observed <= 1"),
    ]
    results_df = checks.run_checks(tables, quality_checks)
    assert_same_rows(
        results_df.collect(),
        [
            ("some", "incomplete_key_share", 0.5, True),
            ("some", "repeated_keys", 1.0, False),
            ("some", "short_text", 1.0, True),
            ("none", "incomplete_key_share", None, False),
            ("none", "repeated_keys", 0.0, True),
            ("none", "short_text", None, False),
        ],
    )
    with pytest.raises(
        checks.QualityError, match=r"\(3\).*none short_text.*some repeated_keys"
    ):
        checks.enforce_checks(results_df)
    checks.enforce_checks(results_df.filter("passed"))


def test_metrics_are_evaluated_in_their_native_types(spark):
    df = spark.range(10).selectExpr("date_add(DATE '2016-01-01', int(id)) AS day")
    quality_checks = [
        checks.has_rows(),
        checks.Check.from_sql("text", "string(count(*))", "observed < '9'"),
        checks.Check.from_sql("date", "max(day)", "observed >= '2016-01-11'"),
        checks.Check.from_sql("boolean", "every(day IS NOT NULL)", "observed"),
    ]
    results = checks.run_checks(
        [checks.CheckedTable("days", df)], quality_checks
    ).collect()
    expected = [("10", True), ("10", True), ("2016-01-10", False), ("true", True)]
    assert [row[2:] for row in results] == expected


def test_quality_error_counts_and_retains_all_failures(spark):
    results_df = spark.range(300).selectExpr(
        "if(id < 299, 'common', 'rare') AS check_name",
        "id AS observed",
        "false AS passed",
    )
    with pytest.raises(
        checks.QualityError, match="299 of common, 1 of rare"
    ) as exc_info:
        checks.enforce_checks(results_df)
    assert exc_info.value.failures.count() == 300


def test_quality_error_reports_extract_and_failed_check(spark):
    records_df = create_input_df(
        spark, "raw_arrivals", golden.january(4, arrdate=20485)
    )
    with pytest.raises(
        checks.QualityError, match=r"jan16_sub.parquet date_mismatches \(observed 1"
    ):
        checks.enforce_checks(check_batches(records_df, to_entries(records_df)))


def test_preview_returns_source_rows_without_duplicates(spark):
    tables = {
        "long": spark.range(1000),
        "short": spark.range(2),
        "empty": spark.range(0),
    }
    rows = preview(tables).collect()
    expected = [
        *(("long", row_number) for row_number in range(1, 6)),
        ("short", 1),
        ("short", 2),
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert len({(row.table_name, json.loads(row.row_json)["id"]) for row in rows}) == 7


def test_input_preview_covers_seven_tables(spark, tiny_dir):
    row_counts = Counter(
        row.table_name for row in queries.preview_tables(spark, tiny_dir).collect()
    )
    assert sorted(row_counts.values()) == [3, 4, 5, 5, 5, 5, 5]
