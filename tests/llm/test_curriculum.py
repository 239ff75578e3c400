import random
from collections import Counter

import pytest

from landfall.llm import queries
from landfall.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from landfall.session import settings
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows,
    split,
    add_conflicting_columns,
    write_tables,
)

DOCS_SCHEMA = "doc_id bigint, source string, size bigint"
SCHEDULES_SCHEMA = "source string, weights array<double>"


def run_plan_curriculum(spark, docs, schedules, **options):
    docs = add_conflicting_columns(
        spark.createDataFrame(docs, DOCS_SCHEMA), "key", "lane", "target"
    )
    return plan_curriculum(
        docs,
        spark.createDataFrame(list(schedules.items()), SCHEDULES_SCHEMA),
        **options,
    )


def test_source_mix_follows_schedules_over_time(spark):
    docs = [(n, "abc"[n % 3], 10) for n in range(3000)]
    schedules = {"a": [2.0, 0.0], "b": [0.0, 0.0, 4.0], "c": [1.0]}
    ordered_rows = training_order(run_plan_curriculum(spark, docs, schedules)).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    for progress in (0.1, 0.5, 0.75, 1.0):
        source_counts = Counter(
            row.source for row in ordered_rows if row.position <= progress
        )
        cumulative_weights = {
            "a": 2 * progress - progress**2,
            "b": max(2 * progress - 1, 0) ** 2,
            "c": progress,
        }
        assert all(
            abs(source_counts[source] - 1000 * cumulative_weights[source]) <= 1
            for source in "abc"
        )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_limit(spark):
    rng = random.Random(1)
    docs = [(0, "tiny", 100), (1, "small", 9000)]
    docs += [
        (n, "large" if n % 4 else None, rng.randrange(1, 200)) for n in range(2, 1000)
    ]
    schedules = {"tiny": [50.0], "small": [2.0], "large": [1.0], None: [1.0]}
    rows = run_plan_curriculum(spark, docs, schedules).collect()
    uncapped_target = (sum(size for *_, size in docs) - 27_300) / 2
    targets = {
        "tiny": 300,
        "small": 27_000,
        "large": uncapped_target,
        None: uncapped_target,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 100
        )
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )

    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_same_rows(
            run_plan_curriculum(spark, docs[::-1], schedules).collect(), rows
        )


def test_handles_edge_case_sizes_weights_and_ids(spark):
    docs = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "a", -4),
        (4, "empty", 0),
    ]
    docs += [(5, "unlisted", 5), (6, "unwanted", 5), (7, "blank", 5)]
    schedules = {
        "a": [1.0, None],
        "empty": [1.0],
        "unwanted": [-1.0],
        "blank": None,
        "absent": [9.0],
    }
    rows = (
        run_plan_curriculum(spark, docs, schedules)
        .select("doc_id", "taken", "lane")
        .collect()
    )
    expected = [(1, 10), (1, 10), (None, 10), *((n, 0) for n in range(2, 8))]
    assert_same_rows(rows, [(*row, "mine") for row in expected])


def test_oversized_budget_samples_every_document_for_max_epochs(spark):
    rows = run_plan_curriculum(
        spark, [(1, "a", 3), (2, "b", 7)], {"a": [1.0], "b": [3.0]}, budget=9.0
    ).collect()
    assert sorted(row.taken for row in rows) == [9, 21]


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = spark.createDataFrame(
        [(0, source, 1) for source in ("b", None, "B", "", "é", "b")], DOCS_SCHEMA
    )
    assignments = dict(assign_schedules_round_robin(docs_df, [[5], [2], [1]]).collect())
    assert assignments == {"": [5], "B": [2], "b": [1], "é": [5], None: [2]}


def test_query_handles_empty_input(spark, tmp_path):
    assert queries.source_mix(spark, write_tables(tmp_path)).collect() == []


def test_query_meets_source_targets_within_tolerance(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents") + list(enumerate(EDGE_CASE_TEXTS, -10))
    rows = queries.source_mix(spark, write_tables(tmp_path, documents=docs)).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(doc[0], len(split(doc[1]))) for doc in docs]
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
