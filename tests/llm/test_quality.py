import math

import pytest

from landfall.llm import queries, reference_sql
from landfall.llm.quality import (
    fit_log_ratios,
    evaluate_quality,
    select_trusted_documents,
)
from tests.comparing import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_match_sql,
    generate_text,
    table,
    add_conflicting_columns,
    write_tables,
)


def test_log_ratio_matches_hand_computed_values(spark):
    trusted_docs = table(spark, "documents", [(1, "good")])
    raw_docs = table(spark, "documents", [(1, "good"), (2, "bad"), (3, None)])
    scored_docs = evaluate_quality(
        add_conflicting_columns(raw_docs, "words", "tokens", "kept"),
        fit_log_ratios(trusted_docs, raw_docs, smoothing=1),
        min_words=1,
    )
    rows = scored_docs.orderBy("doc_id").collect()
    expected = [math.log(2 / 1.5), math.log(1 / 1.5), 0]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-4)
    assert [(row.kept, row.words) for row in rows] == [
        (True, "mine"),
        (False, "mine"),
        (False, "mine"),
    ]


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_docs = queries.evaluate_quality_with_labels(
        docs, labels.filter("doc_id % 2 = 0")
    )
    rows = (
        scored_docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    for quality, min_accuracy in ((1, 0.99), (0, 0.9)):
        is_correct = [
            row.kept == bool(quality) for row in rows if row.quality == quality
        ]
        assert sum(is_correct) >= min_accuracy * len(is_correct) > 0


def test_high_quality_corpus_is_filtered_only_by_base_rules(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored_docs = queries.evaluate_quality_with_labels(
        select_trusted_documents(docs, labels), labels.filter("doc_id < 300")
    )
    assert scored_docs.filter("NOT base_failed AND NOT kept").isEmpty()


def test_falls_back_to_base_rules_without_labels(spark):
    docs = table(
        spark,
        "documents",
        [(1, generate_text(49, seed=1)), (2, generate_text(50, seed=2))],
    )
    scored_docs = queries.evaluate_quality_with_labels(
        docs, table(spark, "labels", [(None, 1, 0), (2, None, None)])
    )
    assert dict(scored_docs.select("doc_id", "kept").collect()) == {1: False, 2: True}


def test_trusted_sample_respects_max_docs(spark):
    docs = table(spark, "documents", [(n, "text") for n in range(500)])
    labels = table(spark, "labels", [(n, n % 2, 0) for n in range(500)] * 2)
    ids = [
        row.doc_id
        for row in select_trusted_documents(docs, labels, max_docs=40).collect()
    ]
    assert len(ids) == 40 and all(n % 2 for n in ids)


def test_text_metrics_match_reference_sql(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c",
        "a a a a",
        "a b",
        "x\n \n \nx\nx \n<#>\r\nx",
        "ha " * 50_000,
    ]
    texts += [
        generate_text(100_000, seed=1, vocabulary=90),
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}",
    ]
    edge_case_dir = write_tables(
        tmp_path, documents=[*enumerate(texts), (None, "no id"), (3, "one")]
    )
    for input_dir in (sample_dir, edge_case_dir):
        result = queries.quality_verdicts(spark, input_dir)
        assert_rows_match_sql(result, input_dir, reference_sql.TEXT_METRICS_SQL)
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_empty_input(spark, tmp_path):
    assert queries.quality_verdicts(spark, write_tables(tmp_path)).collect() == []
