import random

import pytest

from landfall.llm import queries, reference_sql
from landfall.llm.repeated_passages import DIFFERENCE_COVERS, remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_rows_match_sql,
    generate_text,
    split,
    table,
    add_conflicting_columns,
)


def brute_force_repeated_passages(rows, window):
    def get_ngrams(text):
        words = split(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def outcome(result):
    for row in result.collect():
        removed_positions = [i for span in row.removed_spans for i in range(*span)]
        yield row.doc_id, row.n_words, row.n_removed, split(row.text), removed_positions


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [2, 13, 50])
def test_detects_full_window_at_every_offset_and_ignores_shorter_matches(
    spark, monkeypatch, window
):
    monkeypatch.setattr("landfall.llm.blocks.BLOCK_BYTES", 5000)
    rows = []
    for n in range(441):
        passage = generate_text(window - (n % 10 == 9), seed=n)
        rows += [
            (n, f"{generate_text(n % 21, 1000 + n)} {passage}"),
            (999 - n, f"{'x ' * (n // 21)}{passage}"),
        ]
    result = remove_repeated_passages(table(spark, "documents", rows), window)
    assert_same_rows(outcome(result), brute_force_repeated_passages(rows, window))


def test_handles_edge_cases_frequent_passages_and_random_matches(spark):
    rng = random.Random(1)
    common_passage = generate_text(60, seed=1)
    long_text = generate_text(200_000, seed=2)
    rows = [(n, generate_text(rng.randrange(60), n, vocabulary=2)) for n in range(200)]
    rows += [
        (200 + n, f"{generate_text(n % 9, n)}\n{common_passage}") for n in range(150)
    ]
    rows += [(400 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (None, common_passage),
        (-1, long_text),
        (500, long_text[7000:]),
        (501, "same " * 40),
    ]
    rows += [(600, generate_text(20, seed=600))] * 2 + [
        (600, generate_text(30, seed=600))
    ]
    result = remove_repeated_passages(table(spark, "documents", rows))
    assert_same_rows(outcome(result), brute_force_repeated_passages(rows, 13))


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, " a b c\n"), (2, "x\n\na b\tc y\tz\n"), (3, None)]
    docs = add_conflicting_columns(table(spark, "documents", rows), "block", "N_WORDS")
    result = remove_repeated_passages(docs, window=3).orderBy("doc_id").collect()
    assert [(row.text, row.n_words) for row in result] == [
        (" a b c\n", 3),
        ("x\n\ny\tz\n", 6),
        (None, 0),
    ]
    assert {(row.block, row.row, row["a.b"]) for row in result} == {("mine",) * 3}


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, "documents", [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.passage_removals(spark, sample_dir)
    assert_rows_match_sql(result, sample_dir, reference_sql.PASSAGE_REMOVALS_SQL)
