import random
from itertools import combinations

import numpy as np
import pytest

from landfall.llm import queries
from landfall.llm.link_groups import smallest_reachable
from landfall.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from landfall.llm.odd_sketches import MinHash
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower,
    generate_text,
    read_rows,
    split,
    table,
    add_conflicting_columns,
)


def brute_force_near_duplicates(rows, threshold_percent):
    def get_shingles(text):
        words = split(lower(text))
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    docs = [(row[0], get_shingles(row[1])) for row in rows]
    labels = {doc_id: doc_id for doc_id, _ in docs}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [d for d in docs if d[0] is not None and d[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if 100 * overlap >= threshold_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            pair = labels[id_a], labels[id_b]
            labels = {
                doc_id: min(pair) if label in pair else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in docs
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = split(text), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarities(similarity):
    minhash, estimates = MinHash(), []
    for seed in range(30):
        union = np.random.default_rng(seed).integers(0, 2**64, 1000, np.uint64)
        size = round(500 * (1 + similarity))
        signatures = minhash.sample(
            np.concatenate((union[:size], union[-size:])), np.array([0, size])
        )
        sketch_a, sketch_b = minhash.sketch(signatures)
        estimates.append(minhash.estimate(np.bitwise_count(sketch_a ^ sketch_b).sum()))
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.015)
    assert np.std(estimates) < 0.08 * (1 - similarity) ** 0.5
    assert min(estimates) > minhash.lowest_estimate > 0.55


def test_applies_exact_jaccard_threshold_and_handles_edge_cases(spark):
    words = split(generate_text(104, seed=1))
    long_text = generate_text(100_000, seed=2)
    other_words = split(generate_text(104, seed=3))
    rows = [(1, " ".join(words)), (2, "\n".join(words[:89]).upper())]
    rows += [(3, " ".join(other_words)), (4, " ".join(other_words[:88]))]
    rows += [(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (30, long_text),
        (-30, apply_random_edits(long_text, 50, 1)),
        (None, long_text),
        (31, "É"),
        (32, "é"),
    ]
    rows += [(40, "twice the same")] * 2 + [(41, "twice the same"), (41, "one")]
    result = near_duplicate_groups(
        table(spark, "documents", rows), MinHash(0.85)
    ).collect()
    assert_same_rows(result, brute_force_near_duplicates(rows, 85))
    assert {row.doc_id: row.component_id for row in result}.items() >= {
        2: 1,
        4: 4,
        30: -30,
    }.items()


def test_finds_duplicates_across_tiles_of_skewed_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr("landfall.llm.near_duplicates.PART_DOCS", 4)
    # With one hash per LSH band, nearly all documents fall in the smallest ID's neighbourhood.
    monkeypatch.setattr(MinHash, "banding", (12, 1))
    base_text = generate_text(200, seed=1)
    variants = [apply_random_edits(base_text, 5, seed) for seed in range(30)]
    texts = [
        base_text,
        *variants,
        *(apply_random_edits(text, 1, 0) for text in variants),
    ]
    rows = list(
        enumerate(
            texts + [apply_random_edits(base_text, 2, seed) for seed in range(100, 140)]
        )
    )
    result_df = near_duplicate_groups(table(spark, "documents", rows), MinHash(0.85))
    assert_same_rows(result_df.collect(), brute_force_near_duplicates(rows, 85))


@pytest.mark.parametrize("links_per_task", [0, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("landfall.llm.link_groups.LINKS_PER_TASK", links_per_task)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200))]
    labels = smallest_reachable(
        spark.createDataFrame(edges, "x bigint, y bigint")
    ).collect()
    assert_same_rows(
        labels, [(n, -20) for n in chain] + [(n, 100) for n in range(100, 200)]
    )


def test_removes_duplicates_and_preserves_columns(spark):
    text = generate_text(100, seed=1)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 1)),
        (3, None),
        (None, text),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "kept", "text_key", "position"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept").collect(),
        [(n, "mine") for n in (1, 3, None)],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, "documents", [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    expected = brute_force_near_duplicates(read_rows(tiny_dir, "documents"), 85)
    assert_same_rows(queries.duplicate_groups(spark, tiny_dir).collect(), expected)
