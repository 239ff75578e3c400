import numpy as np

from landfall.llm import queries
from landfall.llm.prefix_forest import HASH_BITS, LSHForest, nearest_by_cosine
from tests.comparing import assert_same_rows
from tests.llm.corpus import read_rows, table, add_conflicting_columns

NAN, INF = float("nan"), float("inf")


def compute_recall(neighbors, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -INF
        rows = sorted(
            (row for row in neighbors if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert np.allclose(
            [row.score for row in rows],
            similarities[[row.vec_id for row in rows]],
            0,
            1e-12,
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in rows} & set(np.argsort(-similarities)[:5]))
    return hits / (5 * len(query_ids))


def test_ascend_starts_at_longest_prefix_and_visits_each_row_once_per_tree():
    vectors = np.random.default_rng(1).normal(size=(500, 16))
    levels = list(LSHForest(np.arange(500), vectors, trees=4).ascend(vectors[7]))
    assert [depth for depth, _ in levels] == list(range(HASH_BITS, -1, -1))
    assert list(levels[0][1]) == [7] * 4
    assert set(np.bincount(np.concatenate([rows for _, rows in levels]))) == {4}


def test_recall_over_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr("landfall.llm.prefix_forest.SHARD_VALUES", 40_000)
    monkeypatch.setattr("landfall.llm.prefix_forest.BLOCK_VALUES", 2000)
    vectors = np.random.default_rng(2).normal(size=(5000, 32)).astype(np.float32)
    embeddings = table(spark, "embeddings", enumerate(vectors.tolist()))
    neighbors = nearest_by_cosine(
        embeddings, embeddings.filter("vec_id % 50 = 0")
    ).collect()
    assert compute_recall(neighbors, vectors.astype(float), range(0, 5000, 50)) >= 0.95


def test_ties_between_duplicate_vectors_break_by_lowest_id(spark):
    embeddings = table(
        spark, "embeddings", [(n, [0.1, 0.7, -0.3]) for n in range(1000)]
    )
    neighbors = (
        nearest_by_cosine(embeddings, embeddings.filter("vec_id = 2"))
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in neighbors] == [0, 1, 3, 4, 5]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, NAN],
        [INF, 1],
        [1, -INF],
        [1, 0, 0],
    ]
    embeddings = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-2, 0]),
        (2, [0, 1]),
        (2, [3, 4]),
        (None, [1, 0]),
    ]
    embeddings = table(
        spark, "embeddings", embeddings + list(enumerate(invalid_vectors, 10))
    )
    embeddings = add_conflicting_columns(embeddings, "score", "shard", "rank")
    neighbors = nearest_by_cosine(
        embeddings, embeddings.filter("vec_id NOT IN (1, 2) OR vec_id IS NULL")
    )
    assert_same_rows(neighbors.collect(), [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


def test_no_vectors_or_no_queries(spark):
    empty_df = table(spark, "embeddings", [])
    non_empty_df = table(spark, "embeddings", [(1, [1.0])])
    assert (
        nearest_by_cosine(empty_df, non_empty_df).collect()
        == nearest_by_cosine(non_empty_df, empty_df).collect()
        == []
    )


def test_query_recall(spark, sample_dir):
    vectors = np.array(
        [embedding for _, embedding in sorted(read_rows(sample_dir, "embeddings"))]
    )
    neighbors = queries.nearest_embeddings(spark, sample_dir).collect()
    assert compute_recall(neighbors, vectors, range(0, len(vectors), 50)) >= 0.9
