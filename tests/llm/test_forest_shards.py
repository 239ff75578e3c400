import numpy as np

from landfall.llm.prefix_forest import (
    MIN_COSINE_SIMILARITY,
    LSHForest,
    nearest_by_cosine,
)
from tests.llm.corpus import table


class CountingForest(LSHForest):
    met = 0

    def ascend(self, query):
        for depth, candidates in super().ascend(query):
            self.met += len(candidates)
            yield depth, candidates


def test_similarity_lower_bound_prunes_search_in_shard_without_close_neighbours():
    vectors = np.random.default_rng(1).normal(size=(4000, 64))
    candidate_counts = []
    for min_similarity in (MIN_COSINE_SIMILARITY, 0.9):
        forest = CountingForest(np.arange(len(vectors)), vectors, trees=64)
        assert len(forest.search(vectors[0], 0, 5, 0.95, min_similarity)) == 5
        candidate_counts.append(forest.met)
    assert candidate_counts[0] > 50 * candidate_counts[1]


def test_ranks_cosine_differences_below_float32_precision():
    rng = np.random.default_rng(2)
    query = rng.normal(size=32)
    query /= np.linalg.norm(query)
    orthogonal = rng.normal(size=(500, 32))
    orthogonal -= np.outer(orthogonal @ query, query)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = orthogonal + np.outer(1 + 1e-11 * np.arange(500), query)
    neighbours = LSHForest(np.arange(500), vectors, trees=8).search(
        query, -1, 5, recall=1
    )
    assert [vec_id for vec_id, _ in neighbours] == [499, 498, 497, 496, 495]


def test_finds_neighbours_across_shards(spark, monkeypatch):
    monkeypatch.setattr("landfall.llm.prefix_forest.SHARD_VALUES", 32 * 200)
    rng = np.random.default_rng(3)
    centres = np.repeat(rng.normal(size=(300, 32)), 8, axis=0)
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)).astype(np.float32)
    # These are the only 2-D vectors, so they have too few candidates for a similarity lower bound.
    low_dim_rows = [(5000, [1.0, 0.0]), (5001, [-1.0, 0.0])]
    embeddings_df = table(
        spark, "embeddings", [*enumerate(vectors.tolist()), *low_dim_rows]
    )
    neighbours = nearest_by_cosine(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    actual_pairs = {(row.query_id, row.vec_id) for row in neighbours}

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(unit_vectors), 50)
    expected_pairs = {
        (i, int(j))
        for i in query_ids
        for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
    }
    assert len(neighbours) == len(expected_pairs) + 1 and (5000, 5001) in actual_pairs
    assert len(actual_pairs & expected_pairs) >= 0.95 * len(expected_pairs)
