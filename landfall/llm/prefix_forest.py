"""Approximate nearest neighbours by cosine similarity, using an LSH Forest (Bawa et al., WWW 2005).

Each tree is a sorted array of vector hashes, with one bit per random hyperplane. A search starts at
the longest prefix that the query shares with any row, then ascends all trees in lockstep. It stops
once a row as similar as its worst result would have been found with the target probability
(Aumüller et al., ESA 2019), so recall needs no data-specific tuning.

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, and queries
are sent to them in blocks. Vectors are not copied per tree, and frequent vectors cause no skew.

A query's neighbours are spread across shards, so an isolated shard would keep searching for results
that cannot make the global top k. A first pass therefore merges each shard's longest prefix
matches. Its k-th best score is a lower bound (`floor`) on the similarity of every true neighbour,
which lets all shards stop early.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    ifnull,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from landfall.llm.arrays import concat_ranges
from landfall.operators.joins import join_lookup
from landfall.operators.ranking import top_per_group
from landfall.session import materialize

HASH_BITS = 40
MIN_COSINE_SIMILARITY = -1.0

# Target number of vector components per index shard and per query block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 22

_TILE_KEYS = ["dimensions", "shard", "block"]


def nearest_by_cosine(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    trees: int = 64,
    recall: float = 0.95,
) -> DataFrame:
    """Find the `count` nearest vectors for each query. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact cosine similarity as `score`. Ties
    go to the smaller id. Each true neighbour is found with probability at least `recall`.

    Queries match only vectors of the same dimension and a different id. Rows that share an id are
    deduplicated, keeping the best score. Rows with a null id are dropped, as are vectors that are
    null, zero or contain a null or non-finite component. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    shards = _partition_count(vectors, SHARD_VALUES)
    blocks = _partition_count(queries, BLOCK_VALUES)
    indexed = vectors.withColumn("shard", _hash_partition_id(shards)).withColumn(
        "block", _explode_partition_ids(blocks)
    )
    query_blocks = queries.withColumn("block", _hash_partition_id(blocks))

    search = partial(_search_shards, indexed, shards, count, trees)
    min_score = lit(MIN_COSINE_SIMILARITY)
    if shards > 1:
        first_pass = search(query_blocks.withColumn("floor", min_score), recall=0)
        lower_bounds = first_pass.filter(col("rank") == count).selectExpr(
            "query_id AS vec_id", "score"
        )
        query_blocks = join_lookup(query_blocks, materialize(lower_bounds), ["vec_id"])
        min_score = ifnull("score", min_score)
    return search(query_blocks.withColumn("floor", min_score), recall)


def _search_shards(
    indexed: DataFrame,
    shards: int,
    count: int,
    trees: int,
    asking: DataFrame,
    recall: float,
) -> DataFrame:
    """Return each query's top matches across shards. With `recall=0`, shards stop at `count`."""

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        matches = []
        if len(shard) and len(block):
            forest = LSHForest(
                shard["vec_id"].to_numpy(), _to_scaled_matrix(shard), trees
            )
            queries = zip(
                block["vec_id"].to_pylist(),
                _to_scaled_matrix(block),
                block["floor"].to_pylist(),
            )
            for query_id, query, min_score in queries:
                matches += [
                    (query_id, *neighbour)
                    for neighbour in forest.search(
                        query, query_id, count, recall, min_score
                    )
                ]
        matches = np.array(
            matches, [("query_id", "i8"), ("vec_id", "i8"), ("score", "f8")]
        )
        return pa.table({name: matches[name] for name in matches.dtype.names})

    replicated_queries = asking.withColumn("shard", _explode_partition_ids(shards))
    tiles = indexed.groupBy(_TILE_KEYS).cogroup(replicated_queries.groupBy(_TILE_KEYS))
    matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_per_group(best_scores, ["query_id"], [desc("score"), "vec_id"], count)
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")


class LSHForest:
    """An LSH Forest over one shard, stored as one sorted array of hashes prefixed by tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int) -> None:
        self._ids, self._vectors = ids, vectors
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self._directions = (vectors / self._norms[:, None]).astype(np.float32)
        self._planes = np.random.default_rng(0).normal(
            size=(trees, HASH_BITS, vectors.shape[1])
        )
        self._roots = np.arange(trees) << HASH_BITS
        hashes = np.stack(
            [_pack_sign_bits(vectors @ planes.T) for planes in self._planes]
        )
        self._rows = np.argsort(hashes, axis=1).ravel()
        self._strings = (np.sort(hashes, axis=1) + self._roots[:, None]).ravel()

    def search(
        self,
        query: np.ndarray,
        query_id: int,
        count: int,
        recall: float,
        min_score: float = MIN_COSINE_SIMILARITY,
    ) -> list[tuple]:
        """Return the ids and cosine similarities of the nearest rows found, excluding `query_id`.

        The `recall` guarantee applies only to neighbours with similarity of at least `min_score`.
        """
        visited, nearest = self._ids == query_id, {}
        for depth, rows in self.ascend(query):
            candidate_mask = np.zeros(len(visited), bool)
            candidate_mask[rows] = True
            rows = np.flatnonzero(candidate_mask & ~visited)
            visited[rows] = True
            if len(nearest) == count:
                rows = self._contenders(rows, query, min(nearest.values()))
            if len(rows):
                nearest = self._merged(nearest, rows, query, count)
            cutoff = max(min(nearest.values(), default=min_score), min_score)
            if len(nearest) == count and self._chance_met(cutoff, depth) >= recall:
                break
        return list(nearest.items())

    def ascend(self, query: np.ndarray):
        """Yield each prefix length, from the longest match down to 0, with the rows it adds."""
        hashes = (self._roots + _pack_sign_bits(self._planes @ query))[:, None]
        shifts = np.arange(HASH_BITS + 1)
        lows = np.searchsorted(self._strings, hashes >> shifts << shifts).T
        highs = np.searchsorted(self._strings, ((hashes >> shifts) + 1) << shifts).T

        first_level = int(np.argmax((highs > lows).any(axis=1)))
        low = high = lows[first_level]
        for level in range(first_level, HASH_BITS + 1):
            starts = np.concatenate((lows[level], high))
            ends = np.concatenate((low, highs[level]))
            yield HASH_BITS - level, self._rows[concat_ranges(starts, ends - starts)]
            low, high = lows[level], highs[level]

    def _contenders(
        self, rows: np.ndarray, query: np.ndarray, min_score: float
    ) -> np.ndarray:
        """Return the rows that may reach `min_score`, using float32 with a rounding tolerance."""
        unit_query = (query / math.sqrt(query @ query)).astype(np.float32)
        approx_scores = np.einsum(
            "ij,j->i", self._directions.take(rows, axis=0), unit_query
        )
        return rows[
            approx_scores >= min_score - (len(query) + 2) * np.finfo(np.float32).eps
        ]

    def _merged(
        self, nearest: dict, rows: np.ndarray, query: np.ndarray, count: int
    ) -> dict:
        # Unlike a matrix product, `einsum` scores equal vectors equally regardless of row position.
        dot_products = np.einsum("ij,j->i", self._vectors[rows], query)
        scores = dot_products / (
            self._norms[rows] * math.sqrt(np.einsum("j,j", query, query))
        )
        ids = np.concatenate((np.fromiter(nearest, np.int64), self._ids[rows]))
        scores = np.concatenate((list(nearest.values()), scores))

        merged: dict[int, float] = {}
        for index in np.lexsort((ids, -scores)):
            merged.setdefault(ids[index], scores[index])
            if len(merged) == count:
                break
        return merged

    def _chance_met(self, cosine: float, depth: int) -> float:
        collision_probability = 1 - math.acos(max(-1, min(cosine, 1))) / math.pi
        return 1 - (1 - collision_probability**depth) ** len(self._planes)


def _pack_sign_bits(projections: np.ndarray) -> np.ndarray:
    return (projections > 0) @ (1 << np.arange(HASH_BITS))


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return float64 vectors, scaled by powers of two to avoid overflow or underflow in norms."""
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.filter(isnotnull("vec_id") & is_finite & is_nonzero).select(
        col("vec_id").cast("bigint"),
        col("embedding").alias("embedding"),
        size("embedding").alias("dimensions"),
    )


def _partition_count(df: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (df.agg(F.sum("dimensions")).first()[0] or 1) / values_per_partition
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
