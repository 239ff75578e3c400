"""Near-duplicate groups: MinHash bands propose, odd sketches verify, and full sets confirm.

1. Documents with equal shingle sets are linked to the first of them, which stands for them all.
2. The smallest id in a band's bucket is its *pivot*, and all buckets with one pivot form a
   *neighbourhood*. Every candidate pair lies in a neighbourhood, but pairs are never listed.
3. A neighbourhood is dealt into *tiles* of bounded size, each with the pivot. A tile skips the
   pairs that it has already connected, and returns only a spanning forest.
4. That connects a group of near copies of any size in linear work. The *strays*, which are left
   outside their neighbourhood's largest group, then meet all its members, again in tiles.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from landfall.llm.arrays import counts_to_offsets, parent_indices, slice_batches
from landfall.llm.frames import unwrap_columns, with_group_totals, wrap_columns
from landfall.llm.link_groups import smallest_reachable
from landfall.llm.odd_sketches import SKETCH_BITS, MinHash, shingle_sets
from landfall.operators.joins import salted_join
from landfall.operators.ranking import dedup_keep_first
from landfall.session import materialize, materialize_to_files

# A part of a neighbourhood holds about so many documents, and fewer if they are long.
PART_DOCS = 256
SHINGLES_PER_PARTITION = 1 << 18

_TILE_KEYS = ["pivot", "part", "stray_part"]
_MEMBER_COLUMNS = ["doc_id", "text_key", "sketch", "label"]
_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_key bigint, n_shingles bigint, "
    "fingerprint binary, bands array<bigint>, sketch binary"
)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group the documents that a chain of similar texts connects. A to Z are lower-cased.

    Returns, for each row, `doc_id`, `n_shingles`, the smallest id of its group as `component_id`,
    and `kept` for the document with that id. Other columns are ignored.

    Null texts and texts without words link to nothing. Rows that share an id are one document with
    the links of all its texts. A row with a null id is in no group, and is kept.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_key"), "text"
    )
    signatures = materialize_to_files(
        texts.mapInArrow(partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA)
    )
    sets = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct = materialize_to_files(
        dedup_keep_first(sets, ["fingerprint"], ["doc_id", "text_key"])
    )
    copies = with_group_totals(sets, ["fingerprint"], "doc_id", first=(F.min, "doc_id"))
    copies = copies.select("doc_id", "first").filter("doc_id != first")

    members = _build_neighbourhoods(distinct)
    # The members grow with the corpus, so they are not broadcast on the strength of an estimate.
    needed = members.select("doc_id", "text_key").hint("shuffle_merge")
    texts = materialize_to_files(
        texts.join(needed, needed.columns, "left_semi").distinct()
    )
    links = _find_similarity_edges(_assign_initial_tiles(members), texts, minhash)
    groups = smallest_reachable(materialize(links.union(copies)))
    groups = _merge_groups_across_partitions(
        groups, members.filter("parts > 1"), texts, minhash
    )

    component = coalesce("label", "doc_id")
    return signatures.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """The rows that `near_duplicate_groups` keeps, whole, and once for each id and text."""
    dropped = near_duplicate_groups(docs, minhash).filter("NOT kept").select("doc_id")
    rows = wrap_columns(docs, doc_id=col("doc_id"), text_key=xxhash64("text"))
    kept = rows.join(dropped, "doc_id", "left_anti")
    return unwrap_columns(
        dedup_keep_first(kept, ["doc_id", "text_key"], [xxhash64(to_json("row"))])
    )


def _compute_signatures(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        sets = _build_shingle_sets(batch["text"], minhash)
        # An empty set gets a placeholder, so that all rows have the same shape. Nothing reads it.
        filled = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        samples = minhash.sample(
            np.concatenate(filled), counts_to_offsets(list(map(len, filled)))[:-1]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                "bands": list(minhash.band_keys(samples)),
                "sketch": list(map(bytes, minhash.sketch(samples))),
            }
        )


def _build_shingle_sets(texts: pa.Array, minhash: MinHash) -> list[np.ndarray]:
    return shingle_sets(pc.ascii_lower(texts), minhash.shingle_words)


def _build_neighbourhoods(distinct: DataFrame) -> DataFrame:
    """The members of each `pivot`'s neighbourhood, and the number of `parts` that it needs."""
    banded = distinct.select("doc_id", explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    # Nearly all buckets hold one document, so only the few crowded ones are worth salting.
    pivots = materialize_to_files(buckets.filter("size > 1").drop("size"))
    belonging = (
        salted_join(banded, pivots, ["band"], "inner")
        .select("doc_id", "pivot")
        .distinct()
    )

    load = greatest(col("n_shingles"), lit(SHINGLES_PER_PARTITION // PART_DOCS)).alias(
        "load"
    )
    described = distinct.select("doc_id", "text_key", "sketch", load)
    members = materialize(belonging.join(described, "doc_id"))
    members = with_group_totals(members, ["pivot"], "doc_id", parts=(F.sum, "load"))
    return materialize_to_files(members.withColumn("parts", _partition_count("parts")))


def _partition_count(load: str) -> Column:
    return ceil(col(load) / SHINGLES_PER_PARTITION)


def _hash_partition_id(count: str) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), col(count))


def _all_partition_ids(count: str) -> Column:
    return sequence(lit(0), col(count) - 1)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    is_pivot = col("doc_id") == col("pivot")
    parts = when(is_pivot, _all_partition_ids("parts")).otherwise(
        array(_hash_partition_id("parts"))
    )
    return members.withColumn("part", explode(parts)).withColumns(
        {"stray_part": lit(0), "label": col("doc_id"), "asks": lit(True)}
    )


def _merge_groups_across_partitions(
    groups: DataFrame, members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Merge the groups that are linked across the parts of a neighbourhood."""
    if members.isEmpty():
        return groups
    labelled = members.join(groups, "doc_id", "left")
    members = _flag_unmatched_members(
        labelled.withColumn("label", coalesce("label", "doc_id"))
    )
    if members.isEmpty():
        return groups

    asking = (
        members.filter("is_stray")
        .withColumn("part", explode(_all_partition_ids("parts")))
        .withColumns(
            {"stray_part": _hash_partition_id("stray_parts"), "asks": lit(True)}
        )
    )
    asked = members.withColumn(
        "stray_part", explode(_all_partition_ids("stray_parts"))
    ).withColumns({"part": _hash_partition_id("parts"), "asks": lit(False)})
    links = materialize(
        _find_similarity_edges(asking.unionByName(asked), texts, minhash)
    )
    if links.isEmpty():
        return groups
    return smallest_reachable(groups.union(links))


def _flag_unmatched_members(members: DataFrame) -> DataFrame:
    """The neighbourhoods that have strays, with `is_stray` and the number of `stray_parts`."""
    sized = with_group_totals(
        materialize(members), ["pivot", "label"], "doc_id", size=(F.sum, "load")
    )
    ranked = with_group_totals(
        sized, ["pivot"], "doc_id", largest=(F.max, struct("size", "label"))
    )
    marked = materialize(
        ranked.withColumn("is_stray", col("label") != col("largest.label"))
    )
    load = when(col("is_stray"), col("load"))
    counted = with_group_totals(marked, ["pivot"], "doc_id", stray_load=(F.sum, load))
    return materialize(
        counted.filter("stray_load > 0").withColumn(
            "stray_parts", _partition_count("stray_load")
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Links between the labels in each tile. Only members that pass the sketch test get a text."""
    tiles = tiles.select(*_TILE_KEYS, *_MEMBER_COLUMNS, "asks")

    def verify(tile: pa.Table) -> pa.Table:
        askers, plausible = _find_candidate_pairs(tile, minhash)
        wanted = plausible.any(axis=0)
        wanted[askers] |= plausible.any(axis=1)
        return tile.filter(wanted)

    def confirm(tile: pa.Table) -> pa.Table:
        links = np.array(
            list(_find_spanning_edges(tile.sort_by("doc_id"), minhash)), np.int64
        )
        return pa.table(list(links.reshape(-1, 2).T), names=["a", "b"])

    verified = tiles.groupBy(_TILE_KEYS).applyInArrow(verify, tiles.schema)
    with_texts = verified.join(texts, ["doc_id", "text_key"])
    return with_texts.groupBy(_TILE_KEYS).applyInArrow(confirm, "a bigint, b bigint")


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that ask, and for each the rows with another label that its sketch may match."""
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
    sketches = sketches.reshape(-1, SKETCH_BITS // 8)
    askers = np.flatnonzero(tile["asks"].to_numpy())
    labels = tile["label"].to_numpy()
    return askers, minhash.plausible(sketches[askers], sketches) & (
        labels[askers, None] != labels
    )


def _find_spanning_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    sets = _build_shingle_sets(tile["text"].combine_chunks(), minhash)
    sizes = np.array(list(map(len, sets)))
    coded = pa.array(np.concatenate(sets)).dictionary_encode()
    sets = np.split(coded.indices.to_numpy(), counts_to_offsets(sizes)[1:-1])
    threshold = Fraction(minhash.threshold).limit_denominator()

    labels = tile["label"].to_numpy().copy()
    has_asked = np.zeros(len(tile), bool)
    for asker, plausible in zip(*_find_candidate_pairs(tile, minhash)):
        has_asked[asker] = True
        others = np.flatnonzero(plausible & ~has_asked & (labels != labels[asker]))
        if not len(others):
            continue
        held = np.zeros(len(coded.dictionary), bool)
        held[sets[asker]] = True
        hits = held[np.concatenate([sets[other] for other in others])]
        common = np.bincount(parent_indices(sizes[others])[hits], minlength=len(others))
        union = sizes[asker] + sizes[others] - common
        similar = common * threshold.denominator >= union * threshold.numerator
        for label in set(labels[others[similar]]):
            yield labels[asker], label
            labels[labels == label] = labels[asker]
