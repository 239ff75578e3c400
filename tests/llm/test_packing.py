import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from landfall.llm.packing import pack_pieces
from landfall.llm.token_pieces import tokenize_into_pieces
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    get_tokenizer_path,
    add_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def build_length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1)


def get_bin_loads(runs):
    bin_loads = Counter()
    for run in runs:
        for bin_id in range(run.first_bin, run.first_bin + run.bins):
            assert bin_loads[bin_id] == run.offset
            bin_loads[bin_id] += run.length * run.per_bin
    return sorted(bin_loads.values())


def naive_best_fit(lengths, capacity):
    bins = []
    for length in sorted(lengths, reverse=True):
        load = max((load for load in bins if load + length <= capacity), default=0)
        if load:
            bins.remove(load)
        bins.append(load + length)
    return sorted(bins)


def compute_min_bins(lengths, capacity):
    @cache
    def solve(remaining):
        candidates = []
        for i, length in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (num_bins, load + length)
                if load + length <= capacity
                else (num_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def count_sequences(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(1), set()
    for _ in range(400):
        min_length = rng.randrange(1, 10)
        lengths = [rng.randrange(min_length, 22) for _ in range(rng.randrange(1, 10))]
        fixed_bins, remaining_counts = reduce_by_dominance(
            build_length_histogram(lengths, 30)
        )
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        assert sum(num_bins for _, num_bins in fixed_bins) + compute_min_bins(
            remaining_lengths, 30
        ) == compute_min_bins(lengths, 30)
        set_sizes |= {len(items) for items, _ in fixed_bins}
    assert set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths = [rng.randrange(1, rng.randrange(2, 41)) for _ in range(200)]
        assert get_bin_loads(
            best_fit_decreasing(build_length_histogram(lengths, 40))
        ) == naive_best_fit(lengths, 40)


def test_plan_size_is_bounded_for_large_item_counts():
    counts = np.append(0, 10**12 // np.arange(50, 4146) ** 2)
    plan = plan_bins(counts)
    assert (
        len(plan) < 50_000
        and sum(run.bins * run.per_bin for run in plan) == counts.sum()
    )


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, file):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>ΟΔΟΣ   ́x",
        generate_text(30_000, seed=1),
        "a " * 63,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (20, "a " * 64)]
    docs = add_conflicting_columns(table(spark, "documents", rows), "ids", "length")
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(file), 1, 64).collect()
    assert_same_rows(
        [(*row[:4], bytes(row.ids)) for row in pieces], expected_pieces(rows, file, 64)
    )


def test_packs_all_rows_with_skewed_lengths(spark):
    rows = [(n, 0, 7 if n % 2 else n % 64 + 1) for n in range(2000)] + [
        (1, 0, 7),
        (None, None, 64),
    ]
    pieces = add_conflicting_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA), "offset", "lane", "count"
    )
    packed = pack_pieces(pieces, 64).collect()
    assert_same_rows(
        [(*row[:3], row.lane) for row in packed], [(*row, "mine") for row in rows]
    )
    assert count_sequences(packed, 64) <= len(
        naive_best_fit([row[2] for row in rows], 64)
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(queries.sequence_pieces(table(spark, "documents", [])), 8).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, n) for n in (None, 0, 8, 9)], PIECES_SCHEMA),
            8,
        )


def test_query_packing_is_near_optimal(spark, sample_dir):
    packed = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(
        read_rows(sample_dir, "documents"), queries.PACKING_TOKENIZER_FILE, 4096
    )
    assert_same_rows(
        [row[:5] for row in packed],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    assert (
        count_sequences(packed, 4096) <= sum(row.length for row in packed) // 4096 + 2
    )
