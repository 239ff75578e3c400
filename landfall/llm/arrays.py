"""Executor-side NumPy and Arrow helpers for tokenization, hashing and ragged arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class EncodedWords:
    """Flattened words from a batch of texts, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize on ASCII whitespace and encode the words. Null texts are treated as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        text_indices = token_lists.value_parent_indices().filter(is_nonempty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for every word of every text."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's words, given one value per vocabulary entry."""
        return np.bincount(
            parent_indices(self.counts), values[self.codes], len(self.counts)
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into about `target_bytes` of text each, to bound memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(counts_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    raw_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hash_fn = xxhash.xxh3_64_intdigest
    return np.fromiter(
        (hash_fn(value, seed) for value in raw_bytes), np.uint64, len(raw_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Combine `window_size` consecutive `hashes` into one hash for each start offset."""
    state = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        state = mix64(state + hashes[offset:][starts])
    return state
