"""MinHash signatures, LSH bands and odd sketches for word shingles.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) flips one bit per MinHash sample. Samples
shared by two documents cancel out under XOR, leaving a sketch of their symmetric difference. This
makes the estimate most accurate at high similarity.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.llm.arrays import (
    EncodedWords,
    hash_windows,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

SKETCH_BITS = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes. Any text with words has at least one."""
    words = EncodedWords.of(texts)
    offsets = counts_to_offsets(words.counts + shingle_size)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = hash_windows(padded, concat_ranges(offsets[:-1], counts), shingle_size)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in pairwise(counts_to_offsets(counts))
    ]


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme for finding pairs with Jaccard similarity of at least `threshold`.

    LSH banding and the sketch filter each have a false negative rate of at most `miss_chance` for
    pairs exactly at the threshold, and a much lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    samples: int = 320
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self._bands_needed(1) > self.samples:
            raise ValueError(
                "The threshold must lie in (0, 1], and a low one needs more samples."
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and width, using the widest bands that the sample count allows."""
        width = 1
        while (width + 1) * self._bands_needed(width + 1) <= self.samples:
            width += 1
        return self._bands_needed(width), width

    @cached_property
    def lowest_estimate(self) -> float:
        """A lower bound on the estimate for a pair at the threshold, with error rate `miss_chance`.

        The number of differing samples is binomial, and each flips at most two bits.
        """
        tail_probability = 0.0
        num_differing = self.samples + 1
        while tail_probability <= self.miss_chance:
            num_differing -= 1
            probability = (1 - self.threshold) ** num_differing
            probability *= self.threshold ** (self.samples - num_differing)
            tail_probability += math.comb(self.samples, num_differing) * probability
        return float(self.estimate(2 * num_differing))

    def sample(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHash signatures for concatenated, non-empty sets starting at `offsets`."""
        values = (shingles >> 32).astype(np.uint32) | 1
        multipliers = _salts(self.samples).astype(np.uint32) | 1
        minima = [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in multipliers
        ]
        return mix64(np.stack(minima, axis=1) + _salts(self.samples))

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Sets sharing a key are candidate pairs."""
        num_bands, width = self.banding
        return (
            samples[:, : num_bands * width]
            .reshape(-1, num_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketch(self, samples: np.ndarray) -> np.ndarray:
        """Build each set's odd sketch: a parity bitmap of its samples, packed into bytes."""
        bit_indices = (samples % SKETCH_BITS).astype(np.int64)
        bit_indices += SKETCH_BITS * np.arange(len(samples))[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(samples)) & 1
        )
        return np.packbits(parities.astype(np.uint8)).reshape(-1, SKETCH_BITS // 8)

    def estimate(self, hamming_distance: np.ndarray | int) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(
            1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS
        )
        return 1 + SKETCH_BITS / (4 * self.samples) * np.log(parity_bias)

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a `left` by `right` mask of the sketch pairs that may reach the threshold."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_bits, right_bits in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
        return self.estimate(distances) >= self.lowest_estimate

    def _bands_needed(self, width: int) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-(self.threshold**width))
        )


def _salts(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))
