"""Word likelihoods under a unigram model of subword pieces (Kudo, ACL 2018).

A word's lattice has a node at each byte boundary and an edge for each matching piece. Its
likelihood is the sum over all paths, computed in log space by the forward algorithm. Words are
prefixed with a space, and every single byte is a piece, so each word has at least one path.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)

# Sentinel after each word in a lattice. No piece contains it, so no edge crosses a word boundary.
_BOUNDARY = 256


class PieceTrie:
    """A trie of byte strings that supports vectorized matching from many start positions."""

    def __init__(self, piece_bytes: list[bytes]) -> None:
        self.spellings = piece_bytes
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in piece_bytes:
            node = 0
            for byte in piece:
                node = edges.setdefault(_edge_key(node, byte), len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._piece_at = np.full(len(edges) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of the pieces found in `symbols`, grouped by length."""
        starts = np.arange(len(symbols), dtype=np.int32)
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(_edge_key(nodes, symbols[length:][starts])) + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            yield match_starts, match_starts + length, piece_ids[piece_ids >= 0]


class Lattices:
    """Segmentation lattices for a batch of words, given natural-log `scores` for the pieces."""

    def __init__(self, words: pa.Array, pieces: PieceTrie, scores: np.ndarray) -> None:
        self._sizes = pc.binary_length(words).to_numpy() + 2
        offsets = counts_to_offsets(self._sizes)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._places = concat_ranges(0, self._sizes).astype(
            np.min_scalar_type(self._sizes.max())
        )

        word_bytes = b"  ".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False))
        symbols = np.frombuffer(b" " + word_bytes + b" ", np.uint8).astype(np.int16)
        symbols[self._lasts] = _BOUNDARY
        self._starts, self._ends, self._pieces = map(
            np.concatenate, zip(*pieces.matches(symbols))
        )
        self._scores = scores

        self._forward = self._sweep(
            self._firsts, self._starts, self._ends, self._places
        )
        self.log_likelihoods = self._forward[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute each piece's expected count over all segmentations using forward-backward."""
        reverse_positions = self._places.max() - self._places
        backward = self._sweep(self._lasts, self._ends, self._starts, reverse_positions)
        backward += (np.log(word_counts) - self.log_likelihoods)[
            parent_indices(self._sizes)
        ]
        log_counts = (
            self._forward[self._starts]
            + self._scores[self._pieces]
            + backward[self._ends]
        )
        return np.bincount(self._pieces, np.exp(log_counts), len(self._scores))

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total path probability from `start_nodes` to each node.

        Each step is vectorized across all words.
        """
        log_probs = np.full(len(steps), -np.inf)
        log_probs[start_nodes] = 0
        order = np.argsort(steps[sources], kind="stable")
        for start, end in pairwise(run_bounds(steps[sources[order]])):
            edges = order[start:end]
            next_nodes = targets[edges]
            path_scores = log_probs[sources[edges]] + self._scores[self._pieces[edges]]
            log_probs[next_nodes] = np.logaddexp(log_probs[next_nodes], path_scores)
        return log_probs


def add_byte_fallback(probabilities: Mapping[bytes, float]) -> dict[bytes, float]:
    """Add any missing single-byte pieces, each with the vocabulary's minimum probability."""
    min_probability = min(probabilities.values(), default=1.0)
    return {bytes([byte]): min_probability for byte in range(256)} | dict(probabilities)


def _edge_key(node, symbol):
    return node * (_BOUNDARY + 1) + symbol
