"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Items of the same length are interchangeable, as are bins with the same contents. Both are tracked
as counts, so planning time and plan size scale with the bin capacity, not the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinRun(NamedTuple):
    """`bins` consecutive bins that each hold `per_bin` items of `length`, starting at `offset`."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def plan_bins(histogram: np.ndarray) -> list[BinRun]:
    """Pack `histogram[n]` items of each length n >= 1 into bins of size `len(histogram) - 1`."""
    fixed_bins, remainder = reduce_by_dominance(histogram)
    runs, next_bin = [], 0
    for lengths, num_bins in fixed_bins:
        offset = 0
        for length in lengths:
            runs.append(BinRun(length, next_bin, num_bins, 1, offset))
            offset += length
        next_bin += num_bins
    return runs + best_fit_decreasing(remainder, next_bin)


def reduce_by_dominance(
    histogram: np.ndarray,
) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Fix bins that are guaranteed to be part of an optimal packing (Martello and Toth, 1990).

    A set of up to three items is dominant if anything else that could share a bin with its first
    item can be swapped for its other items. Returns the dominant sets with their bin counts, and
    the histogram of remaining items.
    """
    counts = histogram.copy()
    fixed_bins = []
    prev_num_fixed = None
    while prev_num_fixed != len(fixed_bins):
        prev_num_fixed = len(fixed_bins)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (lengths := _find_dominant_set(counts, length)):
                # Removing items only removes alternatives, so the set stays dominant until its
                # items are exhausted.
                required = Counter(lengths)
                num_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in required.items()
                )
                np.subtract.at(counts, lengths, num_bins)
                fixed_bins.append((lengths, num_bins))
    return fixed_bins, counts


def best_fit_decreasing(histogram: np.ndarray, first_bin: int = 0) -> list[BinRun]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    capacity, runs = len(histogram) - 1, []
    # Ranges of equally full bins as (free space, first bin, bin count). Empty bins come last.
    bin_ranges = [(capacity, first_bin, int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, start_bin, available = bin_ranges.pop(
                bisect_left(bin_ranges, (length,))
            )
            # The chosen bin remains the best fit for items of this length until no more fit.
            per_bin = min(free_space // length, remaining)
            num_bins = min(remaining // per_bin, available)
            runs.append(
                BinRun(length, start_bin, num_bins, per_bin, capacity - free_space)
            )
            remaining -= num_bins * per_bin
            insort(bin_ranges, (free_space - per_bin * length, start_bin, num_bins))
            if num_bins < available:
                insort(
                    bin_ranges, (free_space, start_bin + num_bins, available - num_bins)
                )
    return runs


def _find_dominant_set(counts: np.ndarray, length: int) -> list[int] | None:
    free_space = len(counts) - 1 - length
    feasible = np.arange(free_space + 1)
    # No dominance check needs more than three items of the same length.
    candidates = np.repeat(
        feasible, np.minimum(counts[feasible] - (feasible == length), 3)
    )
    if not len(candidates):
        return [length]
    largest = int(candidates[-1])
    if largest == free_space:
        return [length, largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. A pair is dominated if its total length is at most that of the
    # largest item, or if its shorter item is no longer than one that fits alongside the largest.
    second = int(
        candidates[:-1][candidates[:-1] <= free_space - largest].max(initial=0)
    )
    if _max_pair_sum(candidates[candidates > second], free_space) > largest:
        return None
    return [length, largest, second] if second else [length, largest]


def _max_pair_sum(sorted_lengths: np.ndarray, limit: int) -> int:
    pair_indices = (
        np.searchsorted(sorted_lengths, limit - sorted_lengths, side="right") - 1
    )
    has_pair = pair_indices > np.arange(len(sorted_lengths))
    return int(
        (sorted_lengths[has_pair] + sorted_lengths[pair_indices[has_pair]]).max(
            initial=0
        )
    )
