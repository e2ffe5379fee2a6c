"""Bin packing within a single task: best-fit decreasing, refined by a swap-based local search."""

import bisect
import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement

import numpy as np

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the bin with the least free space that still fits it."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_spaces, length)
        if index == len(free_spaces):
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            free_space = free_spaces[index]
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        target_bin.append(length)
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(target_bin)
    return bins


def _swap_subsets(lengths: Bin) -> list[tuple[int, ...]]:
    """Return the distinct subsets of one or two lengths in a bin."""
    distinct = sorted(set(lengths))
    pairs = [
        (a, b)
        for a, b in combinations_with_replacement(distinct, 2)
        if a != b or lengths.count(a) > 1
    ]
    return [(length,) for length in distinct] + pairs


class _SwapIndex:
    """Swap candidates (one or two lengths) from underfull bins, in min-heaps by bin load, keyed by size and sum."""

    def __init__(self, bins: list[Bin], capacity: int):
        self.bins, self.capacity = bins, capacity
        self.versions = [0] * len(bins)
        self.offers = defaultdict(list)
        # Lower bound on the load of any bin with a matching candidate, indexed by (subset size - 1, subset sum).
        self.least_fill = np.full((2, capacity + 1), capacity)
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        """Invalidate the bin's previous swap candidates and index its current contents."""
        self.versions[bin_id] += 1
        load = sum(self.bins[bin_id])
        for subset in _swap_subsets(self.bins[bin_id]) if load < self.capacity else ():
            key = len(subset) - 1, sum(subset)
            heapq.heappush(
                self.offers[key], (load, bin_id, self.versions[bin_id], subset)
            )
            self.least_fill[key] = min(self.least_fill[key], load)

    def _emptiest_offer(self, key: tuple[int, int]) -> tuple:
        """Drop stale heap entries and return the least-loaded bin's candidate, or a full-bin sentinel if none."""
        heap = self.offers[key]
        while heap and heap[0][2] != self.versions[heap[0][1]]:
            heapq.heappop(heap)
        return heap[0] if heap else (self.capacity, None, None, ())

    def _most_promising(self, bin_id: int) -> tuple[tuple, tuple[int, int]] | None:
        """Return the outgoing subset and incoming candidate key with the highest estimated gain, or None if no gain.

        A net transfer of ``d`` from a bin with load ``other`` increases the sum of squared loads by
        ``2 d (load + d - other)``.
        """
        load = sum(self.bins[bin_id])
        transfers = np.arange(1, self.capacity - load + 1)
        subsets = [(), *_swap_subsets(self.bins[bin_id])]
        incoming_sums = (
            np.array([sum(subset) for subset in subsets])[:, None] + transfers
        )
        gains = transfers * (load + transfers - self.least_fill[:, incoming_sums])
        gains[1, [len(subset) == 2 for subset in subsets]] = 0
        size_idx, subset_idx, transfer_idx = np.unravel_index(
            gains.argmax(), gains.shape
        )
        return (
            (
                subsets[subset_idx],
                (int(size_idx), int(incoming_sums[subset_idx, transfer_idx])),
            )
            if gains[size_idx, subset_idx, transfer_idx] > 0
            else None
        )

    def fill_up(self, bin_id: int) -> bool:
        """Apply the bin's best swap until no improving swap remains. Return whether any swap was made."""
        current_bin, swapped = self.bins[bin_id], False
        self.versions[bin_id] += 1
        while 0 < sum(current_bin) < self.capacity and (
            best_swap := self._most_promising(bin_id)
        ):
            outgoing, key = best_swap
            other_load, other_id, _, incoming = self._emptiest_offer(key)
            if other_load > self.least_fill[key]:
                self.least_fill[key] = other_load
                continue
            for subset, source, target in (
                (outgoing, current_bin, self.bins[other_id]),
                (incoming, self.bins[other_id], current_bin),
            ):
                for length in subset:
                    source.remove(length)
                    target.append(length)
            self._offer(other_id)
            swapped = True
        self._offer(bin_id)
        return swapped


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Apply moves, 1-for-1 swaps and 2-for-1 swaps between underfull bins while the sum of squared loads increases.

    Each step shifts load towards a fuller bin, which concentrates free space in a few bins until they are
    empty. The search stops at a local optimum, or when the bin count reaches the lower bound for the total length.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    improved = True
    while improved and len(bins) > min_bins:
        underfull = sorted(
            (lengths for lengths in bins if sum(lengths) < capacity),
            key=sum,
            reverse=True,
        )
        swap_index = _SwapIndex(underfull, capacity)
        improved = any([swap_index.fill_up(bin_id) for bin_id in range(len(underfull))])
        bins = [lengths for lengths in bins if lengths]
    return bins


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and in-bin offset of each length. Lengths must be between 1 and ``capacity``."""
    bins = improve_by_swaps(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    slots = sorted(
        (length, bin_id, end - length)
        for bin_id, bin_lengths in enumerate(bins)
        for length, end in zip(bin_lengths, accumulate(bin_lengths))
    )
    assignments = np.empty((len(lengths), 3), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = slots
    return assignments[:, 1], assignments[:, 2]
