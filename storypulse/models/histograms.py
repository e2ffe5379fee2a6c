"""Mergeable histograms for finding decision tree splits.

Each task aggregates its rows into sums per tree node, candidate feature (slot) and bin. The sums are additive
across tasks, so the merged histogram gives the same splits as the full dataset.

The first statistic is always a positive weight and the others are weighted targets. A split's gain is
the increase in ``sum(target_sum**2) / (weight + ridge)``, which is the reduction in variance for a numeric target,
in Gini impurity for class indicators, and in second-order loss for gradients.
"""

from typing import NamedTuple

import numpy as np

BINS = 64
MAX_BINS = 255
MIN_WEIGHT = 2.0**-24

ROUNDING_TOLERANCE = 1e-12

# Below this many rows per node most cells are empty, so a sparse histogram is cheaper to build.
_DENSE_ROWS_PER_NODE = 24


class Histogram(NamedTuple):
    """A sparse histogram. ``sums`` has shape (statistics, cells); cell IDs are ``(node * slots + slot) * width + bin``."""

    cells: np.ndarray
    sums: np.ndarray
    width: int

    @classmethod
    def of_full(cls, dense: np.ndarray) -> "Histogram":
        """Build a sparse histogram from a dense array of shape (statistics, nodes, slots, bins)."""
        sums = dense.reshape(len(dense), -1)
        cells = np.flatnonzero(sums[0] > 0)
        return cls(cells.astype(np.int32), sums.take(cells, axis=1), dense.shape[-1])


class Splits(NamedTuple):
    """Each node's totals and best split. A split is valid only where ``gain`` is positive.

    ``cut`` is the highest bin that goes left and ``above`` is the lowest non-empty bin on the right.
    """

    node: np.ndarray
    total: np.ndarray
    gain: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    above: np.ndarray
    left: np.ndarray

    def at(self, indices: np.ndarray) -> "Splits":
        """Select the splits at ``indices``, in the given order."""
        return Splits(*(field.take(indices, axis=0) for field in self))

    def centred(self) -> "Splits":
        """Return the splits with each threshold moved to the midpoint of the empty bins between its two sides."""
        return self._replace(cut=(self.cut + self.above - 1) // 2)


def to_fixed_point(values: np.ndarray, step: float = MIN_WEIGHT) -> np.ndarray:
    """Round values to multiples of ``step``, so that their sums are exact and independent of summation order."""
    return np.rint(values / step) * step


def _sum_by_cell(cell_ids: np.ndarray, statistics, num_bins: int) -> Histogram:
    is_used = np.zeros(cell_ids.max(initial=0) + 1, dtype=bool)
    is_used[cell_ids] = True
    cells = np.flatnonzero(is_used)
    cell_to_index = np.empty(len(is_used), dtype=np.int32)
    cell_to_index[cells] = np.arange(len(cells))
    indices = cell_to_index[cell_ids].astype(np.intp)
    sums = [np.bincount(indices, values, len(cells)) for values in statistics]
    return Histogram(cells.astype(np.int32), np.array(sums, dtype=float), num_bins)


def _sum_by_sorting(
    cell_ids: np.ndarray, statistics: np.ndarray, num_bins: int
) -> Histogram:
    """Aggregate by sorting when there are too many cells to allocate. Each sort key has the row index in its low bits."""
    row_bits = len(cell_ids).bit_length()
    sorted_keys = np.sort(
        cell_ids << row_bits | np.arange(len(cell_ids))[:, None], axis=None
    )
    cell_ids = sorted_keys >> row_bits
    rows = sorted_keys & (1 << row_bits) - 1
    is_run_start = np.diff(cell_ids, prepend=-1) > 0
    indices = np.cumsum(is_run_start) - 1
    return Histogram(
        cell_ids[is_run_start],
        np.array([np.bincount(indices, values.take(rows)) for values in statistics]),
        num_bins,
    )


def pack_as_complex(statistics: np.ndarray) -> np.ndarray:
    """Pack pairs of statistics into complex numbers, so that each pair is copied and summed in one operation."""
    packed = statistics[::2].astype(complex)
    packed.imag[: len(statistics) // 2] = statistics[1::2]
    return packed


def build_dense_histogram(
    nodes: np.ndarray,
    bins: np.ndarray,
    statistics: np.ndarray,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Build a dense histogram of shape (statistics, ``num_nodes``, columns of ``bins``, ``num_bins``)."""
    packed = pack_as_complex(statistics)
    offsets = nodes.astype(np.intp) * num_bins
    sums = np.zeros((len(packed), bins.shape[1], num_nodes * num_bins), complex)
    for column in range(bins.shape[1]):
        cells = offsets + bins[:, column]
        for total, values in zip(sums[:, column], packed):
            np.add.at(total, cells, values)
    unpacked = (
        sums.view(float)
        .reshape(len(packed), bins.shape[1], num_nodes, num_bins, 2)
        .transpose(0, 4, 2, 1, 3)
    )
    return unpacked.reshape(-1, *unpacked.shape[2:])[: len(statistics)]


def histogram(
    nodes: np.ndarray, bins: np.ndarray, statistics: np.ndarray, num_bins: int = BINS
) -> Histogram:
    """Sum row statistics by node, slot and bin. ``bins`` has shape (rows, slots) and values below ``num_bins``.

    With one bin per distinct value, this sorts each node's values, as in an exact split search.
    """
    slots = bins.shape[1]
    num_nodes = int(nodes.max(initial=0)) + 1
    if num_bins > MAX_BINS or len(nodes) < num_nodes * _DENSE_ROWS_PER_NODE:
        cell_ids = (nodes.astype(np.intp) * num_bins * slots)[:, None] + np.arange(
            slots
        ) * num_bins
        cell_ids += bins
        if num_bins > MAX_BINS:
            return _sum_by_sorting(cell_ids, statistics, num_bins)
        return _sum_by_cell(
            cell_ids.ravel(), (values.repeat(slots) for values in statistics), num_bins
        )
    return Histogram.of_full(
        build_dense_histogram(nodes, bins, statistics, num_nodes, num_bins)
    )


def select_candidate_bins(
    bins: np.ndarray, rows: np.ndarray, candidates: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """For each of the given ``rows``, select the bins of its node's candidate features."""
    offsets = candidates.take(nodes, axis=0)
    offsets += rows[:, None] * bins.shape[1]
    return bins.take(offsets)


def merge(first: Histogram, second: Histogram) -> Histogram:
    """Merge two histograms by summing matching cells."""
    return _sum_by_cell(
        np.concatenate([first.cells, second.cells]),
        np.hstack([first.sums, second.sums]),
        first.width,
    )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.diff(sorted_values, prepend=-1) > 0)
    return starts, np.diff(starts, append=len(sorted_values))


def find_best_splits(
    hist: Histogram, slots: int, min_weight: float, ridge: float = 0.0
) -> Splits:
    """Find the best split of each non-empty node that leaves at least ``min_weight`` in both children."""

    def score(sums: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", sums[1:], sums[1:]) / (
            np.maximum(sums[0], min_weight) + ridge
        )

    cells, sums, num_bins = hist
    slot_starts, slot_lengths = _runs(cells // num_bins)
    node_starts = slot_starts[::slots]
    node_lengths = slot_lengths.reshape(-1, slots).sum(axis=1)

    # Every slot of a node sums to the node's total. Subtracting that total from the next slot's first cell
    # resets the cumulative sum at each slot boundary.
    slot_totals = np.add.reduceat(sums, slot_starts, axis=1)
    left = sums.copy()
    left[:, slot_starts[1:]] -= slot_totals[:, :-1]
    np.cumsum(left, axis=1, out=left)
    right = slot_totals.repeat(slot_lengths, axis=1) - left

    scores = (score(left) + score(right)) * (
        np.minimum(left[0], right[0]) >= min_weight
    )
    max_scores = np.maximum.reduceat(scores, node_starts)
    max_indices = np.flatnonzero(scores == max_scores.repeat(node_lengths))
    best = max_indices[np.searchsorted(max_indices, node_starts)]

    total = slot_totals[:, ::slots]
    gain = max_scores - score(total)
    gain[gain <= ROUNDING_TOLERANCE * max_scores] = 0
    split_bin = cells[best] % num_bins
    next_bin = cells.take(best + 1, mode="clip") % num_bins
    node, slot = np.divmod(cells[best] // num_bins, slots)
    return Splits(node, total.T, gain, slot, split_bin, next_bin, left[:, best].T)
