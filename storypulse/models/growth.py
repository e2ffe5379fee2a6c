"""Level-wise tree growth for one boosting iteration, with one pass per level and no shuffling of rows.

Each pass aggregates only the rows in the smaller child (by weight) of each split. The sibling's histogram is derived
by subtraction from the parent's, so below the roots at most half of the weight is aggregated and half of the
histograms are sent. Sums are exact, so a tree does not depend on partitioning, task retries or where it is grown.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from storypulse.models.histograms import MAX_BINS, Histogram, find_best_splits
from storypulse.models.trees import Grove, find_leaves_columnwise

# Maximum number of partial histograms combined in a single merge.
MERGE_FAN_IN = 32


class SplitParams(NamedTuple):
    """Hyperparameters for splitting nodes and computing leaf values."""

    bins: int
    max_depth: int
    min_weight: float
    ridge: float
    learning_rate: float


class TreeLevel(NamedTuple):
    """The state of partially grown trees that tasks need to process one level.

    ``places`` maps each node to its index among the nodes to aggregate, or -1. ``candidates`` holds the features
    that each of those nodes may split on, which are the same within a tree.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int
    places: np.ndarray
    candidates: np.ndarray


class Placed(NamedTuple):
    """A block of rows and their node assignments in all trees of an iteration. Rows are not duplicated per tree.

    ``gradients`` holds hessians and gradients by tree and row; the hessian is zero for unsampled rows.
    ``nodes`` holds each row's current node in each tree, either at ``depth`` or a shallower leaf.
    ``bins`` is read one feature at a time, so it is stored in column-major order.
    """

    bins: np.ndarray
    gradients: np.ndarray | None
    nodes: np.ndarray
    depth: int

    @classmethod
    def at_roots(cls, bins: np.ndarray, num_trees: int, depth: int = 0) -> "Placed":
        """Assign rows to the root of each tree or subtree, with gradients not yet computed."""
        roots = np.arange(num_trees, dtype=np.int16)[:, None].repeat(len(bins), axis=1)
        return cls(np.asfortranarray(bins), None, roots, depth)

    def moved_to(self, level: TreeLevel) -> "Placed":
        """Return the block with its node assignments updated for any new splits in ``level``."""
        if level.depth == self.depth:
            return self
        nodes = [
            find_leaves_columnwise(level, self.bins.T, root)
            for root in range(len(self.nodes))
        ]
        return self._replace(nodes=np.array(nodes), depth=level.depth)

    def summary(self, level: TreeLevel, num_bins: int) -> Histogram:
        """Build the histogram of the sampled rows in the nodes requested by ``level``."""
        accumulator = HistogramAccumulator(level, num_bins)
        accumulator.add(self)
        return accumulator.histogram()


class HistogramAccumulator:
    """Accumulates the histogram of a level's requested nodes over a task's row blocks."""

    def __init__(self, level: TreeLevel, num_bins: int):
        num_nodes, num_slots = level.candidates.shape
        # Pack the hessian and gradient into one complex number to accumulate both in a single operation.
        self._level = level
        self._sums = np.zeros((num_slots, num_nodes, num_bins), complex)

    def add(self, block: Placed) -> None:
        """Accumulate the sampled rows of a block, which must already be routed to this level."""
        level, (num_slots, num_nodes, num_bins) = self._level, self._sums.shape
        if level.depth == 0 and num_nodes == len(block.nodes):
            self._add_at_roots(block)
            return
        for node_idx, hessian, gradient in zip(
            level.places.take(block.nodes), *block.gradients
        ):
            selected = np.flatnonzero((node_idx >= 0) & (hessian > 0))
            if not len(selected):
                continue
            offsets = node_idx.take(selected).astype(np.intp) * num_bins
            packed = np.empty(len(selected), complex)
            packed.real, packed.imag = hessian.take(selected), gradient.take(selected)
            for total, feature in zip(
                self._sums.reshape(num_slots, num_nodes * num_bins),
                level.candidates[node_idx[selected[0]]],
            ):
                np.add.at(
                    total, offsets + block.bins[:, feature].take(selected), packed
                )

    def _add_at_roots(self, block: Placed) -> None:
        """Accumulate at the roots, where rows need no filtering and each feature's bins are reused across trees."""
        packed = np.empty(block.nodes.shape, complex)
        packed.real, packed.imag = block.gradients * (block.gradients[0] > 0)
        for feature in np.unique(self._level.candidates):
            cells = block.bins[:, feature].astype(np.intp)
            for tree, slot in np.argwhere(self._level.candidates == feature):
                np.add.at(self._sums[slot, tree], cells, packed[tree])

    def histogram(self) -> Histogram:
        """Return the accumulated histogram."""
        return Histogram.of_full(
            self._sums.view(float).reshape(*self._sums.shape, 2).transpose(3, 1, 0, 2)
        )


class Frontier:
    """The leaves that may still be split, all at the same depth. ``inputs`` has one row of candidate features per tree."""

    def __init__(self, grove: Grove, inputs: np.ndarray, rules: SplitParams):
        self.grove = grove
        self.inputs = inputs
        self.rules = rules
        self._counted = np.arange(len(grove))
        self._siblings = np.arange(0)
        self._parents = np.zeros((2, 0, inputs.shape[1], rules.bins))

    @property
    def nodes(self) -> np.ndarray:
        """The frontier nodes; empty once the trees are fully grown."""
        return np.concatenate([self._counted, self._siblings])

    @property
    def depth(self) -> int:
        """The current maximum depth of the trees."""
        return int(self.grove.depth.max())

    def level(self) -> TreeLevel:
        """Return the current trees and the nodes to aggregate next, downcast to minimize serialized size."""
        grove, requested_nodes = self.grove, self._counted
        split_arrays = (
            grove.feature,
            np.minimum(grove.cut, MAX_BINS).astype(np.uint8),
            grove.left.astype(np.int16),
        )
        request_arrays = grove.places(requested_nodes).astype(np.int16), self.inputs[
            grove.root[requested_nodes]
        ].astype(np.int16)
        return TreeLevel(*map(np.copy, split_arrays), self.depth, *request_arrays)

    def split(self, histograms: Iterable[Histogram]) -> None:
        """Split all frontier nodes, given any number of partial histograms for the nodes requested by :meth:`level`."""
        grove = self.grove
        nodes = self.nodes
        num_slots = self.inputs.shape[1]
        params = self.rules
        dense = np.zeros((2, len(nodes), num_slots, params.bins))
        for cells, sums, _ in histograms:
            for total, partial_sums in zip(dense.reshape(2, -1), sums):
                total += np.bincount(cells, partial_sums, len(total))
        np.subtract(
            self._parents,
            dense[:, : len(self._siblings)],
            out=dense[:, len(self._counted) :],
        )

        splits = find_best_splits(
            Histogram.of_full(dense), num_slots, params.min_weight, params.ridge
        ).centred()
        children = grove.split(nodes, self.inputs[grove.root[nodes]], splits).reshape(
            -1, 2
        )
        smaller, larger = np.take_along_axis(
            children, grove.sums[children, 0].argsort(axis=1), axis=1
        ).T
        splittable = (grove.sums[larger, 0] >= 2 * params.min_weight) & (
            grove.depth[larger] < params.max_depth
        )
        self._counted, self._siblings = smaller[splittable], larger[splittable]
        self._parents = dense.take(splits.node[splits.gain > 0][splittable], axis=1)

    def cutting(self, node: int) -> "Frontier":
        """Return a frontier rooted at ``node``, so that its subtree can be grown separately."""
        return Frontier(self.grove.cutting(np.array([node])), self.inputs, self.rules)

    def graft(self, node: int, subtree: Grove) -> None:
        """Attach a fully grown subtree at ``node``. This must be done for either all frontier nodes or none."""
        self.grove.graft(np.array([node]), subtree)
        self._counted = self._siblings = np.arange(0)

    def finish(self, block: Placed) -> Placed:
        """Finish growing the trees from a block of all their rows, and return it with its last node assignments."""
        while len(self._counted):
            level = self.level()
            block = block.moved_to(level)
            self.split([block.summary(level, self.rules.bins)])
        return block

    def values(self) -> np.ndarray:
        """Return each node's leaf value, scaled by the learning rate."""
        hessian, gradient = self.grove.sums.T
        return (
            self.rules.learning_rate * gradient / (hessian + self.rules.ridge)
        ).astype(np.float32)


def tree_reduce_summaries(
    summaries: RDD, merge: Callable, num_keys: int, max_partials: int = 1
) -> RDD:
    """Tree-reduce summaries keyed by ``(key, partition)`` until at most ``max_partials`` remain per key.

    Keys must be integers below ``num_keys``. No task merges more than ``MERGE_FAN_IN`` summaries for one key.
    """

    def assign_merge_group(record: tuple) -> tuple:
        (key, group), summary = record
        return (key, group // fan_in), summary

    def round_robin_partitioner(composite_key: tuple[int, int]) -> int:
        return composite_key[0] + num_keys * composite_key[1]

    fan_in = MERGE_FAN_IN
    num_partitions = num_groups = summaries.getNumPartitions()
    while num_groups > max_partials:
        num_groups = math.ceil(num_groups / fan_in)
        summaries = summaries.map(assign_merge_group).reduceByKey(
            merge, min(num_keys * num_groups, num_partitions), round_robin_partitioner
        )
    return summaries
