"""Flat-array representation of decision trees for training and prediction.

A node routes a row to ``left`` if its ``feature`` value is at most ``cut``, and otherwise to ``left + 1``. A leaf
points to itself and has a threshold that no value exceeds.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Protocol

import numpy as np

from storypulse.models.histograms import Splits

_LEVELS_PER_SWEEP = 3
_NO_THRESHOLD = np.int32(2**31 - 1)

# Up to this depth, a row's path fits in one byte and each level has few enough nodes to evaluate them on all rows.
_COLUMNWISE_LEVELS = 7


def splitmix64(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash keys and salt with SplitMix64, giving pseudorandom values that are deterministic across task retries."""
    state = keys + np.atleast_1d(salt).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def uniform(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Return a deterministic uniform sample in [0, 1) for each key and salt."""
    return (splitmix64(keys, salt) >> np.uint64(11)).view(np.int64) / 2.0**53


def generate_tree_keys(seed: int, num_trees: int) -> np.ndarray:
    """Generate one random key per tree."""
    return splitmix64(
        splitmix64(np.zeros(1, np.uint64), seed), np.arange(1, num_trees + 1)
    )


def sample_inputs(keys: np.ndarray, num_features: int, sample_size: int) -> np.ndarray:
    """Sample ``sample_size`` feature indices without replacement for each key, in random order."""
    return np.argsort(splitmix64(keys[:, None], np.arange(num_features) + 3), axis=1)[
        :, :sample_size
    ]


class RoutingArrays(Protocol):
    """The arrays needed to traverse a set of trees, with one entry per node."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray


def find_child_nodes(
    trees: RoutingArrays, matrix: np.ndarray, offsets: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Advance each row one level from its current node. Rows are given by their offsets in the flattened matrix."""
    return trees.left.take(nodes) + (
        matrix.take(offsets + trees.feature.take(nodes)) > trees.cut.take(nodes)
    )


def find_leaves(
    trees: RoutingArrays, matrix: np.ndarray, row_ids: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row in ``row_ids`` reaches, starting from the corresponding entry of ``nodes``."""
    values = matrix.ravel()
    offsets = row_ids * matrix.shape[1]
    leaves = nodes.copy()
    active_idx = np.arange(len(nodes))
    while len(internal_idx := np.flatnonzero(trees.left.take(nodes) != nodes)):
        if len(internal_idx) < len(nodes):
            active_idx = active_idx.take(internal_idx)
            nodes = nodes.take(internal_idx)
            offsets = offsets.take(internal_idx)
        for _ in range(_LEVELS_PER_SWEEP):
            nodes = find_child_nodes(trees, values, offsets, nodes)
        leaves[active_idx] = nodes
    return leaves


def find_leaves_columnwise(
    trees: RoutingArrays, columns: np.ndarray, root: int
) -> np.ndarray:
    """Return the leaf that each row reaches in one tree, given a matrix of shape (features, rows).

    Near the root, comparing a whole column per node is several times faster than looking up each row's node.
    """
    paths = np.zeros(columns.shape[1], np.uint8)
    level_nodes = np.array([root], trees.left.dtype)
    while (is_internal := trees.left[level_nodes] != level_nodes).any() and len(
        level_nodes
    ) < 2**_COLUMNWISE_LEVELS:
        goes_right = np.zeros(len(paths), bool)
        split_nodes = level_nodes[is_internal]
        for path, feature, cut in zip(
            np.flatnonzero(is_internal).tolist(),
            trees.feature[split_nodes],
            trees.cut[split_nodes].tolist(),
        ):
            goes_right |= (paths == path) & (columns[feature] > cut)
        paths += paths + goes_right.view(np.uint8)
        level_nodes = trees.left[level_nodes].repeat(2)
        level_nodes[1::2] += is_internal
    nodes = level_nodes.take(paths)
    active_rows = np.flatnonzero(is_internal.take(paths)) if is_internal.any() else ()
    while len(active_rows):
        current = nodes.take(active_rows)
        nodes[active_rows] = current = trees.left.take(current) + (
            columns[trees.feature.take(current), active_rows] > trees.cut.take(current)
        )
        active_rows = active_rows[trees.left.take(current) != current]
    return nodes


@dataclass
class Grove:
    """A small group of trees trained together on binned features. The roots come first in the node arrays.

    Besides its routing arrays, each node has a random ``key``, its tree's ``root``, its ``depth``, the ``sums`` of
    its rows' statistics, its split ``gain`` and the lowest non-empty bin ``above`` its threshold.
    """

    key: np.ndarray
    root: np.ndarray
    depth: np.ndarray
    sums: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    above: np.ndarray

    @classmethod
    def of_leaves(
        cls, key: np.ndarray, root: np.ndarray, depth: np.ndarray, sums: np.ndarray
    ) -> "Grove":
        """Create a tree group consisting only of leaf nodes."""
        num_nodes = len(key)
        routing_arrays = (
            np.zeros(num_nodes, np.int16),
            np.full(num_nodes, _NO_THRESHOLD),
            np.arange(num_nodes),
        )
        split_arrays = np.zeros(num_nodes, np.float32), np.zeros(num_nodes, np.int32)
        return cls(
            key,
            root.astype(np.int16),
            depth.astype(np.int16),
            sums,
            *routing_arrays,
            *split_arrays,
        )

    @classmethod
    def plant(cls, keys: np.ndarray, num_stats: int) -> "Grove":
        """Initialize a tree group with one root node per key."""
        return cls.of_leaves(
            keys,
            np.arange(len(keys)),
            np.zeros(len(keys)),
            np.zeros((len(keys), num_stats)),
        )

    def __len__(self) -> int:
        return len(self.left)

    @property
    def roots(self) -> np.ndarray:
        """The root node index of each tree."""
        return np.flatnonzero(self.depth == 0)

    @property
    def is_leaf(self) -> np.ndarray:
        """A boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self))

    def places(self, nodes: np.ndarray) -> np.ndarray:
        """Map every node to its position in ``nodes``, or -1 if it is absent."""
        positions = np.full(len(self), -1, dtype=np.int32)
        positions[nodes] = np.arange(len(nodes))
        return positions

    def split(
        self, frontier: np.ndarray, candidate_features: np.ndarray, splits: Splits
    ) -> np.ndarray:
        """Apply the splits found among the ``frontier`` nodes' candidate features and return the new node indices."""
        children = self.branch(frontier, candidate_features, splits, len(self))
        self.extend([children])
        return children.left

    def branch(
        self,
        frontier: np.ndarray,
        candidate_features: np.ndarray,
        splits: Splits,
        start_id: int,
    ) -> "Grove":
        """Like :meth:`split`, but return the new nodes, numbered from ``start_id``, instead of appending them."""
        self.sums[frontier[splits.node]] = splits.total
        valid_splits = splits.at(np.flatnonzero(splits.gain > 0))
        parents = frontier[valid_splits.node]
        self.feature[parents] = candidate_features[valid_splits.node, valid_splits.slot]
        self.cut[parents], self.above[parents] = valid_splits.cut, valid_splits.above
        self.gain[parents] = valid_splits.gain
        self.left[parents] = start_id + 2 * np.arange(len(parents))

        children = Grove.of_leaves(
            splitmix64(self.key[parents], np.c_[1:3]).T.ravel(),
            self.root[parents].repeat(2),
            self.depth[parents].repeat(2) + 1,
            np.hstack(
                [valid_splits.left, valid_splits.total - valid_splits.left]
            ).reshape(-1, self.sums.shape[1]),
        )
        children.left += start_id
        return children

    def cutting(self, leaves: np.ndarray) -> "Grove":
        """Copy the given leaves into a new tree group so their subtrees can be trained separately."""
        return Grove.of_leaves(
            self.key[leaves], self.root[leaves], self.depth[leaves], self.sums[leaves]
        )

    def pruned_to(self, leaves: np.ndarray) -> tuple["Grove", np.ndarray]:
        """Return a copy with only the splits on the paths to ``leaves``, without gains, and the leaves' new indices."""
        internal_nodes = np.flatnonzero(~self.is_leaf)
        parent = np.arange(len(self))
        parent[self.left[internal_nodes]] = parent[self.left[internal_nodes] + 1] = (
            internal_nodes
        )
        on_path = np.zeros(len(self), bool)
        nodes = parent[leaves]
        while len(nodes := np.unique(nodes[~on_path[nodes]])):
            on_path[nodes], nodes = True, parent[nodes]

        retained_nodes = np.flatnonzero(on_path[parent] | (self.depth == 0))
        pruned = self.cutting(retained_nodes)
        new_ids = self.places(retained_nodes)
        is_split = on_path[retained_nodes]
        pruned.feature[is_split], pruned.cut[is_split] = (
            self.feature[on_path],
            self.cut[on_path],
        )
        pruned.left[is_split] = new_ids[self.left[on_path]]
        return pruned, new_ids[leaves]

    def thresholds(self, edges: np.ndarray) -> np.ndarray:
        """Convert bin thresholds to feature values, given each feature's upper bin edges (the last is infinite)."""
        return edges[self.feature, np.minimum(self.cut, edges.shape[1] - 1)]

    def graft(self, leaves: np.ndarray, subtrees: "Grove") -> None:
        """Replace ``leaves`` with the subtrees trained from their copies (see :meth:`cutting`)."""
        new_ids = np.concatenate(
            [leaves, len(self) + np.arange(len(subtrees) - len(leaves))]
        )
        subtrees.left = new_ids[subtrees.left]
        for field in fields(self):
            getattr(self, field.name)[leaves] = getattr(subtrees, field.name)[
                : len(leaves)
            ]
        self.extend([subtrees], len(leaves))

    def extend(self, others: Sequence["Grove"], start: int = 0) -> None:
        """Append each other group's nodes from ``start`` on. Their indices must already match their final positions."""
        for field in fields(self):
            new_arrays = [getattr(other, field.name)[start:] for other in others]
            setattr(
                self,
                field.name,
                np.concatenate([getattr(self, field.name), *new_arrays]),
            )
