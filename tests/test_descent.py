"""Tests that column-wise and row-wise tree traversal reach the same leaves."""

from types import SimpleNamespace

import numpy as np
import pytest

from storypulse.models.trees import find_leaves, find_leaves_columnwise


@pytest.mark.parametrize("splits", [0, 1, 40, 900])
def test_columnwise_traversal_matches_rowwise(splits):
    rng = np.random.default_rng(splits)
    num_nodes = 2 + 2 * splits
    trees = SimpleNamespace(
        feature=rng.integers(0, 30, num_nodes),
        cut=np.full(num_nodes, 2**31 - 1),
        left=np.arange(num_nodes),
    )
    for child in range(2, num_nodes, 2):
        leaf = rng.choice(np.flatnonzero(trees.left[:child] == np.arange(child)))
        trees.left[leaf], trees.cut[leaf] = child, rng.integers(20, 44)
    bins = rng.integers(0, 64, (5000, 30), np.uint8)
    row_indices = np.arange(5000)
    for root in 0, 1:
        assert np.array_equal(
            find_leaves_columnwise(trees, bins.T, root),
            find_leaves(trees, bins, row_indices, np.full(5000, root)),
        )
        assert len(find_leaves_columnwise(trees, bins[:0].T, root)) == 0
