"""Tests that stratified splits and folds have exact sizes and are deterministic for a given set of posts."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storypulse.domain import TIERS
from storypulse.operators.splits import (
    FOLDS,
    TEST_SHARE,
    compute_fold_offsets,
    allocate_test_counts,
    with_split,
)
from storypulse.plans.preparation import stratified_folds


def make_tiered_posts(spark, sizes):
    tiers = [tier for tier, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(tiers)), "post_id bigint, tier string")


def test_remainder_ties_go_to_lower_tier():
    assert allocate_test_counts({"Low": 3, "Mid": 3, "Viral": 3}) == {
        "Low": 1,
        "Mid": 1,
        "Viral": 0,
    }


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=4))
def test_folds_are_balanced_within_and_across_tiers(counts):
    sizes = dict(zip(TIERS, counts))
    offsets = compute_fold_offsets(sizes, TEST_SHARE, FOLDS)
    assert sum(tier_offsets[0] for tier_offsets in offsets.values()) == -(
        -sum(counts) // 5
    )
    fold_sizes = np.array(
        [
            [end - start for start, end in pairwise([*offsets[tier], sizes[tier]])]
            for tier in sizes
        ]
    )
    assert (
        fold_sizes.min() >= 0
        and np.ptp(fold_sizes, axis=1).max() <= 1
        and np.ptp(fold_sizes.sum(axis=0)) <= 1
    )


def test_split_has_exact_sizes_and_is_random_but_reproducible(spark):
    posts = make_tiered_posts(
        spark, {"Low": 500, "Mid": 700, "High": 500, "Viral": 300, "other": 9, None: 9}
    )
    rows = with_split(posts).collect()
    sizes = Counter((row.split, row.fold, row.tier) for row in rows)
    assert [sizes["test", None, tier] for tier in TIERS] == [100, 140, 100, 60]
    assert all(
        [sizes["train", fold, tier] for tier in TIERS] == [80, 112, 80, 48]
        for fold in range(FOLDS)
    )
    assert len(rows) == 2000
    test_ids = [
        row.post_id for row in rows if row.split == "test" and row.tier == "Low"
    ]
    assert np.mean(test_ids) == pytest.approx(250, abs=40)
    assert sorted(
        with_split(posts.orderBy(-posts.post_id).repartition(3)).collect()
    ) == sorted(rows)


@pytest.mark.parametrize(
    ("sizes", "folds"),
    [({}, []), ({"Mid": 1}, [None]), ({"Low": 1, "Viral": 3}, [None, 0, 1, 2])],
)
def test_fewer_rows_than_folds(spark, sizes, folds):
    assert Counter(
        row.fold for row in with_split(make_tiered_posts(spark, sizes)).collect()
    ) == Counter(folds)


def test_edge_case_rows_are_stratified_by_valid_tiers(spark, odd_dir):
    rows = stratified_folds(spark, odd_dir).collect()
    sizes = Counter(row.tier for row in rows)
    assert set(sizes) == {"Low", "Mid", "Viral"}
    expected = allocate_test_counts(
        {tier: sizes[tier] for tier in TIERS if tier in sizes}
    )
    assert Counter(row.tier for row in rows if row.split == "test") == expected
