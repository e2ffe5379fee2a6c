"""Exact stratified train/test splits and cross-validation folds."""

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from storypulse.domain import SEED, TIERS
from storypulse.functions.arrays import literal_map
from storypulse.operators.preparation import tier_sizes
from storypulse.operators.quantiles import order_statistics

FOLDS = 5
TEST_SHARE = Fraction(1, 5)


def allocate_test_counts(
    sizes: Mapping[str, int], test_fraction: Fraction = TEST_SHARE
) -> dict[str, int]:
    """Allocate test rows to tiers by the largest remainder method, breaking ties in favour of the lower tier."""
    total_rows = sum(sizes.values())
    test_size = math.ceil(total_rows * test_fraction)
    test_counts = {tier: test_size * size // total_rows for tier, size in sizes.items()}
    tiers_by_remainder = sorted(
        sizes, key=lambda tier: -(test_size * sizes[tier] % total_rows)
    )
    for tier in tiers_by_remainder[: test_size - sum(test_counts.values())]:
        test_counts[tier] += 1
    return test_counts


def compute_fold_offsets(
    sizes: Mapping[str, int], test_fraction: Fraction, num_folds: int
) -> dict[str, list[int]]:
    """Return the starting rank of each fold within each tier. The tier's test rows come before the first fold.

    Remainder rows are assigned to folds round-robin, continuing across tiers, so the overall
    fold sizes also differ by at most one.
    """
    offsets, assigned_remainder = {}, 0
    for tier, test_count in allocate_test_counts(sizes, test_fraction).items():
        base_size, remainder = divmod(sizes[tier] - test_count, num_folds)
        fold_sizes = [
            base_size + ((fold - assigned_remainder) % num_folds < remainder)
            for fold in range(num_folds - 1)
        ]
        offsets[tier] = list(accumulate(fold_sizes, initial=test_count))
        assigned_remainder += remainder
    return offsets


def with_split(
    df: DataFrame,
    test_fraction: Fraction = TEST_SHARE,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Filter to rows with a known tier and add ``split`` and, for training rows, ``fold``.

    Each post gets a seeded hash of its ID, which is collision-free for 64-bit IDs. Only the hashes at
    the fold boundaries are looked up; rows are then labelled by comparing against them, so no tier
    is sorted and the result is independent of partitioning and row order.
    """
    tier = col("tier")
    hashed_df = df.filter(tier.isin(*TIERS)).withColumn(
        "_draw", xxhash64(lit(seed), "post_id")
    )
    fold_offsets = compute_fold_offsets(tier_sizes(hashed_df), test_fraction, num_folds)
    ranks = literal_map(fold_offsets, "string", "array<bigint>")[tier]
    boundary_rows = order_statistics(
        hashed_df, "_draw", ranks, ["tier"], few_groups=True, all_different=True
    ).collect()
    hash_by_rank = {(row.tier, row.rank): row.value for row in boundary_rows}
    boundaries_by_tier = {
        name: [hash_by_rank.get((name, rank)) for rank in offsets]
        for name, offsets in fold_offsets.items()
    }

    boundaries = literal_map(boundaries_by_tier, "string", "array<bigint>")[tier]
    fold = coalesce(
        *[
            when(col("_draw") >= boundaries[index], index)
            for index in reversed(range(num_folds))
        ]
    )
    split = when(col("fold").isNull(), "test").otherwise("train")
    return hashed_df.withColumn("fold", fold).select(
        *df.columns, split.alias("split"), "fold"
    )
