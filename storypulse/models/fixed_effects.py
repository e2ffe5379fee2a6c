"""Two-way (group and period) fixed-effects regression, with standard errors clustered by group.

The number of groups is unbounded, so group intercepts are never estimated: demeaning within each group removes
them. Periods are few, and are partialled out of the resulting cross products with linear algebra. Spark aggregates
each group map-side, so a very large group causes no skew, and only small matrices are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, covar_pop, inline, struct

from storypulse.functions.arrays import literal_map
from storypulse.functions.numeric import varies
from storypulse.operators.reshape import collect_at_most
from storypulse.parallel import run_concurrently

MAX_PERIOD_PAIRS = 1_000_000

# A linear combination of features, or of periods, that retains less than this fraction of its variance is
# treated as constant.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FixedEffectsResult:
    """Pooled OLS and fixed-effects coefficients for each feature. A fit with no unique solution is None."""

    rows: int
    groups: int
    pooled: np.ndarray | None = None
    within: np.ndarray | None = None
    errors: np.ndarray | None = None


def _symmetric_from_upper(upper: Sequence[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = matrix.T[np.triu_indices(size)] = upper
    return matrix


def _centered_cross_product(x: Column | str, y: Column | str) -> Column:
    """Return an aggregate expression for the sum of products of two mean-centered columns."""
    return covar_pop(x, y) * count("*")


def _within_group_scatter(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> tuple[int, np.ndarray]:
    """Return the number of groups and the within-group scatter matrix of the columns."""
    column_pairs = combinations_with_replacement(columns, 2)
    cross_products = {
        f"_{i}": _centered_cross_product(*pair) for i, pair in enumerate(column_pairs)
    }
    per_group_df = rows.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in cross_products.items()]
    )
    num_groups, *upper = per_group_df.agg(
        count("*"), *map(F.sum, cross_products)
    ).first()
    return num_groups, _symmetric_from_upper(upper, len(columns))


def _estimate_period_effects(
    rows: DataFrame, group: str, period: str, columns: Sequence[str]
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the periods, each column's period effects controlling for group, and the scatter they explain."""
    group_window = Window.partitionBy(group)
    n = col("_n")
    cells_df = rows.groupBy(group, period).agg(
        count("*").alias("_n"), *[F.sum(name).alias(name) for name in columns]
    )
    share = n / F.sum(n).over(group_window)
    cells_df = cells_df.select(
        period,
        n,
        share.alias("_share"),
        collect_list(struct(col(period).alias("_other"), n.alias("_theirs")))
        .over(group_window)
        .alias("_all"),
        *[
            (col(name) - share * F.sum(name).over(group_window)).alias(name)
            for name in columns
        ],
    )
    # Pairing a period with itself counts each of its cells once, so the diagonal has the period's row count and sums.
    aggregates = F.sum(col("_share") * col("_theirs")), F.sum(n), *map(F.sum, columns)
    pairs_df = (
        cells_df.select("*", inline("_all")).groupBy(period, "_other").agg(*aggregates)
    )
    pair_rows = sorted(collect_at_most(pairs_df, MAX_PERIOD_PAIRS, "pairs of periods"))

    periods, _, _, sizes, *deviations = zip(
        *(row for row in pair_rows if row[0] == row[1])
    )
    period_index = {value: i for i, value in enumerate(periods)}
    scale = np.array(sizes)[:, None] ** -0.5
    scatter = np.diag(np.array(sizes, float))
    for period_a, period_b, overlap, *_ in pair_rows:
        scatter[period_index[period_a], period_index[period_b]] -= overlap
    # Period effects are identified only up to a constant within each set of periods connected by shared groups.
    eigenvalues, eigenvectors = np.linalg.eigh(scale * scatter * scale.T)
    whitened = (
        scale
        * eigenvectors[:, eigenvalues > _VARIANCE_TOLERANCE]
        / np.sqrt(eigenvalues[eigenvalues > _VARIANCE_TOLERANCE])
    )
    projected = whitened.T @ np.array(deviations).T
    return list(periods), whitened @ projected, projected.T @ projected


def _solve(scatter: np.ndarray, total_variation: np.ndarray) -> np.ndarray | None:
    """Regress the last column on the others and return the coefficients, or None if the system is singular."""
    feature_scatter = scatter[:-1, :-1]
    scale = total_variation**-0.5
    if (
        np.linalg.eigvalsh(feature_scatter * np.outer(scale, scale)).min()
        <= _VARIANCE_TOLERANCE
    ):
        return None
    return np.linalg.solve(feature_scatter, scatter[:-1, -1])


def fit_fixed_effects(
    rows: DataFrame, features: Sequence[str], target: str, group: str, period: str
) -> FixedEffectsResult:
    """Regress ``target`` on ``features``, both by pooled OLS and with ``group`` and ``period`` fixed effects.

    Values must be non-null and finite, and ``period`` must be an int column. ``rows`` is scanned five times, so
    persist it first. The sandwich standard errors have no small-sample correction and require at least two groups.
    """
    columns = [*features, target]
    num_rows, *has_variance = rows.agg(
        count("*"), *[varies(col(name)) for name in features]
    ).first()
    if not num_rows:
        return FixedEffectsResult(0, 0)
    scatter_jobs = [
        partial(_within_group_scatter, rows, by, columns) for by in ([], [group])
    ]
    (
        (_, total_scatter),
        (num_groups, within_scatter),
        (periods, period_effects, period_scatter),
    ) = run_concurrently(
        [*scatter_jobs, partial(_estimate_period_effects, rows, group, period, columns)]
    )
    if not all(has_variance):
        return FixedEffectsResult(num_rows, num_groups)
    net_scatter = within_scatter - period_scatter
    total_variation = total_scatter.diagonal()[:-1]
    pooled_coefs = _solve(total_scatter, total_variation)
    within_coefs = _solve(net_scatter, total_variation)
    if within_coefs is None or num_groups < 2:
        return FixedEffectsResult(num_rows, num_groups, pooled_coefs, within_coefs)

    period_effect = literal_map(
        dict(zip(periods, period_effects.tolist())), "int", "array<double>"
    )[col(period)]
    adjusted_df = rows.withColumns(
        {name: col(name) - period_effect[i] for i, name in enumerate(columns)}
    )
    residual = col(target) - sum(
        col(name) * coef for name, coef in zip(features, within_coefs.tolist())
    )
    cluster_scores_df = adjusted_df.groupBy(group).agg(
        *[_centered_cross_product(name, residual).alias(name) for name in features]
    )
    inverse = np.linalg.inv(net_scatter[:-1, :-1]).tolist()
    influences = [
        sum(col(name) * weight for name, weight in zip(features, weights))
        for weights in inverse
    ]
    variances = cluster_scores_df.agg(
        *[F.sum(influence * influence) for influence in influences]
    ).first()
    return FixedEffectsResult(
        num_rows, num_groups, pooled_coefs, within_coefs, np.sqrt(np.array(variances))
    )
