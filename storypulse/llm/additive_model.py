"""A generalised additive model with pairwise interactions (Lou et al. 2012 and 2013) for binary classification.

The log odds are a sum of lookup tables: one over the bins of each feature and one over the coarser bins of
each selected feature pair. Tables are trained by cyclic boosting: each round updates every table in turn with
one shallow tree, fitted to the current gradients and restricted to that table's features.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``ridge`` is an L2 penalty added to each leaf's Hessian, which shrinks small leaves."""

    rounds: int = 100
    rate: float = 0.05
    bins: int = 64
    leaves: int = 3
    pairs: int = 8
    pair_rounds: int = 30
    pair_bins: int = 16
    ridge: float = 5.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two features, with one axis and one set of bin edges per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def empty(
        cls, rows: np.ndarray, features: tuple[int, ...], num_bins: int
    ) -> "Term":
        """Create a zero-initialised term with quantile bins computed from ``rows``."""
        edges = tuple(
            np.unique(np.quantile(rows[:, feature], np.arange(1, num_bins) / num_bins))
            for feature in features
        )
        return cls(features, edges, np.zeros([len(axis) + 1 for axis in edges]))

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's flat index into the table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradient_histogram(
    cells: np.ndarray, shape: tuple[int, ...], labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss per cell, stacked along the last axis."""
    sums = [
        np.bincount(cells, weights, math.prod(shape))
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*shape, 2)


def _leaf_gain(sums: np.ndarray, ridge: float) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + ridge)


def _find_best_split(
    histogram: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gain of the best split along the last bin axis and the number of bins to its left."""
    left = np.cumsum(histogram, axis=-2)
    gains = _leaf_gain(left, ridge) + _leaf_gain(left[..., -1:, :] - left, ridge)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _grow_main_effect_tree(
    histogram: np.ndarray, settings: BoostingParams
) -> list[tuple[slice, ...]]:
    """Grow a single-feature tree by repeatedly splitting the leaf with the highest gain, and return its leaves."""
    splits = [0, len(histogram)]
    for _ in range(settings.leaves - 1):
        candidates = []
        for start, stop in zip(splits, splits[1:]):
            gain, split = _find_best_split(histogram[start:stop], settings.ridge)
            candidates.append(
                (
                    gain
                    - _leaf_gain(histogram[start:stop].sum(axis=0), settings.ridge),
                    start + split,
                )
            )
        splits = sorted({*splits, max(candidates)[1]})
    return [(slice(start, stop),) for start, stop in zip(splits, splits[1:])]


def _grow_interaction_tree(
    histogram: np.ndarray, settings: BoostingParams
) -> list[tuple[slice, ...]]:
    """Return the four leaves of the best tree that splits on one feature at the root and the other in each child."""
    trees = []
    for axis_order, grid in ((1, histogram), (-1, histogram.swapaxes(0, 1))):
        left = np.cumsum(grid, axis=0)
        gains, splits = _find_best_split(
            np.stack([left, left[-1] - left]), settings.ridge
        )
        root_split = gains.sum(axis=0).argmax()
        children = zip(
            (slice(root_split + 1), slice(root_split + 1, None)), splits[:, root_split]
        )
        leaves = [
            (child, part)[::axis_order]
            for child, split in children
            for part in (slice(split), slice(split, None))
        ]
        trees.append((gains[:, root_split].sum(), leaves))
    return max(trees, key=lambda tree: tree[0])[1]


def _leaf_sums(histogram: np.ndarray, leaf: tuple[slice, ...]) -> np.ndarray:
    return histogram[leaf].reshape(-1, 2).sum(axis=0)


def _boost(
    terms: Sequence[Term],
    grow_tree: Callable,
    rounds: int,
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    settings: BoostingParams,
) -> None:
    """Run cyclic boosting, adding each new tree to its term's table and to ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(rounds):
        for term, cells in zip(terms, cells_by_term):
            histogram = _gradient_histogram(
                cells, term.table.shape, labels, _sigmoid(log_odds)
            )
            step = np.zeros_like(term.table)
            for leaf in grow_tree(histogram, settings):
                gradient, hessian = _leaf_sums(histogram, leaf)
                step[leaf] = settings.rate * gradient / (hessian + settings.ridge)
            term.table[...] += step
            log_odds += step.take(cells)


def _select_interactions(
    rows: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, settings: BoostingParams
) -> list[Term]:
    """Return empty terms for the feature pairs on which a single tree best fits the main-effect residuals."""
    feature_terms = [
        Term.empty(rows, (feature,), settings.pair_bins)
        for feature in range(rows.shape[1])
    ]
    bins = [term.cells(rows) for term in feature_terms]
    probs = _sigmoid(log_odds)

    def score_pair(pair: tuple[int, int]) -> float:
        shape = tuple(feature_terms[feature].table.size for feature in pair)
        histogram = _gradient_histogram(
            bins[pair[0]] * shape[1] + bins[pair[1]], shape, labels, probs
        )
        return sum(
            _leaf_gain(_leaf_sums(histogram, leaf), settings.ridge)
            for leaf in _grow_interaction_tree(histogram, settings)
        )

    ranked_pairs = sorted(
        combinations(range(len(feature_terms)), 2), key=score_pair, reverse=True
    )
    return [
        Term.empty(rows, pair, settings.pair_bins)
        for pair in ranked_pairs[: settings.pairs]
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept plus lookup tables. Model size is bounded by the settings, regardless of the number of rows."""

    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit the main effects, then the interactions. If a class is missing, predict the smoothed base rate."""
        num_positives = int(labels.sum())
        intercept = math.log((num_positives + 1) / (len(labels) - num_positives + 1))
        if num_positives in (0, len(labels)):
            return cls(intercept)
        log_odds = np.full(len(labels), intercept)
        main_effects = [
            Term.empty(rows, (feature,), settings.bins)
            for feature in range(rows.shape[1])
        ]
        _boost(
            main_effects,
            _grow_main_effect_tree,
            settings.rounds,
            rows,
            labels,
            log_odds,
            settings,
        )
        interactions = _select_interactions(rows, labels, log_odds, settings)
        _boost(
            interactions,
            _grow_interaction_tree,
            settings.pair_rounds,
            rows,
            labels,
            log_odds,
            settings,
        )
        return cls(intercept, (*main_effects, *interactions))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)

    def to_json(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        terms = [
            [term.features, [axis.tolist() for axis in term.edges], term.table.tolist()]
            for term in self.terms
        ]
        return {"intercept": self.intercept, "terms": terms}

    @classmethod
    def from_json(cls, data: dict) -> "AdditiveModel":
        """Load a model from the output of :meth:`to_json`."""
        terms = [
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in data["terms"]
        ]
        return cls(data["intercept"], tuple(terms))
