"""Expanding-window backtest of the ridge model: each year is predicted from all earlier years.

The ridge fit and its error metrics depend only on the means and co-moments of the features and target. So a single
pass aggregates these per year, and every fit is then a small linear solve on the aggregates.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storypulse.domain import MODEL_INPUTS
from storypulse.models.estimators import pack_arrays, unpack_arrays
from storypulse.models.linear import RidgeRegressor
from storypulse.operators.reshape import collect_at_most, create_local_dataframe
from storypulse.shipping import ship_package

_COLUMNS = (*MODEL_INPUTS, "year", "log_notes")
_YEAR, _TARGET = -2, -1
_MAX_YEARS = 10_000
_SUMMARY_SCHEMA = "year int, moments binary"
_RESULT_SCHEMA = (
    "year int, target string, train_posts bigint, posts bigint, "
    "mean_actual double, mean_predicted double, rmse double, r2 double"
)


class _Moments(NamedTuple):
    """Mergeable summary statistics for ``_COLUMNS``. ``products`` holds the sums of centered cross-products."""

    count: int
    means: np.ndarray
    products: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_Moments":
        centered = rows - rows.mean(axis=0)
        return cls(
            len(rows),
            rows.mean(axis=0),
            centered.T @ centered,
            rows.min(axis=0),
            rows.max(axis=0),
        )

    def merged(self, other: "_Moments") -> "_Moments":
        count = self.count + other.count
        delta = other.means - self.means
        products = (
            self.products
            + other.products
            + np.outer(delta, delta) * self.count * (other.count / count)
        )
        min_max = np.minimum(self.lowest, other.lowest), np.maximum(
            self.highest, other.highest
        )
        return _Moments(
            count, self.means + delta * other.count / count, products, *min_max
        )

    @property
    def varies(self) -> np.ndarray:
        return self.lowest < self.highest


def _combine_moments_by_year(
    partial_moments: Iterable[tuple[int, _Moments]],
) -> Iterator[pa.RecordBatch]:
    by_year: dict[int, _Moments] = {}
    for year, moments in partial_moments:
        by_year[year] = by_year[year].merged(moments) if year in by_year else moments
    for year, moments in by_year.items():
        yield pa.record_batch(
            {
                "year": pa.array([year], pa.int32()),
                "moments": [pack_arrays(**moments._asdict())],
            }
        )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    year_groups = (
        group for batch in batches for group in batch.to_pandas().groupby("year")
    )
    yield from _combine_moments_by_year(
        (year, _Moments.of(rows.to_numpy(float))) for year, rows in year_groups
    )


def _merge_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    yield from _combine_moments_by_year(
        (row["year"], _Moments(**unpack_arrays(row["moments"]))) for row in rows
    )


def _residual_weights(train: _Moments, detrended: bool, penalty: float) -> np.ndarray:
    """Return the weights that map a row, centered on the training means, to its residual (actual minus predicted)."""
    weights = np.zeros(len(_COLUMNS))
    weights[_TARGET] = 1
    if detrended and train.varies[_YEAR]:
        weights[_YEAR] = -train.products[_YEAR, _TARGET] / train.products[_YEAR, _YEAR]
    features = np.flatnonzero(train.varies[: len(MODEL_INPUTS)])
    stddevs = np.sqrt(train.products[features, features] / train.count)
    gram = train.products[np.ix_(features, features)] / np.outer(
        stddevs, stddevs
    ) + penalty * np.eye(len(features))
    weights[features] = (
        -np.linalg.solve(gram, train.products[features] @ weights / stddevs) / stddevs
    )
    return weights


def _scores(train: _Moments, test: _Moments, weights: np.ndarray) -> tuple:
    mean_residual = weights @ (test.means - train.means)
    mean_actual = test.means[_TARGET]
    mse = max(weights @ test.products @ weights / test.count, 0) + mean_residual**2
    r2 = (
        1 - mse * test.count / test.products[_TARGET, _TARGET]
        if test.varies[_TARGET]
        else None
    )
    return (
        int(train.count),
        int(test.count),
        mean_actual,
        mean_actual - mean_residual,
        mse**0.5,
        r2,
    )


def ridge_backtest(
    training_df: DataFrame, ridge: RidgeRegressor = RidgeRegressor()
) -> DataFrame:
    """Return out-of-sample error metrics for each year after the first, for both the raw and detrended ``target``.

    The ``detrended`` model is fit on the residuals of the earlier years' linear trend, which is then extrapolated.
    """
    ship_package(training_df.sparkSession)
    partial_moments = (
        training_df.dropna(subset="year")
        .select(*_COLUMNS)
        .mapInArrow(_compute_partial_moments, _SUMMARY_SCHEMA)
    )
    by_year = sorted(
        collect_at_most(
            partial_moments.groupBy("year").applyInArrow(
                _merge_partial_moments, _SUMMARY_SCHEMA
            ),
            _MAX_YEARS,
            "years",
        )
    )
    moments = [_Moments(**unpack_arrays(packed)) for _, packed in by_year]
    results = [
        (
            year,
            target,
            *_scores(
                train,
                test,
                _residual_weights(train, target == "detrended", ridge.penalty),
            ),
        )
        for (year, _), train, test in zip(
            by_year[1:], accumulate(moments, _Moments.merged), moments[1:]
        )
        for target in ("log_notes", "detrended")
    ]
    return create_local_dataframe(training_df.sparkSession, results, _RESULT_SCHEMA)
