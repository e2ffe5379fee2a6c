"""Linear baseline models, fitted with MLlib on features standardized per training set."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from storypulse.domain import CLASSIFICATION, REGRESSION
from storypulse.functions.arrays import literal_array
from storypulse.models.estimators import LinearEstimator
from storypulse.models.model import Classifier, Regressor
from storypulse.models.training_set import TrainingSet
from storypulse.operators.preparation import Scaler, fit_scaler
from storypulse.parallel import run_concurrently

# Takes the scaled DataFrame and the population standard deviation of its target.
Solver = Callable[[DataFrame, float], LinearEstimator]

# Principal components with a lower explained variance ratio contain only rounding error from collinear features.
_MIN_VARIANCE_RATIO = 1e-13


def _fit_scaled(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    solver: Solver,
    baseline: Sequence[float],
    target_varies: bool,
) -> tuple[Scaler, LinearEstimator]:
    """Fit on the scaled, non-constant features. If the target or all features are constant, use ``baseline`` intercepts.

    Constant features are excluded because they would make MLlib fall back from its exact solver.
    """
    stats = fit_scaler(examples_df, [*feature_cols, "target"])
    scaler = Scaler(list(feature_cols), stats.means[:-1], stats.deviations[:-1])
    has_variance = np.array(scaler.deviations) > 0
    coefficients = np.zeros((len(baseline), len(has_variance)))
    if not (target_varies and has_variance.any()):
        return scaler, LinearEstimator(coefficients, np.array(baseline))
    features = array_to_vector(
        array(*compress(scaler.columns().values(), has_variance))
    )
    solution = solver(
        examples_df.select(features.alias("features"), "label", "target"),
        stats.deviations[-1],
    )
    coefficients[:, has_variance] = solution.coefficients
    return scaler, LinearEstimator(coefficients, solution.intercepts)


def _rotate_to_principal_axes(df: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Decorrelate the centered ``features`` with PCA, returning the DataFrame and the (features, components) matrix.

    A rotation changes neither the loss nor the penalty. Combined with MLlib's internal feature scaling, it equalizes
    the curvature in all directions, so nearly collinear features need no extra iterations.
    """
    pca_model = PCA(
        k=len(df.first().features), inputCol="features", outputCol="turned"
    ).fit(df)
    retained = np.flatnonzero(
        pca_model.explainedVariance.toArray() > _MIN_VARIANCE_RATIO
    )
    slicer = VectorSlicer(
        inputCol="turned", outputCol="features", indices=retained.tolist()
    )
    return (
        slicer.transform(pca_model.transform(df).drop("features")),
        pca_model.pc.toArray()[:, retained],
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """Minimizes ``sum(weight * log loss) + penalty / 2 * sum(coefficient**2)`` with balanced class (tier) weights."""

    name: ClassVar[str] = "logistic"
    task: ClassVar[str] = CLASSIFICATION

    penalty: float = 1.0
    max_iterations: int = 1000
    # Several features are nearly collinear, so the loss plateaus long before the coefficients converge.
    tolerance: float = 1e-10

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[Classifier]:
        """Fit a multinomial logistic regression to each training set."""
        return run_concurrently(
            [partial(self._fit_one, training_set) for training_set in training_sets]
        )

    def _fit_one(self, training_set: TrainingSet) -> Classifier:
        tiers = training_set.tiers
        examples_df = training_set.examples()
        feature_cols = training_set.pool.inputs
        scaler, estimator = _fit_scaled(
            examples_df,
            feature_cols,
            lambda df, _: self._solve(training_set, df),
            [0.0] * len(tiers),
            len(tiers) > 1,
        )
        return Classifier(self.name, scaler, estimator, tiers, "softmax")

    def _solve(self, training_set: TrainingSet, df: DataFrame) -> LinearEstimator:
        rotated_df, components = _rotate_to_principal_axes(df)
        # MLlib regularizes the mean loss, and the weights sum to the row count.
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=self.penalty / training_set.size,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(
            rotated_df.withColumn(
                "weight", literal_array(training_set.tier_weights)[col("label")]
            )
        )
        return LinearEstimator(
            model.coefficientMatrix.toArray() @ components.T,
            model.interceptVector.toArray(),
        )


@dataclass(frozen=True)
class RidgeRegressor:
    """Minimizes ``sum(error**2) + penalty * sum(coefficient**2)``."""

    name: ClassVar[str] = "ridge"
    task: ClassVar[str] = REGRESSION

    penalty: float = 1.0

    def fit(self, training_sets: Sequence[TrainingSet]) -> list[Regressor]:
        """Fit a ridge regression to each training set in closed form, using the normal equations."""
        return run_concurrently(
            [partial(self._fit_one, training_set) for training_set in training_sets]
        )

    def _fit_one(self, training_set: TrainingSet) -> Regressor:
        target_min, target_max = training_set.target_range
        examples_df = training_set.examples(many_passes=False)
        solver = partial(self._solve, training_set)
        scaler, estimator = _fit_scaled(
            examples_df,
            training_set.pool.inputs,
            solver,
            [training_set.target_mean],
            target_min < target_max,
        )
        return Regressor(self.name, scaler, estimator)

    def _solve(
        self, training_set: TrainingSet, df: DataFrame, target_std: float
    ) -> LinearEstimator:
        # MLlib regularizes the mean error and divides the penalty by the target's standard deviation.
        model = LinearRegression(
            labelCol="target",
            solver="normal",
            regParam=self.penalty * target_std / training_set.size,
            standardization=False,
        ).fit(df)
        return LinearEstimator(
            model.coefficients.toArray()[None, :], np.array([model.intercept])
        )
