"""Trained models and the interface for the learners that fit them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, transform

from storypulse.domain import CLASSIFICATION, PROBABILITY_COLUMNS, REGRESSION, TIERS
from storypulse.functions.arrays import argmax
from storypulse.functions.labels import feature_group, decode_label
from storypulse.models.estimators import (
    LinearEstimator,
    Link,
    TreeEnsemble,
    to_probabilities,
)
from storypulse.models.stored_forest import StoredForest
from storypulse.models.training_set import TrainingSet
from storypulse.operators.preparation import Scaler
from storypulse.operators.reshape import create_local_dataframe


@dataclass(frozen=True)
class Model(ABC):
    """A scaler followed by an estimator."""

    task: ClassVar[str]

    name: str
    scaler: Scaler
    estimator: LinearEstimator | TreeEnsemble | StoredForest

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prediction columns to a DataFrame that contains the model's features."""
        vectorized_df = df.withColumn("_vector", self.scaler.vector())
        scored_df = self.estimator.with_scores(vectorized_df, "_vector", "_scores")
        return self._interpret(scored_df).drop("_vector", "_scores")

    @abstractmethod
    def _interpret(self, scored_df: DataFrame) -> DataFrame: ...

    def resident(self) -> Self:
        """Return the model prepared for scoring many small batches, with a stored forest cached on the executors."""
        return (
            replace(self, estimator=self.estimator.resident())
            if isinstance(self.estimator, StoredForest)
            else self
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the features ranked by importance."""
        features = self.scaler.inputs
        importances = dict(zip(features, self.estimator.importance().tolist()))
        ranking = sorted(features, key=lambda feature: (-importances[feature], feature))
        rows = [
            (self.task, feature, self.name, importances[feature], rank)
            for rank, feature in enumerate(ranking, 1)
        ]
        ranked_df = create_local_dataframe(
            spark,
            rows,
            "task string, feature string, model string, importance double, place int",
        )
        return ranked_df.select(
            "task",
            "feature",
            "model",
            feature_group(col("feature")).alias("feature_group"),
            "importance",
            "place",
        )


@dataclass(frozen=True)
class Classifier(Model):
    """Adds ``pred_tier`` and one probability per tier. ``tiers`` lists the classes seen in training, in output order."""

    task = CLASSIFICATION

    tiers: Sequence[str]
    link: Link

    def _interpret(self, scored_df: DataFrame) -> DataFrame:
        scores = col("_scores")
        probabilities = {
            column: scores[self.tiers.index(tier)] if tier in self.tiers else lit(0.0)
            for tier, column in zip(TIERS, PROBABILITY_COLUMNS)
        }
        normalized_df = scored_df.withColumn(
            "_scores", to_probabilities(scores, self.link)
        )
        return normalized_df.withColumns(
            {"pred_tier": decode_label(argmax(scores), self.tiers), **probabilities}
        )


@dataclass(frozen=True)
class Regressor(Model):
    """Adds ``pred_log_notes``, clipped to ``bounds`` if set."""

    task = REGRESSION

    bounds: Sequence[float] | None = None

    def predict_variants(
        self, df: DataFrame, variants: Sequence[Mapping[str, float]]
    ) -> DataFrame:
        """Add an ``estimates`` array with one prediction per variant, applying that variant's feature overrides.

        Rows are not duplicated, but the estimates exactly match calling :meth:`predict` on modified copies.
        """
        overrides = np.array([self.scaler.scaled(variant) for variant in variants])
        vectorized_df = df.withColumn("_vector", self.scaler.vector())
        scored_df = self.estimator.with_scores(
            vectorized_df, "_vector", "estimates", overrides
        )
        return scored_df.withColumn(
            "estimates", transform("estimates", self._bounded)
        ).drop("_vector")

    def _bounded(self, estimate: Column) -> Column:
        return (
            least(greatest(estimate, lit(self.bounds[0])), lit(self.bounds[1]))
            if self.bounds
            else estimate
        )

    def _interpret(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.withColumn("pred_log_notes", self._bounded(col("_scores")[0]))


class Learner(Protocol):
    """The hyperparameters and training interface for one model type."""

    name: ClassVar[str]
    task: ClassVar[str]

    def fit(self, training_sets: Sequence[TrainingSet]) -> Sequence[Model]:
        """Train one model on each of a pool's training sets, sharing passes over the data where possible."""
