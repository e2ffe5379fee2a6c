"""Concurrent training of candidate models and model selection."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from storypulse.domain import CLASSIFICATION, REGRESSION
from storypulse.models.boosting import BoostedClassifier, BoostedRegressor
from storypulse.models.forest import ForestClassifier, ForestRegressor
from storypulse.models.linear import LogisticClassifier, RidgeRegressor
from storypulse.models.model import Learner, Model
from storypulse.models.training_set import TrainingPool
from storypulse.operators.evaluation import (
    SELECTION_METRICS,
    performance_table,
    with_residual,
)
from storypulse.operators.preparation import LabelCodings, training_rows
from storypulse.operators.reshape import union_all
from storypulse.operators.splits import FOLDS, with_split
from storypulse.parallel import run_concurrently, rebalance_if_small
from storypulse.sources.scratch import materialize

CLASSIFIERS = (LogisticClassifier(), ForestClassifier(), BoostedClassifier())
REGRESSORS = (RidgeRegressor(), ForestRegressor(), BoostedRegressor())
CANDIDATES = (*CLASSIFIERS, *REGRESSORS)

# Models are keyed by their held-out fold. Test rows have no fold, so models evaluated on them use None.
HeldOutFold = int | None

_EVALUATION_COLUMNS = {
    CLASSIFICATION: ("fold", "tier", "pred_tier"),
    REGRESSION: ("tier", "log_notes", "pred_log_notes"),
}

_log = logging.getLogger(__name__)


def split_rows(
    features_df: DataFrame, encodings: LabelCodings | None = None
) -> DataFrame:
    """Return the usable rows with their label-encoded columns, ``split`` and ``fold``."""
    return with_split(
        materialize(training_rows(features_df, encodings), "training-rows")
    )


def _filter_train_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("fold").isNotNull())


def _fit_fold_models(
    rows: DataFrame,
    learners_by_fold: Mapping[HeldOutFold, Sequence[Learner]],
    target: str = "log_notes",
) -> dict[HeldOutFold, list[Model]]:
    """Fit the learners for each held-out fold concurrently, sharing one copy of the training data."""
    learners = list(dict.fromkeys(chain(*learners_by_fold.values())))
    with TrainingPool(rows, target=target) as pool:

        def fit_learner(learner: Learner) -> dict[HeldOutFold, Model]:
            folds = [
                fold for fold in learners_by_fold if learner in learners_by_fold[fold]
            ]
            models = learner.fit([pool.training_set(fold) for fold in folds])
            _log.info("Fitted %r on %d training set(s).", learner, len(folds))
            return dict(zip(folds, models))

        models_by_learner = dict(
            zip(
                learners,
                run_concurrently(
                    [partial(fit_learner, learner) for learner in learners]
                ),
            )
        )
    return {
        fold: [models_by_learner[learner][fold] for learner in learners_by_fold[fold]]
        for fold in learners_by_fold
    }


def fit_models(
    rows: DataFrame, learners: Sequence[Learner], target: str = "log_notes"
) -> list[Model]:
    """Fit each learner on all the given rows."""
    return _fit_fold_models(rows, {None: learners}, target)[None]


def fit_and_predict(features_df: DataFrame, learner: Learner) -> DataFrame:
    """Fit one learner on the training split and add its predictions to every usable row."""
    rows = split_rows(features_df)
    (model,) = fit_models(_filter_train_rows(rows), [learner])
    return model.predict(rebalance_if_small(rows))


def _predict_held_out(
    rows: DataFrame, models: Mapping[HeldOutFold, Sequence[Model]], task: str
) -> DataFrame:
    """Return the held-out predictions of every model for ``task``, materialized for downstream reports."""
    prediction_dfs = [
        model.predict(rows.filter(col("fold").eqNullSafe(fold))).select(
            "post_id", lit(model.name).alias("model"), *_EVALUATION_COLUMNS[task]
        )
        for fold in models
        for model in models[fold]
        if model.task == task
    ]
    return materialize(union_all(prediction_dfs), "held-out")


def cross_validate(
    rows: DataFrame,
    classifiers: Sequence[Learner] = CLASSIFIERS,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return each classifier's out-of-fold predictions, with scaling, weights and model fitted on the other folds."""
    models = _fit_fold_models(
        _filter_train_rows(rows), dict.fromkeys(range(num_folds), classifiers)
    )
    return _predict_held_out(rows, models, CLASSIFICATION)


@dataclass(frozen=True)
class ModelComparison:
    """The candidates' held-out predictions, residuals and metrics, and the best model for each task."""

    answers: DataFrame
    residuals: DataFrame
    metrics: DataFrame
    winners: Mapping[str, Model]

    def importance(self) -> DataFrame:
        """Return the ranked feature importances of each task's best model."""
        return union_all(
            [
                model.importance(self.metrics.sparkSession)
                for model in self.winners.values()
            ]
        )


def compare_candidates(
    rows: DataFrame,
    candidates: Sequence[Learner] = CANDIDATES,
    with_cross_validation: bool = True,
    selection_metrics: Sequence[str] = SELECTION_METRICS,
) -> ModelComparison:
    """Fit the candidates on the training split and evaluate them on the test split. The best are not refitted.

    ``with_cross_validation`` also cross-validates the classifiers, which by default does not affect model selection.
    """
    classifiers = [learner for learner in candidates if learner.task == CLASSIFICATION]
    if not 0 < len(classifiers) < len(candidates):
        raise ValueError("The candidates must include a classifier and a regressor.")
    cv_learners = (
        dict.fromkeys(range(FOLDS), classifiers) if with_cross_validation else {}
    )
    models = _fit_fold_models(
        _filter_train_rows(rows), {None: candidates, **cv_learners}
    )

    predict = partial(_predict_held_out, rows, models)
    classification_df, regression_df = run_concurrently(
        [partial(predict, CLASSIFICATION), partial(predict, REGRESSION)]
    )
    residuals_df = with_residual(regression_df)
    metrics_df = materialize(
        performance_table(classification_df, residuals_df, selection_metrics), "metrics"
    )
    best_keys = set(metrics_df.filter("is_best").select("task", "model").collect())
    best_models = {
        model.task: model
        for model in models[None]
        if (model.task, model.name) in best_keys
    }
    _log.info(
        "Best classifier: %s. Best regressor: %s.",
        best_models[CLASSIFICATION].name,
        best_models[REGRESSION].name,
    )
    return ModelComparison(classification_df, residuals_df, metrics_df, best_models)
