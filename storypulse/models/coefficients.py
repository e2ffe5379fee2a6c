"""Per-feature coefficients and odds ratios from linear models fitted on all posts."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storypulse.functions.labels import feature_group
from storypulse.models.linear import LogisticClassifier, RidgeRegressor
from storypulse.models.selection import fit_models
from storypulse.operators.preparation import with_detrended
from storypulse.operators.reshape import create_local_dataframe
from storypulse.parallel import run_concurrently

_TARGETS = ("log_notes", "detrended")


def compute_odds_ratios(training_df: DataFrame) -> DataFrame:
    """Return each tier's odds ratio for a one standard deviation increase in each feature."""
    (model,) = fit_models(training_df, [LogisticClassifier()])
    coefficients = model.estimator.coefficients
    # Center across tiers: a constant shift leaves the probabilities unchanged, and a zero sum minimizes the penalty.
    odds_ratios = np.exp(coefficients - coefficients.mean(axis=0)).tolist()
    records = [
        (tier, feature, odds_ratio)
        for tier, tier_odds_ratios in zip(model.tiers, odds_ratios)
        for feature, odds_ratio in zip(model.scaler.inputs, tier_odds_ratios)
    ]
    return create_local_dataframe(
        training_df.sparkSession,
        records,
        "tier string, feature string, odds_factor double",
    )


def compute_ridge_coefficients(training_df: DataFrame) -> DataFrame:
    """Return each scaled feature's ridge coefficient for log engagement, with and without detrending by year."""
    detrended_df = with_detrended(training_df.filter(col("year").isNotNull()))
    fitted_models = run_concurrently(
        [
            partial(fit_models, detrended_df, [RidgeRegressor()], target)
            for target in _TARGETS
        ]
    )
    records = [
        (target, feature, coefficient)
        for target, (model,) in zip(_TARGETS, fitted_models)
        for feature, coefficient in zip(
            model.scaler.inputs, model.estimator.coefficients[0].tolist()
        )
    ]
    return create_local_dataframe(
        training_df.sparkSession,
        records,
        "target string, feature string, coefficient double",
    ).select(
        "target",
        "feature",
        feature_group(col("feature")).alias("feature_group"),
        "coefficient",
        F.abs("coefficient").alias("importance"),
    )
