"""Model evaluation metrics computed on held-out predictions.

``predictions`` are classifier rows with ``model``, ``fold``, ``tier`` and ``pred_tier``; test rows have a
null fold. ``residuals`` are regressor rows as returned by :func:`with_residual`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from storypulse.domain import (
    CLASSIFICATION,
    MODEL_PRECEDENCE,
    PROBABILITY_COLUMNS,
    REGRESSION,
    TIERS,
)
from storypulse.functions.arrays import array_sum
from storypulse.functions.labels import (
    is_correct,
    decode_label,
    encode_label,
    probability_columns,
)
from storypulse.functions.numeric import (
    estimated_count,
    is_finite,
    ratio_or_zero,
    varies,
)
from storypulse.operators.density import kernel_density
from storypulse.operators.joins import with_group_summary
from storypulse.operators.reshape import (
    fill_missing_categories,
    unpivot_columns,
    union_all,
)

HEADLINE_METRICS = ("cv_f1_mean", "cv_f1_std", "test_f1", "rmse", "r2")
SELECTION_METRICS = ("test_f1", "r2")
ALL_TIERS = "all"
_TIER_METRICS = ("precision", "recall", "f1")


def join_classifier_labels(outputs: DataFrame, posts: DataFrame) -> DataFrame:
    """Left-join stored classifier outputs to their true labels, keeping outputs with no matching post."""
    return (
        outputs.join(posts.select("post_id", "note_count", "tier"), "post_id", "left")
        .withColumns(
            {
                "pred_tier": decode_label(col("pred_class")),
                **probability_columns(col("class_probs")),
            }
        )
        .select(
            "post_id",
            "model",
            "fold",
            "note_count",
            "tier",
            "pred_tier",
            *PROBABILITY_COLUMNS,
        )
        .withColumn("correct_cls", is_correct(col("tier"), col("pred_tier")))
    )


def filter_test_rows(predictions: DataFrame) -> DataFrame:
    """Return the predictions for the test set."""
    return predictions.filter(col("fold").isNull())


def _filter_known_tiers(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col("tier").isin(*TIERS) & col("pred_tier").isin(*TIERS))


def confusion_counts(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's ``posts`` for every pair of true and predicted tier, including empty cells."""
    cells = (
        _filter_known_tiers(predictions)
        .groupBy(*by, "tier", "pred_tier")
        .agg(count("*").alias("posts"))
    )
    return fill_missing_categories(
        cells, {"tier": TIERS, "pred_tier": TIERS}, by, ["posts"]
    )


def confusion(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix counts with each cell's ``share`` of its true tier."""
    support = F.sum("posts").over(Window.partitionBy(*by, "tier"))
    return confusion_counts(predictions, by).withColumn(
        "share", try_divide("posts", support)
    )


def _tier_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with ``posts``, ``accuracy`` and ``scores``, an array of per-tier metrics."""

    def score_tier(tier: str) -> Column:
        actual = col("tier") == tier
        predicted = col("pred_tier") == tier
        support = count_if(actual)
        num_predicted = count_if(predicted)
        num_correct = count_if(actual & predicted)
        return struct(
            lit(tier).alias("tier"),
            ratio_or_zero(num_correct, num_predicted).alias("precision"),
            ratio_or_zero(num_correct, support).alias("recall"),
            ratio_or_zero(2 * num_correct, support + num_predicted).alias("f1"),
            support.alias("support"),
        )

    return (
        _filter_known_tiers(predictions)
        .groupBy(*by)
        .agg(
            count("*").alias("posts"),
            avg((col("tier") == col("pred_tier")).cast("int")).alias("accuracy"),
            array(*map(score_tier, TIERS)).alias("scores"),
        )
    )


def _macro_average(rate: str) -> Column:
    return array_sum(col("scores")[rate]) / len(TIERS)


def _weighted_average(rate: str) -> Column:
    return array_sum(col("scores"), lambda score: score[rate] * score.support) / col(
        "posts"
    )


def tier_report(predictions: DataFrame) -> DataFrame:
    """Return each model's precision, recall and F1 per tier, plus their macro and support-weighted averages."""
    averages = [
        struct(
            lit(name).alias("tier"),
            *[average(metric).alias(metric) for metric in _TIER_METRICS],
            col("posts").alias("support"),
        )
        for name, average in (
            ("macro", _macro_average),
            ("weighted", _weighted_average),
        )
    ]
    return _tier_scores(predictions, ["model"]).select(
        "model", inline(concat("scores", array(*averages))), "accuracy"
    )


def fold_report(predictions: DataFrame) -> DataFrame:
    """Return macro-F1 per model and fold, with its mean and population standard deviation across folds."""
    window = Window.partitionBy("model")
    return (
        _tier_scores(predictions.filter(col("fold").isNotNull()), ["model", "fold"])
        .select("model", "fold", "posts", _macro_average("f1").alias("fold_f1"))
        .withColumns(
            {
                "cv_f1_mean": avg("fold_f1").over(window),
                "cv_f1_std": stddev_pop("fold_f1").over(window),
            }
        )
    )


def with_residual(df: DataFrame) -> DataFrame:
    """Keep the rows with finite actual and predicted values, and add ``residual`` (actual minus predicted)."""
    actual = col("log_notes")
    predicted = col("pred_log_notes")
    return df.filter(is_finite(actual) & is_finite(predicted)).withColumn(
        "residual", actual - predicted
    )


def join_regressor_targets(outputs: DataFrame, posts: DataFrame) -> DataFrame:
    """Join stored regressor outputs to their target values and compute residuals."""
    matched = outputs.join(posts.select("post_id", "tier", "log_notes"), "post_id")
    return with_residual(
        matched.select("post_id", "model", "tier", "log_notes", "pred_log_notes")
    )


def regression_report(residuals: DataFrame) -> DataFrame:
    """Return each model's ``rmse`` and ``r2``. R-squared may be negative, and is null for a constant target."""
    actual = col("log_notes")
    mse = avg(col("residual") * col("residual"))
    return residuals.groupBy("model").agg(
        count("*").alias("posts"),
        sqrt(mse).alias("rmse"),
        when(varies(actual), 1 - try_divide(mse, var_pop(actual))).alias("r2"),
    )


def residual_points(residuals: DataFrame) -> DataFrame:
    """Add the predicted note count and the endpoints of the model's identity line to each residual row."""
    axis_limits = residuals.groupBy("model").agg(
        F.min(least("log_notes", "pred_log_notes")).alias("axis_low"),
        F.max(greatest("log_notes", "pred_log_notes")).alias("axis_high"),
    )
    points = residuals.withColumn(
        "pred_note_count_approx", estimated_count(col("pred_log_notes"))
    )
    return with_group_summary(points, axis_limits, ["model"]).select(
        *points.columns, "axis_low", "axis_high"
    )


def residual_density_curves(residuals: DataFrame, exact: bool = True) -> DataFrame:
    """Estimate the residual density per model and true tier, using a binned approximation unless ``exact``."""
    tiered = residuals.filter(col("tier").isin(*TIERS))
    return kernel_density(
        tiered, "residual", ["model", "tier"], bins_per_bandwidth=None if exact else 32
    )


def with_best_model_flag(
    metrics: DataFrame, selection_metrics: Sequence[str] = SELECTION_METRICS
) -> DataFrame:
    """Add ``is_best``, true on every row of the model with the highest selection metric for its task."""
    precedence = coalesce(
        encode_label(col("model"), MODEL_PRECEDENCE), lit(len(MODEL_PRECEDENCE))
    )
    sort_key = when(
        col("metric").isin(*selection_metrics),
        struct(-col("value"), precedence, "model"),
    )
    best_model = F.min(sort_key).over(Window.partitionBy("task")).model
    return metrics.withColumn("is_best", col("model").eqNullSafe(best_model))


def _to_metric_rows(task: str, scores: DataFrame, *id_cols: str) -> DataFrame:
    metrics = [column for column in scores.columns if column not in ("model", *id_cols)]
    return unpivot_columns(scores, ["model", *id_cols], metrics, "metric").select(
        lit(task).alias("task"), "*"
    )


def headline_metrics(predictions: DataFrame, residuals: DataFrame) -> DataFrame:
    """Return one row per task, model and headline metric; ``value`` is null where the metric is undefined."""
    cv_df = (
        fold_report(predictions).select("model", "cv_f1_mean", "cv_f1_std").distinct()
    )
    test_df = _tier_scores(filter_test_rows(predictions), ["model"]).select(
        "model", _macro_average("f1").alias("test_f1")
    )
    regression_df = regression_report(residuals).drop("posts")
    return union_all(
        [
            _to_metric_rows(CLASSIFICATION, cv_df),
            _to_metric_rows(CLASSIFICATION, test_df),
            _to_metric_rows(REGRESSION, regression_df),
        ]
    )


def compare_models(
    predictions: DataFrame,
    residuals: DataFrame,
    selection_metrics: Sequence[str] = SELECTION_METRICS,
) -> DataFrame:
    """Return the non-null headline metrics of all models, flagging the best model for each task."""
    return with_best_model_flag(
        headline_metrics(predictions, residuals).filter(col("value").isNotNull()),
        selection_metrics,
    )


def pivot_metrics(comparison: DataFrame) -> DataFrame:
    """Pivot a model comparison to one row per task and model, with a column per metric."""
    metrics = [
        F.max(when(col("metric") == name, col("value"))).alias(name)
        for name in HEADLINE_METRICS
    ]
    return comparison.groupBy("task", "model", "is_best").agg(*metrics)


def performance_table(
    predictions: DataFrame,
    residuals: DataFrame,
    selection_metrics: Sequence[str] = SELECTION_METRICS,
) -> DataFrame:
    """Return the headline metrics under the tier ``all``, plus each classifier's per-tier test scores.

    A constant target has no variance to explain, so its R-squared is reported as 0.
    """
    overall = (
        headline_metrics(predictions, residuals)
        .withColumn("tier", lit(ALL_TIERS))
        .fillna(0.0, "value")
    )
    per_tier = _tier_scores(filter_test_rows(predictions), ["model"]).select(
        "model", inline("scores")
    )
    return with_best_model_flag(
        _to_metric_rows(CLASSIFICATION, per_tier, "tier").unionByName(overall),
        selection_metrics,
    )
