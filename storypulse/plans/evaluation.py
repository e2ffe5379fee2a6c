"""Queries that evaluate candidate models on their stored held-out predictions."""

from pyspark.sql import DataFrame, SparkSession

from storypulse.jobs.comparison import publish_comparison
from storypulse.operators import evaluation
from storypulse.operators.calibration import evaluate_probabilities
from storypulse.operators.statistics import histogram
from storypulse.sources.scratch import materialize, new_scratch_path
from storypulse.sources.tables import Tables


def _load_classifier_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return evaluation.join_classifier_labels(
        tables["classifier_outputs"], tables["post_predictions"]
    )


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return evaluation.join_regressor_targets(
        tables["regressor_outputs"], tables["post_predictions"]
    )


def _materialize_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the residuals so that reports that read them twice join the two large tables only once."""
    return materialize(_load_residuals(spark, data_dir), "residuals")


def attach_classifier_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored classifier prediction to its post's true tier, with one probability column per tier."""
    return _load_classifier_predictions(spark, data_dir)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's per-tier precision, recall and F1 on the test set, with macro and weighted averages."""
    return evaluation.tier_report(
        evaluation.filter_test_rows(_load_classifier_predictions(spark, data_dir))
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's confusion matrix on the test set."""
    return evaluation.confusion(
        evaluation.filter_test_rows(_load_classifier_predictions(spark, data_dir)),
        ["model"],
    )


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's macro-F1 per cross-validation fold, with its mean and standard deviation."""
    return evaluation.fold_report(_load_classifier_predictions(spark, data_dir))


def probability_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranking and calibration metrics for each classifier's held-out probabilities."""
    tables = Tables(spark, data_dir)
    return evaluate_probabilities(
        tables["classifier_outputs"], tables["post_predictions"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regressor's RMSE and R-squared on the log scale."""
    return evaluation.regression_report(_load_residuals(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every candidate's summary metrics and the best model per task, in both long and wide format."""
    input_paths = map(
        Tables(spark, data_dir).location,
        ("classifier_outputs", "regressor_outputs", "post_predictions"),
    )
    return publish_comparison(
        spark, *input_paths, new_scratch_path(spark, "model-comparison")
    )


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual for each test post and regressor."""
    return evaluation.residual_points(_materialize_residuals(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 40-bin histogram of each regressor's residuals."""
    return histogram(_materialize_residuals(spark, data_dir), "residual", by=["model"])


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of each regressor's residuals per true tier, showing where it is biased."""
    return evaluation.residual_density_curves(_materialize_residuals(spark, data_dir))


def residual_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`residual_density` from narrow bins, so that it scales to test sets of any size."""
    return evaluation.residual_density_curves(
        _materialize_residuals(spark, data_dir), exact=False
    )
