"""Job that builds a model comparison report from the stored held-out outputs of any models."""

from pyspark.sql import DataFrame, SparkSession

from storypulse.operators.evaluation import (
    join_classifier_labels,
    join_regressor_targets,
    compare_models,
    pivot_metrics,
)
from storypulse.sources import files
from storypulse.sources.schemas import (
    CLASSIFIER_OUTPUTS,
    PREDICTIONS,
    REGRESSOR_OUTPUTS,
)
from storypulse.sources.tables import read_table, write_table


def publish_comparison(
    spark: SparkSession,
    classifier_outputs_location: str,
    regressor_outputs_location: str,
    predictions_location: str,
    output_dir: str,
) -> DataFrame:
    """Evaluate stored model outputs against the ground truth in a predictions table.

    Overwrites ``comparison`` (one row per metric) and ``comparison_wide`` (pivoted), and returns ``comparison``.
    """
    actuals_df = read_table(spark, predictions_location, PREDICTIONS)
    classifier_df = join_classifier_labels(
        read_table(spark, classifier_outputs_location, CLASSIFIER_OUTPUTS), actuals_df
    )
    regressor_df = join_regressor_targets(
        read_table(spark, regressor_outputs_location, REGRESSOR_OUTPUTS), actuals_df
    )
    comparison_df = write_table(
        compare_models(classifier_df, regressor_df),
        files.join_path(output_dir, "comparison"),
    )
    write_table(
        pivot_metrics(comparison_df), files.join_path(output_dir, "comparison_wide")
    )
    return comparison_df
