"""CSV import and export of the feature and predictions tables, for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from storypulse.jobs.features import FEATURE_TABLE
from storypulse.jobs.training import PREDICTION_TABLE
from storypulse.sources import csv_files, files
from storypulse.sources.schemas import FEATURES, PREDICTIONS
from storypulse.sources.tables import read_table, write_table


def export_features(spark: SparkSession, features_location: str, csv_dir: str) -> None:
    """Export the feature table as CSV, overwriting any previous export."""
    files.require_no_overlap(spark, features_location, csv_dir)
    csv_files.write_features_csv(
        read_table(spark, features_location, FEATURES), csv_dir
    )


def export_predictions(
    spark: SparkSession, predictions_location: str, csv_dir: str
) -> None:
    """Export the predictions as CSV partitioned by year, overwriting any previous export."""
    files.require_no_overlap(spark, predictions_location, csv_dir)
    csv_files.write_predictions_csv(
        read_table(spark, predictions_location, PREDICTIONS), csv_dir
    )


def import_features(
    spark: SparkSession, csv_location: str, output_dir: str
) -> DataFrame:
    """Load features from CSV into the ``post_features`` table used for training."""
    table_path = files.join_path(output_dir, FEATURE_TABLE)
    files.require_no_overlap(spark, csv_location, table_path)
    return write_table(csv_files.read_csv(spark, csv_location, FEATURES), table_path)


def import_predictions(
    spark: SparkSession, csv_location: str, output_dir: str
) -> DataFrame:
    """Load predictions from CSV into the ``post_predictions`` table used by the dashboard."""
    table_path = files.join_path(output_dir, PREDICTION_TABLE)
    files.require_no_overlap(spark, csv_location, table_path)
    return write_table(csv_files.read_csv(spark, csv_location, PREDICTIONS), table_path)
