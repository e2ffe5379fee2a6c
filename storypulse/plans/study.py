"""Exploratory data analysis queries on the stored feature table."""

from pyspark.sql import DataFrame, SparkSession

from storypulse.operators import sentiment, statistics, tiers
from storypulse.operators.correlation import pairwise_correlations
from storypulse.operators.topics import rank_topics
from storypulse.operators.validation import profile_features
from storypulse.sources.schemas import NUMERIC_FEATURES
from storypulse.sources.tables import Tables


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["post_features"]


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schema, then count the missing and out-of-range values in each numeric column."""
    return profile_features(Tables(spark, data_dir).checked("post_features"))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each tier to show the class imbalance that training must handle."""
    return tiers.tier_distribution(_load_features(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative, neutral and positive posts."""
    return sentiment.sentiment_shares(_load_features(spark, data_dir))


def compound_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram and the median of the compound sentiment score."""
    return sentiment.compound_distribution(_load_features(spark, data_dir))


def tier_sentiment_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median engagement with tiers as rows and sentiment labels as columns."""
    return sentiment.median_notes_by_tier_and_sentiment(_load_features(spark, data_dir))


def yearly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean positive, negative and neutral sentiment scores per year."""
    return sentiment.mean_sentiment(_load_features(spark, data_dir), ["year"])


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by the median engagement of their posts."""
    return rank_topics(_load_features(spark, data_dir))


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for ten linguistic features per tier."""
    return statistics.box_statistics(_load_features(spark, data_dir))


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts outside their tier's box plot whiskers for each linguistic feature."""
    return statistics.outliers(_load_features(spark, data_dir))


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the linguistic features per tier in a single pass."""
    return statistics.estimate_quartiles(_load_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations for all numeric columns, including engagement."""
    return pairwise_correlations(_load_features(spark, data_dir), NUMERIC_FEATURES)
