"""Deduplication of repeated fetches and deliveries to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Tied rows must be exact duplicates.

    Map-side partial aggregation means each task shuffles at most one row per key, however skewed the key is.
    """
    aggregations = [
        max_by(column, version_col).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations).select(*df.columns)


def latest_fetches(posts: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each post."""
    return latest_per_key(posts, ["post_id"], "fetched_at")
