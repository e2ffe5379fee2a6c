"""Descriptive statistics: histograms and box plots. Non-finite values are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from storypulse.domain import LINGUISTIC_FEATURES, TIERS
from storypulse.functions.numeric import is_finite
from storypulse.operators.joins import with_group_summary
from storypulse.operators.quantiles import approximate_quantiles, exact_quantiles
from storypulse.operators.reshape import fill_missing_categories, unpivot_columns

QUARTILES = {"q1": 25, "q2": 50, "q3": 75}

# Whiskers extend up to 1.5 * IQR, plus a small tolerance so that rounding errors never produce an outlier.
_WHISKER_IQR_MULTIPLIER = 1.5
_WHISKER_TOLERANCE = 1e-9


def bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the index of the value's equal-width bin. Bins are left-closed; the last also includes its upper edge."""
    return least(
        floor(try_divide(bins * (value - low), high - low)), lit(bins - 1)
    ).cast("int")


def _count_bins(df: DataFrame, column: str, bins: int, by: Sequence[str]) -> DataFrame:
    index = bin_index(col(column), col("_low"), col("_high"), bins)
    return df.groupBy(*by, "_low", "_high", index.alias("bin")).agg(
        count("*").alias("posts")
    )


def histogram(
    df: DataFrame, column: str, bins: int = 40, by: Sequence[str] = ()
) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum, including empty bins."""
    values = df.filter(is_finite(col(column))).select(*by, column)
    padding = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    bounds = values.groupBy(*by).agg(
        (F.min(column) - padding).alias("_low"),
        (F.max(column) + padding).alias("_high"),
    )
    counts = _count_bins(with_group_summary(values, bounds, by), column, bins, by)
    return fill_missing_categories(
        counts, {"bin": range(bins)}, [*by, "_low", "_high"], ["posts"]
    ).selectExpr(
        *by,
        "bin",
        f"_low + bin * (_high - _low) / {bins} AS bin_low",
        f"_low + (bin + 1) * (_high - _low) / {bins} AS bin_high",
        "posts",
    )


def _values_by_tier(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    tiered_df = features.filter(col("tier").isin(*TIERS))
    return unpivot_columns(tiered_df, ["post_id", "tier"], columns).filter(
        is_finite(col("value"))
    )


def _with_outlier_side(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join each value to its quartiles (one broadcast row per tier and feature) and flag outliers in ``side``."""
    values = _values_by_tier(features, columns)
    quartiles = exact_quantiles(
        values, "value", QUARTILES, ["tier", "feature"], few_groups=True
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _WHISKER_TOLERANCE
    side = when(q1 - value > max_whisker_length, "low").when(
        value - q3 > max_whisker_length, "high"
    )
    return values.join(broadcast(quartiles), ["tier", "feature"]).withColumn(
        "side", side
    )


def box_statistics(
    features: DataFrame, columns: Sequence[str] = LINGUISTIC_FEATURES
) -> DataFrame:
    """Return the exact quartiles, whiskers and outlier count of each column in each tier."""
    inlier_value = when(col("side").isNull(), col("value"))
    box_stats = (
        _with_outlier_side(features, columns)
        .groupBy("tier", "feature", "n", *QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            count("side").alias("outliers"),
        )
    )
    return fill_missing_categories(
        box_stats, {"tier": TIERS, "feature": columns}, counts=["n", "outliers"]
    )


def outliers(
    features: DataFrame, columns: Sequence[str] = LINGUISTIC_FEATURES
) -> DataFrame:
    """Return every value that lies outside the whiskers of its post's tier."""
    outliers_df = _with_outlier_side(features, columns).filter(col("side").isNotNull())
    return outliers_df.select("post_id", "feature", "tier", "value", "side")


def estimate_quartiles(
    features: DataFrame,
    columns: Sequence[str] = LINGUISTIC_FEATURES,
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate the quartiles of each column in each tier in a single pass."""
    by = ["tier", "feature"]
    quartiles = approximate_quantiles(
        _values_by_tier(features, columns), "value", QUARTILES, rank_error, by
    )
    return fill_missing_categories(
        quartiles, {"tier": TIERS, "feature": columns}, counts=["n"]
    )
