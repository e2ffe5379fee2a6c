"""Data quality checks on the feature table before it is used for training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from storypulse.functions.numeric import finite_or_null, is_finite
from storypulse.operators.reshape import fill_missing_categories
from storypulse.sources.schemas import FEATURES, NUMERIC_FEATURES
from storypulse.sources.tables import require_columns

# Inclusive valid ranges for numeric columns. Unlisted columns must be non-negative.
VALID_RANGES = {
    "month": (1, 12),
    "dayofweek": (0, 6),
    "hour": (0, 23),
    "sentence_count": (1, math.inf),
    "paragraph_count": (1, math.inf),
    "vs_compound": (-1, 1),
    "vs_pos": (0, 1),
    "vs_neg": (0, 1),
    "vs_neu": (0, 1),
    "dialogue_ratio": (0, 1),
    "first_person_ratio": (0, 1),
    "uppercase_ratio": (0, 1),
    "dominant_topic": (0, 7),
    "topic_confidence": (0, 1),
}
_NON_NEGATIVE_RANGE = (0, math.inf)


def profile_features(features: DataFrame) -> DataFrame:
    """Profile each numeric column in one pass: null, non-finite and out-of-range counts, plus finite min and max."""
    require_columns(features, FEATURES, "the feature table")

    def build_range_check(name: str) -> str:
        low, high = VALID_RANGES.get(name, _NON_NEGATIVE_RANGE)
        in_range = f"{name} BETWEEN double('{low}') AND double('{high}')"
        return f"struct(double({name}) AS value, {in_range} AS valid) AS {name}"

    value = col("cell.value")
    profile = (
        features.selectExpr(*map(build_range_check, NUMERIC_FEATURES))
        .unpivot([], list(NUMERIC_FEATURES), "feature", "cell")
        .groupBy("feature")
        .agg(
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(~is_finite(value)).alias("not_finite"),
            count_if(is_finite(value) & ~col("cell.valid")).alias("out_of_range"),
            F.min(finite_or_null(value)).alias("min_value"),
            F.max(finite_or_null(value)).alias("max_value"),
        )
    )
    return fill_missing_categories(
        profile, {"feature": NUMERIC_FEATURES}, counts=profile.columns[1:5]
    )
