"""Feature drift between the posts used for training and the drafts being scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, least, row_number, when

from storypulse.domain import MODEL_INPUTS
from storypulse.operators.ranking import with_running_totals
from storypulse.operators.reshape import fill_missing_categories, unpivot_columns

# Round to this many decimals so that floating-point differences in how a ratio is computed are not reported as drift.
_DECIMALS = 9
_DATASETS = ("posts", "drafts")


def _value_counts(
    posts: DataFrame, drafts: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Count each dataset's rows per feature and value. Rounding is slow, so values are pre-aggregated first."""
    counts = [
        unpivot_columns(df, [], inputs)
        .groupBy("feature", "value")
        .agg(count("*").alias(dataset))
        for dataset, df in zip(_DATASETS, (posts, drafts))
    ]
    combined = (
        counts[0]
        .unionByName(counts[1], allowMissingColumns=True)
        .fillna(0, list(_DATASETS))
    )
    rounded = combined.groupBy("feature", F.round("value", _DECIMALS).alias("value"))
    return rounded.agg(*[F.sum(dataset).alias(dataset) for dataset in _DATASETS])


def compute_feature_drift(
    posts: DataFrame, drafts: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return each feature's row count and mean in both datasets, and the exact Kolmogorov-Smirnov ``distance``.

    ``outside`` counts the drafts outside the posts' range, where a model has to extrapolate. ``distance`` and
    ``outside`` are null if either dataset is empty. ``place`` ranks the features by descending distance (compared
    as integer numerators), then by name.
    """
    cumulative = with_running_totals(
        _value_counts(posts, drafts, inputs), ["feature"], asc("value"), _DATASETS
    )
    cdf_gap = "abs(cast(posts_so_far AS decimal(18)) * drafts_total - cast(drafts_so_far AS decimal(18)) * posts_total)"
    out_of_range = "posts = 0 AND posts_so_far IN (0, posts_total)"
    summary = cumulative.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in _DATASETS],
        *[
            expr(
                f"try_divide(sum({name} * value), sum({name})) AS {name.removesuffix('s')}_mean"
            )
            for name in _DATASETS
        ],
        expr(f"max({cdf_gap}) AS gap"),
        expr(f"sum(if({out_of_range}, drafts, 0)) AS outside"),
    )
    return fill_missing_categories(
        summary, {"feature": list(inputs)}, counts=_DATASETS
    ).select(
        "feature",
        *_DATASETS,
        "post_mean",
        "draft_mean",
        expr("try_divide(double(gap), double(posts) * drafts) AS distance"),
        when(least(*_DATASETS) > 0, col("outside")).alias("outside"),
        row_number().over(Window.orderBy(desc("gap"), "feature")).alias("place"),
    )
