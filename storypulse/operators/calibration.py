"""Ranking and calibration metrics for a classifier's predicted tier probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    size,
    try_divide,
)

from storypulse.domain import TIERS
from storypulse.functions.labels import decode_label, encode_label
from storypulse.operators.ranking import with_running_totals
from storypulse.operators.statistics import bin_index

CALIBRATION_BINS = 30


def _count_outcomes_by_probability(outputs: DataFrame, posts: DataFrame) -> DataFrame:
    """Count ``posts`` and ``positives`` for each model, tier index (``position``) and probability (``p``)."""
    num_in_range = size(F.filter("class_probs", lambda prob: prob.between(0, 1)))
    valid = outputs.filter(
        (size("class_probs") == len(TIERS)) & (num_in_range == len(TIERS))
    )
    labels = posts.filter(col("tier").isin(*TIERS)).select(
        "post_id", encode_label(col("tier")).alias("truth")
    )
    exploded = valid.join(labels, "post_id").select(
        "model", "truth", posexplode("class_probs").alias("position", "p")
    )
    positives = count_if(col("truth") == col("position")).alias("positives")
    return exploded.groupBy("model", "position", "p").agg(
        count("*").alias("posts"), positives
    )


def evaluate_probabilities(
    outputs: DataFrame, posts: DataFrame, bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute one-vs-rest probability metrics per model and tier against the true ``tier`` in ``posts``.

    ``auc`` is the exact fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    ``average_precision`` is also exact; either metric is null when its denominator is zero.
    ``calibration_error`` is the expected calibration error (ECE) over equal-width probability bins.
    Outputs are included only if their post has a known tier and they have one probability in [0, 1] for every tier.
    """
    by = ["model", "position"]
    p = col("p")
    total = col("posts")
    positives = col("positives")
    cumulative = with_running_totals(
        _count_outcomes_by_probability(outputs, posts),
        by,
        desc("p"),
        ["posts", "positives"],
    )
    terms = {
        "posts": total,
        "positives": positives,
        "promised": total * p,
        "squared_error": positives * (1 - p) ** 2 + (total - positives) * p**2,
        "ordered_pairs": (total - positives)
        * (col("positives_so_far") - positives / 2),
        "precision": positives * (col("positives_so_far") / col("posts_so_far")),
    }
    binned = cumulative.groupBy(*by, bin_index(p, lit(0), lit(1), bins))
    per_bin = binned.agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    gap = F.sum(F.abs(col("promised") - positives)).alias("gap")
    return (
        per_bin.groupBy(*by)
        .agg(gap, *[F.sum(name).alias(name) for name in terms])
        .select(
            "model",
            decode_label(col("position")).alias("tier"),
            "posts",
            "positives",
            (col("promised") / total).alias("mean_probability"),
            (col("squared_error") / total).alias("brier"),
            try_divide(
                "ordered_pairs", positives.cast("double") * (total - positives)
            ).alias("auc"),
            try_divide("precision", positives).alias("average_precision"),
            (col("gap") / total).alias("calibration_error"),
        )
    )
