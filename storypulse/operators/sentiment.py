"""Sentiment scoring, sentiment arcs and related reports for posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from storypulse.domain import ARC_SEGMENTS, SENTIMENTS, TIERS
from storypulse.functions.labels import decode_label
from storypulse.functions.numeric import finite_or_null
from storypulse.functions.sentiment import (
    lookup_keys,
    sentiment_arc,
    sentiment_scores,
    full_sentiment_arc,
)
from storypulse.operators.joins import with_group_summary, with_global_summary
from storypulse.operators.lookup import MAX_INLINE_ENTRIES, LookupFunction, LookupTable
from storypulse.operators.quantiles import exact_medians
from storypulse.operators.reshape import fill_missing_categories, flatten_struct
from storypulse.operators.statistics import histogram
from storypulse.sources.scratch import materialize


def build_sentiment_lookup(
    lexicon: DataFrame, modifiers: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> LookupTable:
    """Merge a lexicon and its modifiers into one lookup table. Modifiers get a null valence."""
    merged = (
        lexicon.unionByName(modifiers, allowMissingColumns=True)
        .groupBy("token")
        .agg(F.max("valence").alias("valence"), F.max("kind").alias("kind"))
    )
    entry = struct(when(col("kind").isNull(), col("valence")).alias("valence"), "kind")
    return LookupTable(merged, "token", entry, max_inline)


def with_sentiment(posts: DataFrame, sentiment_lookup: LookupTable) -> DataFrame:
    """Score ``text`` and add ``vs_compound``, ``vs_pos``, ``vs_neg`` and ``vs_neu``. All are 0 for blank text."""
    text = col("text")
    scored = sentiment_lookup.annotate(
        posts,
        "_scores",
        lookup_keys(text),
        lambda lookup: sentiment_scores(text, lookup),
    )
    return flatten_struct(scored, "_scores")


def with_arc(
    posts: DataFrame,
    sentiment_lookup: LookupTable,
    num_segments: int = len(ARC_SEGMENTS),
    equal_runs: bool = False,
) -> DataFrame:
    """Add ``arc``, the compound scores of consecutive segments covering ``text``, or null for short texts.

    With ``equal_runs``, all segments have the same number of sentences and any trailing sentences are not scored.
    """
    text = col("text")

    def build_arc(lookup: LookupFunction) -> Column:
        return (
            sentiment_arc(text, lookup, num_segments)
            if equal_runs
            else full_sentiment_arc(text, lookup, num_segments).compound
        )

    return sentiment_lookup.annotate(posts, "arc", lookup_keys(text), build_arc)


def arc_segments(tiered_posts: DataFrame, sentiment_lookup: LookupTable) -> DataFrame:
    """Return one row per segment of each story that has an arc, with the tier's mean score for that segment."""
    text, by = col("text"), ["tier", "segment"]
    arcs = sentiment_lookup.annotate(
        tiered_posts,
        "arc",
        lookup_keys(text),
        lambda lookup: full_sentiment_arc(text, lookup, len(ARC_SEGMENTS)),
    )
    points = arcs.select(
        "post_id", "tier", posexplode_outer("arc").alias("at", "point")
    ).dropna(subset="at")
    segment_columns = (col("at") + 1).alias("segment"), decode_label(
        col("at"), ARC_SEGMENTS
    ).alias("segment_name")
    segments = materialize(
        points.select("post_id", *segment_columns, "point.*", "tier"), "arc-segments"
    )
    tier_means = segments.groupBy(*by).agg(avg("compound").alias("tier_mean"))
    return with_group_summary(segments, tier_means, by).select(
        *segments.columns, "tier_mean"
    )


def mean_arc_by_tier(posts: DataFrame) -> DataFrame:
    """Return the mean score per tier and segment, over posts that have both a ``tier`` and an ``arc``."""
    # A non-outer explode would add a filter on the array size, which evaluates the arc a second time.
    points = posts.filter(col("tier").isNotNull()).select(
        "tier", posexplode_outer("arc").alias("at", "score")
    )
    return (
        points.filter(col("at").isNotNull())
        .groupBy("tier", "at")
        .agg(count("*").alias("posts"), avg("score").alias("mean_compound"))
        .select(
            "tier",
            (col("at") + 1).alias("segment"),
            decode_label(col("at"), ARC_SEGMENTS).alias("segment_name"),
            "posts",
            "mean_compound",
        )
    )


def sentiment_shares(features: DataFrame) -> DataFrame:
    """Return the post count per sentiment label and its percentage of all posts, including unlabelled ones."""
    label_counts = [
        count_if(col("sentiment_label") == label).alias(label) for label in SENTIMENTS
    ]
    return (
        features.agg(count("*").alias("total"), *label_counts)
        .unpivot("total", list(SENTIMENTS), "sentiment_label", "posts")
        .select(
            "sentiment_label",
            "posts",
            try_divide(100 * col("posts"), "total").alias("percent"),
        )
    )


def compound_distribution(features: DataFrame, bins: int = 40) -> DataFrame:
    """Return a histogram of ``vs_compound``, with the exact median added to every row."""
    return with_global_summary(
        histogram(features, "vs_compound", bins),
        exact_medians(features, "vs_compound", "median_compound"),
    )


def median_notes_by_tier_and_sentiment(features: DataFrame) -> DataFrame:
    """Return the median note count, pivoted to one row per tier and one column per sentiment label."""
    label = col("sentiment_label")
    valid_df = features.filter(col("tier").isin(*TIERS) & label.isin(*SENTIMENTS))
    medians = exact_medians(
        valid_df, "note_count", "median", ["tier", "sentiment_label"], few_groups=True
    )
    pivot_columns = [
        F.max(when(label == name, col("median"))).alias(f"median_{name.lower()}")
        for name in SENTIMENTS
    ]
    return fill_missing_categories(
        medians.groupBy("tier").agg(*pivot_columns), {"tier": TIERS}
    )


def mean_sentiment(features: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's size and mean positive, negative and neutral scores. Rows with a null key are dropped."""
    means = [
        avg(finite_or_null(col(f"vs_{polarity}"))).alias(f"mean_{polarity}")
        for polarity in ("pos", "neg", "neu")
    ]
    return (
        features.dropna(subset=list(by))
        .groupBy(*by)
        .agg(count("*").alias("posts"), *means)
    )
