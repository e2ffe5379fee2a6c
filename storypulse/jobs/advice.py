"""Jobs that derive writing advice from posts: effect estimates for common tips and interpretable decision rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p, when

from storypulse.functions.labels import NEUTRAL_BAND
from storypulse.models.fixed_effects import fit_fixed_effects
from storypulse.models.rule_tree import DEPTH, fit_rule_tree
from storypulse.operators.engagement import with_calendar
from storypulse.operators.enrichment import with_style
from storypulse.operators.latest import latest_fetches
from storypulse.operators.preparation import training_rows
from storypulse.operators.reshape import create_local_dataframe
from storypulse.operators.sentiment import build_sentiment_lookup, with_sentiment
from storypulse.parallel import rebalance_if_small
from storypulse.sources.schemas import FEATURES, POSTS
from storypulse.sources.scratch import materialize
from storypulse.sources.tables import read_table, write_tables
from storypulse.sources.word_lists import WordLists

TIP_EFFECTS, LEFT_OUT = "tip_effects", "left_out"
RULE_NODES, RULES = "rule_nodes", "rules"


def _advice_features() -> dict[str, Column]:
    """Return the feature expressions for the tips: length, dialogue, night or weekend posting, and sentiment."""
    hour = col("hour")
    compound = col("vs_compound")
    return {
        "log_words": log1p("word_count"),
        "dialogue_ratio": col("dialogue_ratio"),
        "night": (hour > 18) | (hour < 2),
        "weekend": col("dayofweek") >= 5,
        "positive": compound > NEUTRAL_BAND,
        "negative": compound <= -NEUTRAL_BAND,
    }


def measure_tips(
    spark: SparkSession,
    posts_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
) -> DataFrame:
    """Estimate the effects of six post features on log engagement, then write and return ``tip_effects``.

    ``pooled_effect`` is estimated across all posts, so it is confounded by blog popularity and year. ``effect``
    controls for both with fixed effects, and ``std_error`` is its standard error, clustered by blog. Estimates are
    null if the features are collinear. Only the latest fetch of each post is used; posts without a valid timestamp
    or note count are written to ``left_out`` with a ``reason``. Rerunning overwrites both tables.
    """
    word_lists = WordLists(spark, word_lists_dir)
    features = _advice_features()
    reason = (
        when(col("dt").isNull(), "dt is missing or invalid")
        .when(col("note_count").isNull(), "note_count is missing")
        .when(col("note_count") < 0, "note_count is hidden")
    )
    posts_df = with_calendar(
        latest_fetches(read_table(spark, posts_location, POSTS))
    ).withColumn("reason", reason)
    sentiment_lookup = build_sentiment_lookup(
        word_lists["lexicon"], word_lists["modifiers"]
    )
    valid_df = with_sentiment(
        with_style(rebalance_if_small(posts_df.filter("reason IS NULL"))),
        sentiment_lookup,
    )
    feature_cols = [expr.cast("double").alias(name) for name, expr in features.items()]
    training_df = materialize(
        valid_df.select("blog_id", "year", "log_notes", *feature_cols), "traits"
    )

    fit = fit_fixed_effects(
        training_df, list(features), "log_notes", group="blog_id", period="year"
    )
    estimates = [
        [None] * len(features) if x is None else x.tolist()
        for x in (fit.pooled, fit.within, fit.errors)
    ]
    effects_df = create_local_dataframe(
        spark,
        [
            (feature, fit.rows, fit.groups, *values)
            for feature, *values in zip(features, *estimates)
        ],
        "trait string, posts bigint, blogs bigint, pooled_effect double, effect double, std_error double",
    )
    rejected_df = posts_df.filter("reason IS NOT NULL").select(
        "post_id", "blog_id", "fetched_at", "reason"
    )
    return write_tables({TIP_EFFECTS: effects_df, LEFT_OUT: rejected_df}, output_dir)[
        TIP_EFFECTS
    ]


def learn_rules(
    spark: SparkSession, features_location: str, output_dir: str, depth: int = DEPTH
) -> DataFrame:
    """Fit an exact regression tree for log engagement on all usable posts, then write and return ``rule_nodes``.

    Also writes ``rules``, which lists each leaf's conditions, post count and mean, in descending order of
    engagement. Rerunning overwrites both tables.
    """
    tree = fit_rule_tree(
        training_rows(read_table(spark, features_location, FEATURES)), depth
    )
    return write_tables(
        {RULE_NODES: tree.node_table(spark), RULES: tree.rule_table(spark)}, output_dir
    )[RULE_NODES]
