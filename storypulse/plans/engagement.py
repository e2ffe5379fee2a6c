"""Engagement queries over raw posts. Repeated fetches of a post are not deduplicated unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storypulse.functions.labels import sentiment_label
from storypulse.operators import engagement, tiers
from storypulse.operators.latest import latest_fetches
from storypulse.operators.sentiment import build_sentiment_lookup, with_sentiment
from storypulse.sources.scratch import materialize
from storypulse.sources.tables import Tables


def _load_dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.with_calendar(Tables(spark, data_dir)["posts"])


def _with_lenient_tier(posts: DataFrame) -> DataFrame:
    """Add ``tier``, allowing duplicate edges, for reports that only need to identify viral posts."""
    return tiers.with_tier(posts, tiers.fit_tier_edges(posts, distinct=False))


def engagement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every row Low, Mid, High or Viral using the 25th, 60th and 85th percentiles of all note counts."""
    return tiers.with_tier(
        Tables(spark, data_dir)["posts"].select("post_id", "note_count")
    )


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges, post count and median engagement of each tier."""
    return tiers.summarise_tiers(Tables(spark, data_dir)["posts"])


def engagement_tiers_by_blog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers within each blog, so that a small blog's top posts still rank highly."""
    posts = Tables(spark, data_dir)["posts"].select("post_id", "blog_id", "note_count")
    return tiers.with_group_tier(posts, ["blog_id"])


def engagement_tiers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tiers within each year, so that the platform's declining engagement does not bias the label."""
    return tiers.with_group_tier(
        _load_dated_posts(spark, data_dir).select("post_id", "year", "note_count"),
        ["year"],
    )


def tier_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three tier cut points in one pass, with a rank error of at most 0.1%."""
    return tiers.estimate_tier_edges(Tables(spark, data_dir)["posts"])


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed timestamp, calendar features and log engagement."""
    post_date = col("dt").cast("date").alias("post_date")
    posts = _load_dated_posts(spark, data_dir)
    return posts.select(
        "post_id", "dt", post_date, "year", "month", "dayofweek", "hour", "log_notes"
    )


def posting_time_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median engagement and viral share for each of the 168 hours of the week."""
    return engagement.summarise_by_posting_time(
        _with_lenient_tier(_load_dated_posts(spark, data_dir))
    )


def blog_portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blog's post count, median engagement, viral count and date range, using each post's latest fetch."""
    posts = _load_dated_posts(spark, data_dir).select(
        "post_id", "fetched_at", "blog_id", "dt", "note_count"
    )
    latest_posts = materialize(
        latest_fetches(posts).drop("post_id", "fetched_at"), "current-posts"
    )
    return engagement.compute_kpis(_with_lenient_tier(latest_posts), "blog_id")


def blog_yearly_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each blog's median engagement per year in one pass."""
    return engagement.estimate_medians(
        _load_dated_posts(spark, data_dir), "blog_id", "year"
    )


def corpus_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the corpus overall, by tier and by sentiment, using each post's latest fetch."""
    tables = Tables(spark, data_dir)
    scored = with_sentiment(
        tables.texts(), build_sentiment_lookup(tables["lexicon"], tables["modifiers"])
    )
    # Scoring every fetch before deduplicating keeps the text out of the shuffle.
    projected = engagement.with_calendar(scored).select(
        "post_id", "fetched_at", "dt", "note_count", "vs_compound"
    )
    label = sentiment_label(col("vs_compound")).alias("sentiment_label")
    latest_posts = materialize(
        latest_fetches(projected).select("dt", "note_count", label), "current-posts"
    )
    return engagement.corpus_summary(tiers.with_tier(latest_posts))
