"""Engagement reports by time, by blog and for the whole corpus. The reports expect ``dt`` to be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    year,
)

from storypulse.domain import SENTIMENTS, TIERS, TOP_TIER
from storypulse.functions.arrays import literal_map
from storypulse.functions.numeric import log_engagement
from storypulse.functions.times import calendar_parts, date_range, parse_time
from storypulse.operators.quantiles import approximate_quantiles, engagement_summary
from storypulse.operators.reshape import fill_missing_categories

_WHOLE_CORPUS = "all"
_SECTION_OF_ITEM = {
    _WHOLE_CORPUS: "corpus",
    **dict.fromkeys(TIERS, "tier"),
    **dict.fromkeys(SENTIMENTS, "sentiment"),
}


def with_calendar(posts: DataFrame) -> DataFrame:
    """Parse ``dt`` (null if invalid) and add its calendar columns and ``log_notes``."""
    parsed = posts.withColumn("dt", parse_time(col("dt")))
    return parsed.withColumns(
        {**calendar_parts(col("dt")), "log_notes": log_engagement(col("note_count"))}
    )


def summarise_by_posting_time(tiered_posts: DataFrame) -> DataFrame:
    """Return the median engagement and share of viral posts for every weekday and hour."""
    viral_share = avg((col("tier") == TOP_TIER).cast("int")).alias("viral_share")
    valid = tiered_posts.filter(col("note_count").isNotNull())
    summary = engagement_summary(
        valid, ["dayofweek", "hour"], viral_share, few_groups=True
    )
    return fill_missing_categories(
        summary, {"dayofweek": range(7), "hour": range(24)}, counts=["posts"]
    )


def compute_kpis(tiered_posts: DataFrame, *by: str) -> DataFrame:
    """Return the post count, median engagement, viral post count and date range, per group or overall."""
    viral_posts = count_if(col("tier") == TOP_TIER).alias("viral_posts")
    return engagement_summary(tiered_posts, by, viral_posts, *date_range(col("dt")))


def yearly_medians(posts: DataFrame) -> DataFrame:
    """Return the post count and exact median engagement for each year of ``dt``."""
    return engagement_summary(
        posts.withColumn("year", year("dt")), ["year"], few_groups=True
    )


def estimate_medians(
    posts: DataFrame, *by: str, rank_error: float = 0.005
) -> DataFrame:
    """Approximate each group's median engagement in a single pass."""
    return approximate_quantiles(
        posts, "note_count", {"median_notes": 50}, rank_error, by
    )


def corpus_summary(features: DataFrame) -> DataFrame:
    """Return the post count, percentage, median engagement and date range overall, per tier and per sentiment."""
    group_key = explode(array(lit(_WHOLE_CORPUS), "tier", "sentiment_label")).alias(
        "item"
    )
    exploded = features.select("dt", "note_count", group_key).filter(
        col("item").isin(*_SECTION_OF_ITEM)
    )
    summary = engagement_summary(
        exploded, ["item"], *date_range(col("dt")), few_groups=True
    )
    total = features.select(count("*")).scalar()
    return fill_missing_categories(
        summary, {"item": list(_SECTION_OF_ITEM)}, counts=["posts"]
    ).select(
        literal_map(_SECTION_OF_ITEM, "string", "string")[col("item")].alias("section"),
        "item",
        "posts",
        try_divide(100 * col("posts"), total).alias("percent"),
        "median_notes",
        "first_date",
        "last_date",
    )
