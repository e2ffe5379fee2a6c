"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from storypulse import parallel
from storypulse.operators.latest import latest_fetches
from storypulse.operators.tiers import with_group_tier
from storypulse.plans import dashboard, engagement, text


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a function that captures a DataFrame's physical plan, with rebalancing skipped as it is for large inputs."""
    monkeypatch.setattr(parallel, "_BYTES_PER_SCAN_TASK", 0)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [text.sentiment_scores, text.arc_by_tier, text.top_entities, text.entity_density],
)
def test_text_is_tokenised_once(spark, odd_dir, plan_of, query):
    assert plan_of(query(spark, odd_dir)).count("regexp_extract_all") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    tiers_plan = plan_of(engagement.engagement_tiers(spark, odd_dir))
    assert "ReadSchema: struct<post_id:bigint,note_count:bigint>" in tiers_plan
    explorer_plan = plan_of(dashboard.post_explorer_filtered(spark, odd_dir))
    assert "TakeOrderedAndProject" in explorer_plan
    assert re.search(
        r"PushedFilters: .*In\(tier.*GreaterThanOrEqual\(dt.*EqualTo\(correct_cls",
        explorer_plan,
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(odd_tables, plan_of):
    assert "partial_max_by" in plan_of(latest_fetches(odd_tables["posts"]))


def test_group_tiers_avoid_partition_skew_on_hot_key(spark):
    blog_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500 + 1)
    posts = spark.range(60_000, numPartitions=8).select(
        blog_id.alias("blog_id"), col("id").alias("note_count")
    )
    tiered = (
        with_group_tier(posts, ["blog_id"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert tiered.task.value_counts().max() == 7500
    hot_blog = tiered[tiered.blog_id == 0]
    assert hot_blog.tier.value_counts().to_dict() == {
        "Low": 5000,
        "Mid": 7000,
        "High": 5000,
        "Viral": 3000,
    }
