"""Tests for bitmap-filtered joins, ranking of large groups, and the workspace for intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, col, desc, row_number

from storypulse.operators import joins
from storypulse.operators.ranking import with_group_rank
from storypulse.session import session_setting
from storypulse.sources.scratch import workspace
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_sparse_join_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    left_df = spark.range(10_000)
    right_df = spark.range(-70, 5000, 7).withColumn("twice", 2 * col("id"))
    assert_same_rows(
        joins.join_sparse(left_df, right_df, ["id"]).collect(),
        left_df.join(right_df, "id").collect(),
    )


def test_group_rank_matches_row_number_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 10 = 0 as kind", "id % 17 as score")
    order_by = [desc("score"), asc("id")]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = with_group_rank(df, "kind", order_by).collect()
    expected = df.withColumn(
        "place", row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    )
    assert_same_rows(actual, expected.collect())


def test_workspace_deletes_its_tables_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with workspace(spark, "steps") as materialize:
        file_path = Path(
            urlparse(materialize(spark.range(3), "first").inputFiles()[0]).path
        )
        assert file_path.exists()
    assert not file_path.exists() and spark.conf.getAll == original_conf
