"""Tests for running Spark actions concurrently and rebalancing unevenly partitioned inputs."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from storypulse.parallel import run_concurrently, rebalance_if_small


def test_results_preserve_submission_order(spark):
    assert run_concurrently([spark.range(size).count for size in (3000, 1, 20)]) == [
        3000,
        1,
        20,
    ]


def test_failure_cancels_other_actions(spark):
    slow_df = spark.range(10**11, numPartitions=1).agg(F.max(xxhash64("id")))
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently([slow_df.collect, lambda: 1 / 0])
    assert time.monotonic() - start_time < 60


def test_single_row_group_is_repartitioned_evenly_across_cores(spark, tables):
    sizes = [
        size
        for _, size in rebalance_if_small(tables["posts"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(sizes) == spark.sparkContext.defaultParallelism
        and max(sizes) - min(sizes) <= 1
    )
