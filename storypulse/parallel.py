"""Helpers for partition sizing, batching and running Spark actions concurrently."""

import gc
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# Spark's default for spark.sql.files.maxPartitionBytes.
_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024
_MAX_CONCURRENT_ACTIONS = 24
_POLL_INTERVAL_SECONDS = 1


def fits_one_wave(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is below one full scan task per core."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size < df.sparkSession.sparkContext.defaultParallelism * _BYTES_PER_SCAN_TASK


def rebalance_if_small(
    df: DataFrame, size_reference: DataFrame | None = None
) -> DataFrame:
    """Repartition evenly across cores before expensive per-row work, if the input fits in one wave of tasks.

    In a single wave the largest task determines the runtime, and scans are skewed: row groups cannot be split,
    and duplicates compress to almost nothing. Larger inputs even out over several waves and are not shuffled.
    Spark cannot estimate the size of a stream or a join, so for those pass a scan as ``size_reference``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if fits_one_wave(df if size_reference is None else size_reference)
        else df
    )


def iterative_partition_count(
    spark: SparkSession, rows: int, least_rows: int, most_rows: int = 1_000_000
) -> int:
    """Return the partition count for data that an iterative algorithm scans hundreds of times.

    Use one per core, unless partitions would be too small to justify the task overhead or too large to cache.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / least_rows)
    )
    return max(2, parallelism, math.ceil(rows / most_rows))


def shuffle_partition_count(spark: SparkSession, needed: float = 1) -> int:
    """Return the session's shuffle partition count, or ``needed`` rounded up if that is larger."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(needed))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Combine a task's Arrow batches into batches of about ``size`` bytes, for work that benefits from large batches."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


@cache
def expect_short_tasks() -> None:
    """Reduce garbage collection overhead. Call this from tasks that take only milliseconds.

    A Python worker collects garbage after every task, which takes longer than such a task unless its loaded
    modules are excluded from collection.
    """
    gc.freeze()


def run_concurrently(actions: Iterable[Callable[[], Result]]) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each inherits the caller's job group and scheduler pool. If one fails, the remaining jobs are
    cancelled and its error is raised, so long-running training does not waste resources.
    """
    spark = SparkSession.active()
    tag = f"together-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(tag)
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        failed = []
        while wait(futures, timeout=_POLL_INTERVAL_SECONDS).not_done:
            failed = failed or [
                future for future in futures if future.done() and future.exception()
            ]
            if failed:
                spark.sparkContext.cancelJobsWithTag(tag)
    return [future.result() for future in failed or futures]
