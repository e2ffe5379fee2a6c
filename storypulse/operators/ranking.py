"""Row numbers and running totals for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from storypulse.operators.joins import with_group_summary
from storypulse.sources.scratch import materialize


def with_group_rank(df: DataFrame, by: str, order_by: Sequence[Column]) -> DataFrame:
    """Add ``place``, the 1-based rank within each non-null value of ``by``. ``order_by`` must have no ties.

    Range partitioning splits each group across partitions. Rows are numbered within their partition, then offset by
    the group's row count in the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(by, *order_by).withColumn("_slice", spark_partition_id()),
        "slices",
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(by).orderBy("_slice")
    ) - col("count")
    offsets = (
        partitioned.groupBy(by, "_slice")
        .count()
        .select(by, "_slice", preceding_count.alias("_before"))
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy(by, "_slice").orderBy(*order_by)
    )
    return with_group_summary(partitioned, offsets, [by, "_slice"]).select(
        *df.columns, rank.cast("int").alias("place")
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add each measure's inclusive running total, ``<measure>_so_far``, and group total, ``<measure>_total``.

    Keys must be non-null, and ``order_by`` must have no ties within a group. As in :func:`with_group_rank`, each task
    processes at most one range partition of a group. The partition ID is added as ``slice``.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, order_by).withColumn("slice", spark_partition_id()),
        "slices",
    )
    keys = [*by, "slice"]
    group_window = Window.partitionBy(*by)
    partition_sums = partitioned.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        f"{name}_so_far": coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in measures
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in measures}
    joined = with_group_summary(
        partitioned, partition_sums.withColumns(offsets | totals).drop(*measures), keys
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        offset: col(offset) + F.sum(name).over(running_window)
        for offset, name in zip(offsets, measures)
    }
    return joined.withColumns(running_totals)
