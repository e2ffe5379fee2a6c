"""Exact and approximate quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's distinct values in one task. Here values are
first counted per order-preserving bucket; cumulative counts then identify the bucket containing a
target rank, and only that bucket is searched. A group is never fully sorted or collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
)
from pyspark.sql.types import IntegralType

from storypulse.functions.numeric import is_finite
from storypulse.operators.joins import with_global_summary

# Bits of precision for each refinement step. Both schedules leave at most about 2**22 distinct values
# per bucket: the first for counts up to a billion, the second for arbitrary doubles.
STEPS_FOR_COUNTS = (8,)
STEPS_FOR_DENSE_VALUES = (8, 30)
_EXPONENT_LOWER_BOUND = -1100


def _bucket(bits: int) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``_value``, with ``2**bits`` buckets per power of two."""
    magnitude = (
        f"floor((log2(abs(double(_value))) - {_EXPONENT_LOWER_BOUND}) * {2**bits})"
    )
    return expr(f"coalesce(bigint(sign(_value)) * {magnitude}, 0)")


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: Column,
    by: Sequence[str] = (),
    few_groups: bool = False,
    steps: Sequence[int] = STEPS_FOR_DENSE_VALUES,
    all_different: bool = False,
    times: str | None = None,
) -> DataFrame:
    """Return each group's finite values at the given ranks, with columns ``by``, ``n``, ``rank`` and ``value``.

    ``ranks`` is an array of zero-based ranks, and may reference the group keys and the group size ``n``.
    Rows with a null key are dropped. Set ``few_groups`` only if the keys come from a fixed list, since
    it broadcasts the target buckets. Duplicate values are pre-aggregated unless ``all_different`` is
    set, in which case each step rescans the input and only one bucket per rank is shuffled.
    If the input is already aggregated, pass the name of its count column as ``times``.
    """
    weighted_columns = {
        "_value": col(column),
        "_weight": col(times) if times else lit(1),
    }
    value_counts = (
        df.filter(is_finite(col(column)))
        .withColumns(weighted_columns)
        .select(*by, *weighted_columns)
        .dropna()
    )
    if not (all_different or times):
        value_counts = value_counts.groupBy(*by, "_value").agg(
            count("*").alias("_weight")
        )
    weight_sum = F.sum("_weight")
    contains_rank = "_before <= rank AND rank < _before + _weight"

    def preceding_weight(*partition_keys: str) -> Column:
        return weight_sum.over(
            Window.partitionBy(*partition_keys).orderBy("_bucket")
        ) - col("_weight")

    target_buckets = (
        value_counts.groupBy(*by, _bucket(steps[0]).alias("_bucket"))
        .agg(weight_sum.alias("_weight"))
        .withColumns(
            {
                "_before": preceding_weight(*by),
                "n": weight_sum.over(Window.partitionBy(*by)),
            }
        )
        .withColumn("rank", explode(array_distinct(ranks)))
        .filter(contains_rank)
    )
    state_columns = [*by, "n", "rank", "_before"]
    for bits, next_bits in zip(steps, [*steps[1:], None]):
        target_buckets = target_buckets.select(*state_columns, "_bucket")
        candidates = value_counts.withColumn("_bucket", _bucket(bits)).join(
            broadcast(target_buckets) if few_groups or not by else target_buckets,
            [*by, "_bucket"],
        )
        if next_bits is None:
            candidates = candidates.withColumn("_bucket", col("_value"))
        else:
            candidates = candidates.groupBy(
                *state_columns, _bucket(next_bits).alias("_bucket")
            ).agg(weight_sum.alias("_weight"))
        target_buckets = candidates.withColumn(
            "_before", col("_before") + preceding_weight(*by, "rank")
        ).filter(contains_rank)
    return target_buckets.select(*by, "n", "rank", col("_value").alias("value"))


def exact_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Mapping[str, int],
    by: Sequence[str] = (),
    few_groups: bool = False,
    times: str | None = None,
) -> DataFrame:
    """Return each group's size ``n`` and one column per named percentile of its finite values.

    A percentile lies at position ``percent / 100 * (n - 1)`` and is linearly interpolated. For integral
    columns the result is an exact decimal. Without ``by``, the result always has exactly one row.
    """
    is_integral = _is_integral(df, column)
    value_sql = "cast(value AS decimal(19, 0))" if is_integral else "value"

    def bounding_ranks(percent: int) -> list[str]:
        return [f"((n - 1) * {percent} + {rounding}) div 100" for rounding in (0, 99)]

    def interpolate(percent: int) -> Column:
        low, high = [
            f"max(if(rank = {rank}, {value_sql}, NULL))"
            for rank in bounding_ranks(percent)
        ]
        return expr(
            f"{low} + ({high} - {low}) * tinyint((max(n) - 1) * {percent} % 100) / 100"
        )

    ranks = array(
        *[
            expr(rank)
            for percent in percentiles.values()
            for rank in bounding_ranks(percent)
        ]
    )
    steps = STEPS_FOR_COUNTS if is_integral else STEPS_FOR_DENSE_VALUES
    return (
        order_statistics(df, column, ranks, by, few_groups, steps, times=times)
        .groupBy(*by)
        .agg(
            expr("coalesce(max(n), 0) AS n"),
            *[
                interpolate(percent).alias(name)
                for name, percent in percentiles.items()
            ],
        )
    )


def exact_medians(
    df: DataFrame,
    column: str,
    output_column: str,
    by: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Return the exact median, as a double, of each group that has at least one finite value."""
    return exact_quantiles(df, column, {output_column: 50}, by, few_groups).select(
        *by, col(output_column).cast("double")
    )


def engagement_summary(
    df: DataFrame, by: Sequence[str], *aggregations: Column, few_groups: bool = False
) -> DataFrame:
    """Return each group's ``posts`` count, exact ``median_notes`` and any additional aggregations."""
    valid_df = df.dropna(subset=list(by)) if by else df
    totals = valid_df.groupBy(*by).agg(count("*").alias("posts"), *aggregations)
    medians = exact_medians(df, "note_count", "median_notes", by, few_groups)
    joined = (
        totals.join(medians, list(by), "left")
        if by
        else with_global_summary(totals, medians)
    )
    return joined.select(*by, "posts", "median_notes", *totals.columns[len(by) + 1 :])


def approximate_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Mapping[str, int],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass, with a rank error of at most ``rank_error * n``.

    Each task reduces its rows of a group to a small mergeable sketch before the shuffle.
    """
    fractions = [percent / 100 for percent in percentiles.values()]
    # Merging sketches can double their error, so build each with twice the accuracy.
    sketch = percentile_approx(
        col(column).cast("double"), fractions, round(2 / rank_error)
    )
    return (
        df.filter(is_finite(col(column)))
        .dropna(subset=[*by, column])
        .groupBy(*by)
        .agg(count("*").alias("n"), sketch.alias("_estimates"))
        .select(
            *by,
            "n",
            *[
                get("_estimates", index).alias(name)
                for index, name in enumerate(percentiles)
            ],
        )
    )
