"""Join helpers that minimise shuffles, bound broadcast sizes and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    getbit,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from storypulse.sources.scratch import checkpoint

MAX_BROADCAST_GROUPS = 200_000
FILTER_WORDS = 1 << 18


def join_sparse(df: DataFrame, stored: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join ``df`` to a stored table that few of its rows match. The join keys must have the same types.

    Before the shuffle, ``df`` is pre-filtered with a single-hash Bloom filter of the stored keys. The bitmap has at
    most ``FILTER_WORDS`` longs regardless of table size; false positives increase as it fills up, but there are no
    false negatives.
    """
    key_hash = xxhash64(*on)
    word = pmod(key_hash, lit(FILTER_WORDS))
    bit = shiftrightunsigned(key_hash, 58).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = stored.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    candidates = df.join(
        broadcast(bitmap),
        (word == col("_word")) & (getbit("_bits", bit) == 1),
        "left_semi",
    )
    return candidates.join(stored, list(on))


def with_global_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row summary to every row, using a scalar subquery."""
    overall = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_overall", overall).select(*df.columns, "_overall.*")


def with_group_summary(
    df: DataFrame,
    summary: DataFrame,
    by: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Left-join a narrow per-group summary to the rows of each group.

    The summary is counted first. With at most ``max_broadcast`` groups it is broadcast, avoiding a shuffle.
    Otherwise only the hot keys (the largest groups) are broadcast and the rest are shuffled. This bounds
    skew, as no shuffled group can hold more than ``1 / max_broadcast`` of the rows.
    """
    by = list(by)
    if not by:
        return with_global_summary(df, summary)
    summary = checkpoint(summary)
    if summary.count() <= max_broadcast:
        return df.join(broadcast(summary), by, "left")

    hot_keys = (
        df.groupBy(*by)
        .count()
        .orderBy(desc("count"), *by)
        .limit(max_broadcast)
        .select(*by)
    )
    hot_summary = checkpoint(hot_keys.join(summary, by, "left"))
    remaining = df.join(broadcast(hot_summary.select(*by)), by, "left_anti")
    return df.join(broadcast(hot_summary), by).unionByName(
        remaining.join(summary, by, "left")
    )
