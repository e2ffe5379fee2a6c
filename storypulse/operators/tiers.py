"""Engagement tiers: bucket posts by the percentile of their note count."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    floor,
    get,
    inline,
    lit,
    size,
    struct,
)

from storypulse.domain import TIER_PERCENTILES, TIERS
from storypulse.errors import TierEdgesError
from storypulse.functions.arrays import literal_array
from storypulse.functions.labels import encode_label, assign_tier
from storypulse.operators.joins import with_group_summary
from storypulse.operators.quantiles import approximate_quantiles, exact_quantiles
from storypulse.operators.reshape import fill_missing_categories
from storypulse.sources.files import read_json, write_json
from storypulse.sources.scratch import checkpoint


@dataclass(frozen=True)
class TierEdges:
    """The minimum, cut points and maximum of the note counts; empty if there were no non-null counts."""

    values: tuple[Decimal, ...]

    def tier(self, note_count: Column) -> Column:
        """Return the tier for a note count. Upper edges are inclusive, so equal counts share a tier."""
        if not self.values:
            return lit(None).cast("string")
        return assign_tier(
            note_count, [lit(math.floor(edge)) for edge in self.values[1:-1]]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the edges to JSON without loss of precision."""
        write_json(spark, path, {"edges": [str(edge) for edge in self.values]})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TierEdges":
        """Load edges written by :meth:`save`."""
        return cls(
            tuple(map(Decimal, read_json(spark, path, "the tier edges")["edges"]))
        )


def _edge_percentiles(percentiles: Sequence[int]) -> dict[str, int]:
    if len(percentiles) != len(TIERS) - 1 or any(
        low >= high for low, high in pairwise((0, *percentiles, 100))
    ):
        raise ValueError(
            f"Expected {len(TIERS) - 1} rising percents between 0 and 100, got {percentiles}."
        )
    return {f"edge_{percentile}": percentile for percentile in (0, *percentiles, 100)}


def fit_tier_edges(
    posts: DataFrame,
    percentiles: Sequence[int] = TIER_PERCENTILES,
    distinct: bool = True,
    times: str | None = None,
) -> TierEdges:
    """Compute exact edges over non-null ``note_count`` values, optionally weighted by the frequency column ``times``.

    With ``distinct``, duplicate edges raise an error, because the tier between them would be empty.
    """
    row_count, *edges = exact_quantiles(
        posts, "note_count", _edge_percentiles(percentiles), times=times
    ).first()
    if not row_count:
        return TierEdges(())
    if distinct and len(set(edges)) < len(edges):
        formatted_edges = ", ".join(f"{edge:.2f}" for edge in edges)
        raise TierEdgesError(
            f"Two tier edges coincide ({formatted_edges}): note_count has too many ties to form tiers."
        )
    return TierEdges(tuple(edges))


def with_tier(posts: DataFrame, edges: TierEdges | None = None) -> DataFrame:
    """Add ``tier`` using the given edges, or edges fitted on ``posts`` if none are given."""
    return posts.withColumn(
        "tier", (edges or fit_tier_edges(posts)).tier(col("note_count"))
    )


def with_group_tier(
    posts: DataFrame, by: Sequence[str], percentiles: Sequence[int] = TIER_PERCENTILES
) -> DataFrame:
    """Add ``tier`` using edges computed per group; null for groups with duplicate edges."""
    edge_percentiles = _edge_percentiles(percentiles)
    cut_cols = list(edge_percentiles)[1:-1]
    edges = (
        exact_quantiles(posts, "note_count", edge_percentiles, by)
        .filter(size(array_distinct(array(*edge_percentiles))) == len(edge_percentiles))
        .select(*by, *[floor(name).cast("bigint").alias(name) for name in cut_cols])
    )
    tier = assign_tier(col("note_count"), [col(name) for name in cut_cols])
    return with_group_summary(posts, edges, by).select(
        *posts.columns, tier.alias("tier")
    )


def tier_distribution(posts: DataFrame) -> DataFrame:
    """Count the posts in each tier, in tier order."""
    return fill_missing_categories(
        posts.groupBy("tier").agg(count("*").alias("posts")),
        {"tier": TIERS},
        counts=["posts"],
    )


def summarise_tiers(posts: DataFrame, edges: TierEdges | None = None) -> DataFrame:
    """Return each tier's edges, post count and median engagement, from one scan pre-aggregated by note count."""
    frequencies = checkpoint(posts.groupBy("note_count").count())
    edges = edges or fit_tier_edges(frequencies, times="count")
    medians = exact_quantiles(
        with_tier(frequencies, edges),
        "note_count",
        {"median": 50},
        ["tier"],
        True,
        times="count",
    )
    summary = medians.select(
        "tier",
        col("n").alias("posts"),
        col("median").cast("double").alias("median_notes"),
    )
    bounds = literal_array(map(float, edges.values), "double")
    tier_index = encode_label(col("tier"))
    return fill_missing_categories(summary, {"tier": TIERS}, counts=["posts"]).select(
        "tier",
        tier_index.alias("tier_enc"),
        get(bounds, tier_index).alias("lower_edge"),
        get(bounds, tier_index + 1).alias("upper_edge"),
        "posts",
        "median_notes",
    )


def estimate_tier_edges(
    posts: DataFrame,
    percentiles: Sequence[int] = TIER_PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the cut points with a single-pass quantile sketch, returning each as its tier's upper edge."""
    upper_percentiles = dict(zip(TIERS, percentiles))
    edge_structs = [
        struct(
            lit(percentile).alias("percent"),
            lit(tier).alias("tier"),
            "n",
            col(tier).alias("edge"),
        )
        for tier, percentile in upper_percentiles.items()
    ]
    return approximate_quantiles(
        posts, "note_count", upper_percentiles, rank_error
    ).select(inline(array(*edge_structs)))
