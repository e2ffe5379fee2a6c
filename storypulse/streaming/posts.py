"""Streaming queries over newly fetched posts. None uses a watermark, so late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storypulse.errors import MissingInputError
from storypulse.jobs.features import TIER_EDGES
from storypulse.operators.engagement import with_calendar
from storypulse.operators.enrichment import TEXT_FEATURES, with_text_features
from storypulse.operators.entities import build_gazetteer_lookup
from storypulse.operators.sentiment import build_sentiment_lookup, with_sentiment
from storypulse.operators.tiers import TierEdges, fit_tier_edges, with_tier
from storypulse.parallel import rebalance_if_small
from storypulse.sources import files
from storypulse.sources.keyed_table import KeyedTable
from storypulse.sources.schemas import FEATURES, POSTS
from storypulse.sources.scratch import checkpoint
from storypulse.sources.tables import read_table
from storypulse.sources.word_lists import WordLists
from storypulse.streaming.file_streams import (
    Pacing,
    append_batch,
    read_batches,
    read_stream,
    start_stream,
)

TEXT_FEATURE_TABLE = "text_features"

_SENTIMENT_COMPONENTS = ("pos", "neg", "neu")


def read_enriched_posts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the text features written so far by :func:`start_enrichment`."""
    return read_batches(spark, files.join_path(output_dir, TEXT_FEATURE_TABLE))


def start_enrichment(
    spark: SparkSession,
    posts_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
    entity_opening: int | None = None,
    pacing: Pacing = Pacing(),
) -> StreamingQuery:
    """Start a stateless stream that appends the style, sentiment and entity features of each incoming row.

    Entities are counted in the full text, or only in the first ``entity_opening`` characters if that is set.
    """
    word_lists = WordLists(spark, word_lists_dir)
    sentiment_lookup = build_sentiment_lookup(
        word_lists["lexicon"], word_lists["modifiers"]
    )
    gazetteer_lookup = build_gazetteer_lookup(word_lists["gazetteer"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = with_text_features(
            rebalance_if_small(batch_df),
            sentiment_lookup,
            gazetteer_lookup,
            entity_opening,
        )
        features_df = enriched_df.select("post_id", "fetched_at", *TEXT_FEATURES)
        append_batch(
            features_df, files.join_path(output_dir, TEXT_FEATURE_TABLE), batch_id
        )

    posts_df = read_stream(spark, posts_location, POSTS, pacing).select(
        "post_id", "fetched_at", "text"
    )
    return start_stream(posts_df, write_batch, output_dir, pacing)


def open_current_tiers(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table maintained by :func:`start_tiering`, which holds the latest record and tier for each post."""
    schema_ddl = "post_id bigint, blog_id bigint, fetched_at timestamp_ntz, note_count bigint, tier string"
    return KeyedTable(
        spark,
        files.join_path(output_dir, "tiers"),
        StructType.fromDDL(schema_ddl),
        ["post_id"],
        "fetched_at",
    )


def start_tiering(
    spark: SparkSession,
    posts_location: str,
    archive_location: str,
    output_dir: str,
    pacing: Pacing = Pacing(),
) -> StreamingQuery:
    """Start a stream that upserts each post's tier. Tier edges are fitted from a feature table on the first run only."""
    edges_path = files.join_path(output_dir, TIER_EDGES)
    try:
        edges = TierEdges.load(spark, edges_path)
    except MissingInputError:
        edges = fit_tier_edges(
            read_table(spark, archive_location, FEATURES), distinct=False
        )
        edges.save(spark, edges_path)
    table = open_current_tiers(spark, output_dir)
    tiered_df = with_tier(read_stream(spark, posts_location, POSTS, pacing), edges)
    return start_stream(
        tiered_df.select(*table.schema.names),
        lambda batch_df, _: table.merge(batch_df),
        output_dir,
        pacing,
    )


def _open_sentiment_totals(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table of sentiment totals per blog and year, versioned by the ID of the last batch applied."""
    schema_ddl = "blog_id bigint, year int, batch_id bigint, posts bigint, vs_pos double, vs_neg double, vs_neu double"
    table_path = files.join_path(output_dir, "blog_sentiment")
    return KeyedTable(
        spark,
        table_path,
        StructType.fromDDL(schema_ddl),
        ["blog_id", "year"],
        "batch_id",
    )


def blog_sentiment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the post count and mean sentiment proportions per blog and year from :func:`start_blog_sentiment`."""
    mean_cols = [
        (col(f"vs_{component}") / col("posts")).alias(f"mean_{component}")
        for component in _SENTIMENT_COMPONENTS
    ]
    return (
        _open_sentiment_totals(spark, output_dir)
        .read()
        .select("blog_id", "year", "posts", *mean_cols)
    )


def start_blog_sentiment(
    spark: SparkSession,
    posts_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
    pacing: Pacing = Pacing(),
) -> StreamingQuery:
    """Start a stream that maintains mean sentiment per blog and year. Supports a lexicon of any size.

    Each micro-batch is scored as a static DataFrame and its sums are added to the stored totals. Map-side
    aggregation prevents skew from very large blogs. Replays are idempotent: totals that already include
    the batch are left unchanged.
    """
    word_lists = WordLists(spark, word_lists_dir)
    table = _open_sentiment_totals(spark, output_dir)
    sentiment_lookup = build_sentiment_lookup(
        word_lists["lexicon"], word_lists["modifiers"]
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in (
            "posts",
            *(f"vs_{component}" for component in _SENTIMENT_COMPONENTS),
        )
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_sentiment(
            with_calendar(rebalance_if_small(batch_df)).dropna(subset=table.keys),
            sentiment_lookup,
        )
        delta_df = checkpoint(
            scored_df.withColumn("posts", lit(1)).groupBy(*table.keys).agg(*sum_exprs)
        )
        existing_df = table.read().join(delta_df, table.keys, "left_semi")
        grouped = existing_df.unionByName(delta_df, allowMissingColumns=True).groupBy(
            *table.keys
        )
        totals_df = grouped.agg(
            *sum_exprs, count_if(col("batch_id") >= batch_id).alias("included")
        ).filter("included = 0")
        table.merge(totals_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    return start_stream(
        read_stream(spark, posts_location, POSTS, pacing),
        upsert_batch,
        output_dir,
        pacing,
    )
