"""Named entity extraction from posts, and entity mention reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    concat,
    count_if,
    desc,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    struct,
    substring,
    transform,
)

from storypulse.domain import REPORTED_ENTITY_LABELS
from storypulse.functions.entities import (
    extract_candidate_names,
    extract_entity_mentions,
)
from storypulse.functions.numeric import pearson, ratio_or_zero
from storypulse.operators.lookup import MAX_INLINE_ENTRIES, LookupTable
from storypulse.operators.quantiles import engagement_summary
from storypulse.operators.ranking import with_group_rank
from storypulse.operators.reshape import top_n_per_group

# Entities are extracted from the full text by default. Reports on story openings use only this many characters.
PREFIX_LENGTH = 1000


def build_gazetteer_lookup(
    gazetteer: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> LookupTable:
    """Build a lookup table from entity name to label."""
    return LookupTable(gazetteer, "entity", "label", max_inline)


def text_to_search(opening: int | None) -> Column:
    """Return ``text``, truncated to its first ``opening`` characters if a limit is given."""
    return col("text") if opening is None else substring("text", 1, opening)


def with_entities(
    posts: DataFrame, entity_lookup: LookupTable, opening: int | None = None
) -> DataFrame:
    """Add ``entities``, the entity mentions in ``text``, optionally limited to its first ``opening`` characters."""
    text = text_to_search(opening)
    keys = extract_candidate_names(text).entity
    return entity_lookup.annotate(
        posts,
        "entities",
        keys,
        lambda get_label: extract_entity_mentions(text, get_label),
    )


def with_entity_count(
    posts: DataFrame, entity_lookup: LookupTable, opening: int | None = None
) -> DataFrame:
    """Add ``entity_count``, the number of entity mentions across all labels."""
    return (
        with_entities(posts, entity_lookup, opening)
        .withColumn("entity_count", size("entities"))
        .drop("entities")
    )


def mentions(posts: DataFrame, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """Explode ``entities`` into one row per mention, numbered from 1 within each post."""
    # A non-outer explode would add a filter on the array size, which runs entity extraction a second time.
    exploded = posts.select(*keep, posexplode_outer("entities").alias("at", "mention"))
    return exploded.filter(col("at").isNotNull()).select(
        *keep, (col("at") + 1).alias("mention_no"), "mention.*"
    )


def count_mentions(posts: DataFrame) -> DataFrame:
    """Count mentions per label and entity."""
    return (
        mentions(posts, keep=())
        .groupBy("label", "entity")
        .agg(F.count("*").alias("mentions"))
    )


def most_mentioned(
    posts: DataFrame, labels: Sequence[str] = REPORTED_ENTITY_LABELS, limit: int = 10
) -> DataFrame:
    """Return the most mentioned entities per label, breaking ties by name in code-point order."""
    counts = count_mentions(posts).filter(col("label").isin(*labels))
    top = top_n_per_group(counts, ["label"], [desc("mentions"), asc("entity")], limit)
    return top.select("label", "place", "entity", "mentions")


def mention_density(posts: DataFrame) -> DataFrame:
    """Return the mean entity count per post and the correlation between entity count and engagement."""
    count = col("entity_count")
    return posts.agg(
        F.count("*").alias("posts"),
        count_if(count > 0).alias("posts_with_entities"),
        avg(count).alias("mean_entities"),
        pearson(count, col("note_count")).alias("r_note_count"),
    )


def entity_statistics(posts: DataFrame) -> DataFrame:
    """Return each entity's mention count, post count, median post engagement and rank within its label."""
    keys = ["label", "entity"]
    per_post = (
        mentions(posts, ["post_id", "note_count"])
        .groupBy("post_id", "note_count", *keys)
        .count()
    )
    summary = engagement_summary(per_post, keys, F.sum("count").alias("mentions"))
    ranked = with_group_rank(summary, "label", [desc("mentions"), asc("entity")])
    return ranked.select(*keys, "mentions", "posts", "median_notes", "place")


def evaluate_entity_extractors(
    posts: DataFrame, extractors: Sequence[str], gazetteer: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 per extractor and label, split by whether the entity is in the gazetteer.

    ``posts`` has the ground-truth ``mentions`` and one column of entities named after each extractor. Within a
    post, an entity labelled ``a`` times and extracted ``b`` times counts as ``min(a, b)`` true positives.
    """

    def tag_with_source(column: str) -> Column:
        return transform(
            column, lambda x: struct(lit(column).alias("source"), x.entity, x.label)
        )

    def count_for_source(source: str) -> Column:
        return count_if(col("source") == source).alias(source)

    sources = ["mentions", *extractors]
    exploded = posts.select(
        "post_id",
        inline(concat(*map(tag_with_source, sources))).alias(
            "source", "entity", "label"
        ),
    )
    non_null = exploded.dropna(subset=["entity", "label"])
    per_post = non_null.groupBy("post_id", "entity", "label").agg(
        *map(count_for_source, sources)
    )
    counts = {
        "labelled": col("mentions"),
        "found": col("found"),
        "hits": least("mentions", "found"),
    }
    totals = (
        per_post.unpivot(
            ["entity", "label", "mentions"], list(extractors), "finder", "found"
        )
        .groupBy("finder", "label", "entity")
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        .join(gazetteer.select("entity", lit(True).alias("listed")), "entity", "left")
        .groupBy("finder", "label", col("listed").isNotNull().alias("listed"))
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    labelled, extracted, true_positives = map(col, counts)
    denominators = {
        "precision": extracted,
        "recall": labelled,
        "f1": (labelled + extracted) / 2,
    }
    return totals.withColumns(
        {
            name: ratio_or_zero(true_positives, denom)
            for name, denom in denominators.items()
        }
    )
