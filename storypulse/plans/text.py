"""Style, sentiment and named entity queries on raw post text. By default, repeated fetches are not deduplicated."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from storypulse.domain import ARC_SEGMENTS, SENTIMENT_SCORES, STYLE_FEATURES
from storypulse.models.entity_tagger import EntityTagger
from storypulse.operators import enrichment, entities, sentiment
from storypulse.operators.correlation import target_correlations
from storypulse.operators.engagement import with_calendar
from storypulse.operators.latest import latest_fetches
from storypulse.operators.lookup import LookupTable
from storypulse.operators.text_functions import with_text_function
from storypulse.operators.tiers import fit_tier_edges, with_tier
from storypulse.parallel import rebalance_if_small
from storypulse.sources.tables import Tables

_HASHTAG = re.compile(r"#(\w+)")


def _load_sentiment_words(tables: Tables) -> LookupTable:
    return sentiment.build_sentiment_lookup(tables["lexicon"], tables["modifiers"])


def _load_gazetteer(tables: Tables) -> LookupTable:
    return entities.build_gazetteer_lookup(tables["gazetteer"])


def _extract_opening_entities(tables: Tables) -> DataFrame:
    return entities.with_entities(
        tables.texts(), _load_gazetteer(tables), entities.PREFIX_LENGTH
    )


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten style features per text, covering length, punctuation, dialogue, point of view and all-caps usage."""
    return enrichment.with_style(Tables(spark, data_dir).texts()).select(
        "post_id", *STYLE_FEATURES
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text into sentences and flag those that start with dialogue."""
    return enrichment.post_sentences(Tables(spark, data_dir).texts())


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's compound sentiment score and its positive, negative and neutral proportions."""
    tables = Tables(spark, data_dir)
    return sentiment.with_sentiment(
        tables.texts(), _load_sentiment_words(tables)
    ).select("post_id", *SENTIMENT_SCORES)


def sentiment_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each story's sentiment in five segments of equal sentence count; null if it has fewer than five sentences."""
    tables = Tables(spark, data_dir)
    segment_cols = [
        col("arc")[i].alias(f"arc_{name.lower()}")
        for i, name in enumerate(ARC_SEGMENTS)
    ]
    return sentiment.with_arc(
        tables.texts(), _load_sentiment_words(tables), equal_runs=True
    ).select("post_id", *segment_cols)


def arc_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sentiment arc for each engagement tier."""
    tables = Tables(spark, data_dir)
    tiered_df = with_tier(tables.texts(), fit_tier_edges(tables["posts"]))
    return sentiment.mean_arc_by_tier(
        sentiment.with_arc(tiered_df, _load_sentiment_words(tables), equal_runs=True)
    )


def whole_story_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment arc of each post's latest fetch, including trailing sentences, and its tier's mean arc."""
    tables = Tables(spark, data_dir)
    latest_df = latest_fetches(tables["posts"])
    return sentiment.arc_segments(
        with_tier(rebalance_if_small(latest_df), fit_tier_edges(latest_df)),
        _load_sentiment_words(tables),
    )


def apply_text_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags with a plain Python function, demonstrating how to plug in a custom scorer or tagger."""

    def extract_hashtags(text: str) -> list[str]:
        return [tag.lower() for tag in _HASHTAG.findall(text)]

    tagged_df = with_text_function(
        Tables(spark, data_dir).texts(), "tags", extract_hashtags, "array<string>"
    )
    return tagged_df.select("post_id", "tags", size("tags").alias("tag_count"))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities and their types from each story's opening, one row per mention."""
    return entities.mentions(_extract_opening_entities(Tables(spark, data_dir)))


def whole_text_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities and their types from each story's full, untruncated text, one row per mention."""
    tables = Tables(spark, data_dir)
    return entities.mentions(
        entities.with_entities(tables.texts(), _load_gazetteer(tables))
    )


def tag_entities_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named entities from each story's full text using the pretrained tagger in ``tagger_weights``."""
    tables = Tables(spark, data_dir)
    tagger = EntityTagger.from_weights(tables["tagger_weights"])
    return entities.mentions(tagger.with_entities(tables.texts()))


def entity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each entity in story openings."""
    return entities.count_mentions(_extract_opening_entities(Tables(spark, data_dir)))


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten people, towns, organisations, locations and facilities by mentions in story openings."""
    return entities.most_mentioned(_extract_opening_entities(Tables(spark, data_dir)))


def entity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise entity counts in story openings and their relationship with engagement."""
    tables = Tables(spark, data_dir)
    return entities.mention_density(
        entities.with_entity_count(
            tables.texts(), _load_gazetteer(tables), entities.PREFIX_LENGTH
        )
    )


def whole_text_entity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise full-text entity counts and their relationship with engagement."""
    tables = Tables(spark, data_dir)
    return entities.mention_density(
        entities.with_entity_count(tables.texts(), _load_gazetteer(tables))
    )


def whole_text_top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten people, towns, organisations, locations and facilities by mentions in the full text."""
    tables = Tables(spark, data_dir)
    return entities.most_mentioned(
        entities.with_entities(tables.texts(), _load_gazetteer(tables))
    )


def entity_finder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule-based and pretrained extractors on hand-labelled entities, both in and out of the gazetteer."""
    tables = Tables(spark, data_dir)
    rule_based_df = entities.with_entities(
        tables.texts("labelled_posts").dropna(subset="mentions"),
        _load_gazetteer(tables),
    )
    tagger = EntityTagger.from_weights(tables["tagger_weights"])
    predictions_df = tagger.with_entities(
        rule_based_df.withColumnRenamed("entities", "rules")
    ).withColumnRenamed("entities", "tagger")
    return entities.evaluate_entity_extractors(
        predictions_df, ["rules", "tagger"], tables["gazetteer"]
    )


def _compute_feature_correlations(
    tables: Tables, entity_opening: int | None
) -> DataFrame:
    valid_df = with_calendar(tables.texts().filter(col("note_count") >= 0))
    features_df = enrichment.with_text_features(
        valid_df, _load_sentiment_words(tables), _load_gazetteer(tables), entity_opening
    )
    feature_cols = [*STYLE_FEATURES, *SENTIMENT_SCORES, "entity_count"]
    return target_correlations(features_df, feature_cols, ["note_count", "log_notes"])


def text_engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate fifteen text features with raw and log note counts, counting entities in story openings only."""
    return _compute_feature_correlations(
        Tables(spark, data_dir), entities.PREFIX_LENGTH
    )


def whole_text_engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate fifteen text features with raw and log note counts, counting entities over the full text."""
    return _compute_feature_correlations(Tables(spark, data_dir), entity_opening=None)
