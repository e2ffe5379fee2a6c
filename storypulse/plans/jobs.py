"""Whole jobs and hand-offs as queries. Each writes to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from storypulse.jobs.advice import learn_rules, measure_tips
from storypulse.jobs.end_to_end import run_all
from storypulse.jobs.features import (
    FEATURE_TABLE,
    TOPIC_MODEL,
    Enrichment,
    build_features,
)
from storypulse.jobs.handoff import export_features, export_predictions
from storypulse.jobs.lexicon import adapt_lexicon
from storypulse.jobs.names import study_names
from storypulse.jobs.scoring import (
    explain_drafts,
    score_drafts,
    score_measured_drafts,
    suggest_posting_times,
)
from storypulse.jobs.training import train_and_compare, train_and_save, train_and_score
from storypulse.models.linear import LogisticClassifier
from storypulse.models.selection import REGRESSORS
from storypulse.operators.entities import PREFIX_LENGTH
from storypulse.sources import csv_files, files
from storypulse.sources.scratch import new_scratch_path
from storypulse.sources.tables import Tables

# Restrict entity_count to the entity mentions in the opening of each story.
_OPENING_ENTITY_ENRICHMENT = Enrichment(entity_opening=PREFIX_LENGTH)

# Regressor selection is independent of the classifiers, so regressor-only queries train just the cheapest classifier.
_REGRESSOR_CANDIDATES = (LogisticClassifier(), *REGRESSORS)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and analysis reports from raw posts, and return the table."""
    posts_path = Tables(spark, data_dir).location("posts")
    return build_features(
        spark,
        posts_path,
        new_scratch_path(spark, "enrichment"),
        data_dir,
        _OPENING_ENTITY_ENRICHMENT,
    )


def whole_text_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and analysis reports, counting entities over the full text."""
    return build_features(
        spark,
        Tables(spark, data_dir).location("posts"),
        new_scratch_path(spark, "enrichment"),
        data_dir,
    )


def enrich_posts_alone(
    spark: SparkSession, data_dir: str, enrichment: Enrichment = Enrichment()
) -> DataFrame:
    """Build the feature table and analysis reports using only the posts table and the built-in word lists."""
    posts_path = Tables(spark, data_dir).location("posts")
    return build_features(
        spark, posts_path, new_scratch_path(spark, "enrichment"), enrichment=enrichment
    )


def entity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mention count, post count, engagement and rank for each entity in the full text of the current posts."""
    return study_names(
        spark,
        Tables(spark, data_dir).location("posts"),
        new_scratch_path(spark, "names"),
        data_dir,
    )


def train_and_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train six models, save the best classifier and regressor, and return their predictions."""
    return train_and_score(
        spark,
        Tables(spark, data_dir).location("post_features"),
        new_scratch_path(spark, "training"),
    )


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and cross-validate six models and return all their metrics, with the best models flagged."""
    return train_and_compare(
        spark,
        Tables(spark, data_dir).location("post_features"),
        new_scratch_path(spark, "comparison"),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best models, then reload them to predict each draft's tier and note count."""
    tables = Tables(spark, data_dir)
    models_dir = new_scratch_path(spark, "models")
    train_and_save(spark, tables.location("post_features"), models_dir)
    return score_drafts(
        spark,
        models_dir,
        tables.location("scoring_requests"),
        new_scratch_path(spark, "scoring"),
        data_dir,
    )


def score_drafts_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics and models on raw posts, then predict tier probabilities using each draft's own entities and topic."""
    tables = Tables(spark, data_dir)
    enrichment_dir = new_scratch_path(spark, "enrichment")
    models_dir = new_scratch_path(spark, "models")
    build_features(spark, tables.location("posts"), enrichment_dir, data_dir)
    train_and_save(spark, files.join_path(enrichment_dir, FEATURE_TABLE), models_dir)
    topic_model_path = files.join_path(enrichment_dir, TOPIC_MODEL)
    requests_path = tables.location("scoring_requests")
    return score_measured_drafts(
        spark,
        models_dir,
        topic_model_path,
        requests_path,
        new_scratch_path(spark, "scoring"),
        data_dir,
    )


def best_posting_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best models, then find the weekday and hour that maximise each draft's predicted engagement."""
    tables = Tables(spark, data_dir)
    models_dir = new_scratch_path(spark, "models")
    train_and_save(
        spark, tables.location("post_features"), models_dir, _REGRESSOR_CANDIDATES
    )
    requests_path = tables.location("scoring_requests")
    return suggest_posting_times(
        spark,
        models_dir,
        requests_path,
        new_scratch_path(spark, "posting-times"),
        data_dir,
    )


def explain_draft_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best regressor, then attribute each draft's prediction to style, sentiment, topic and timing."""
    features_path, requests_path = map(
        Tables(spark, data_dir).location, ("post_features", "scoring_requests")
    )
    models_dir = new_scratch_path(spark, "models")
    train_and_save(spark, features_path, models_dir, _REGRESSOR_CANDIDATES)
    return explain_drafts(
        spark,
        models_dir,
        features_path,
        requests_path,
        new_scratch_path(spark, "explanations"),
        data_dir,
    )


def engagement_tip_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of length, dialogue, timing and sentiment on engagement, controlling for blog and year."""
    return measure_tips(
        spark,
        Tables(spark, data_dir).location("posts"),
        new_scratch_path(spark, "tips"),
        data_dir,
    )


def engagement_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exact regression tree for log engagement on all valid posts and return its nodes."""
    return learn_rules(
        spark,
        Tables(spark, data_dir).location("post_features"),
        new_scratch_path(spark, "rules"),
    )


def grow_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each frequent word in the current posts and flag the words added to the lexicon."""
    return adapt_lexicon(
        spark,
        Tables(spark, data_dir).location("posts"),
        new_scratch_path(spark, "lexicon"),
        data_dir,
    )


def posts_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment, training and the dashboard from raw posts; return the predictions."""
    posts_path = Tables(spark, data_dir).location("posts")
    return run_all(
        spark,
        posts_path,
        new_scratch_path(spark, "end-to-end"),
        data_dir,
        enrichment=_OPENING_ENTITY_ENRICHMENT,
    )


def whole_text_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment, training and the dashboard with full-text entity counts; return the predictions."""
    return run_all(
        spark,
        Tables(spark, data_dir).location("posts"),
        new_scratch_path(spark, "end-to-end"),
        data_dir,
    )


def feature_table_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the feature table through CSV, preserving types, precision and tier order."""
    export_dir = new_scratch_path(spark, "features-csv")
    export_features(
        spark, Tables(spark, data_dir).location("post_features"), export_dir
    )
    return csv_files.read_features_csv(spark, export_dir)


def predictions_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the predictions through CSV partitioned by year, preserving types."""
    export_dir = new_scratch_path(spark, "predictions-csv")
    export_predictions(
        spark, Tables(spark, data_dir).location("post_predictions"), export_dir
    )
    return csv_files.read_predictions_csv(spark, export_dir)
