"""Queries that preprocess the feature table and drafts for training and scoring."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from storypulse.domain import MODEL_INPUTS
from storypulse.operators import preparation
from storypulse.operators.drift import compute_feature_drift
from storypulse.operators.requests import blank_requests, request_inputs
from storypulse.operators.sentiment import build_sentiment_lookup
from storypulse.operators.splits import with_split
from storypulse.operators.topics import topic_names
from storypulse.parallel import rebalance_if_small
from storypulse.sources import files
from storypulse.sources.scratch import new_scratch_path
from storypulse.sources.tables import Tables, write_table


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["post_features"]


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the observed sentiment and topic labels as integers, and save the encodings for scoring."""
    return write_table(
        preparation.label_codes(_load_features(spark, data_dir)),
        new_scratch_path(spark, "label-codes"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix of features and targets from valid posts. Invalid posts are quarantined."""
    features_df = _load_features(spark, data_dir)
    write_table(
        preparation.filter_invalid_rows(features_df),
        new_scratch_path(spark, "quarantine"),
    )
    return preparation.training_rows(features_df).select(
        "post_id", *MODEL_INPUTS, "tier_enc", "log_notes"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the training features to zero mean and unit variance, and save the scaler for reuse."""
    training_df = preparation.training_rows(_load_features(spark, data_dir))
    scaler = preparation.fit_scaler(training_df)
    files.write_json(
        spark,
        files.join_path(new_scratch_path(spark, "scaler"), "scaler.json"),
        asdict(scaler),
    )
    return training_df.withColumns(scaler.columns()).select("post_id", *MODEL_INPUTS)


def detrend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the platform-wide linear yearly trend from each post's log engagement."""
    return preparation.with_detrended(_load_features(spark, data_dir)).select(
        "post_id", "year", "trend", "detrended"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of each tier for testing and assign the rest to five stratified folds."""
    return with_split(_load_features(spark, data_dir).select("post_id", "tier"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the posts 80/20 into train and test sets using exact stratification by tier."""
    return stratified_folds(spark, data_dir).drop("fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a class weight for each post so that all tiers have equal total weight."""
    return preparation.with_class_weight(
        _load_features(spark, data_dir).select("post_id", "tier")
    )


def _build_request_inputs(
    tables: Tables, encodings: preparation.LabelCodings
) -> DataFrame:
    requests_df = rebalance_if_small(
        tables["scoring_requests"].dropDuplicates(["request_id"])
    )
    sentiment_lookup = build_sentiment_lookup(tables["lexicon"], tables["modifiers"])
    return request_inputs(
        requests_df, sentiment_lookup, topic_names(tables["topic_labels"]), encodings
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each draft's sentiment label and model inputs. Blank drafts are quarantined with a reason."""
    tables = Tables(spark, data_dir)
    blank_df = blank_requests(tables["scoring_requests"]).dropDuplicates(["request_id"])
    write_table(blank_df, new_scratch_path(spark, "blank-requests"))
    inputs_df = _build_request_inputs(
        tables, preparation.fit_label_codings(tables["post_features"])
    )
    return inputs_df.select("request_id", "tone", *MODEL_INPUTS)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each model input between the training posts and the drafts."""
    tables = Tables(spark, data_dir)
    encodings = preparation.fit_label_codings(tables["post_features"])
    training_df = preparation.training_rows(tables["post_features"], encodings)
    return compute_feature_drift(training_df, _build_request_inputs(tables, encodings))
