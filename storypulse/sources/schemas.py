"""Schemas for all tables that jobs read or pass downstream."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING, _TIME = StringType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per fetch of a post. Rows with the same post_id and fetched_at are duplicates.
POSTS = _build_schema(
    post_id=_BIGINT,
    dt=_STRING,
    text=_STRING,
    note_count=_BIGINT,
    blog_id=_BIGINT,
    fetched_at=_TIME,
)

# Valid rows ingested from a CSV export, which has no blog_id or fetched_at.
INGESTED_POSTS = _build_schema(
    post_id=_BIGINT, dt=_TIME, text=_STRING, note_count=_BIGINT
)

# One row per post. Produced by enrichment and consumed by training.
FEATURES = _build_schema(
    post_id=_BIGINT,
    dt=_TIME,
    year=_INT,
    month=_INT,
    dayofweek=_INT,
    hour=_INT,
    word_count=_INT,
    sentence_count=_INT,
    avg_sentence_length=_DOUBLE,
    paragraph_count=_INT,
    vs_compound=_DOUBLE,
    vs_pos=_DOUBLE,
    vs_neg=_DOUBLE,
    vs_neu=_DOUBLE,
    sentiment_label=_STRING,
    question_count=_INT,
    exclaim_count=_INT,
    quote_count=_INT,
    dialogue_ratio=_DOUBLE,
    first_person_ratio=_DOUBLE,
    uppercase_ratio=_DOUBLE,
    entity_count=_INT,
    dominant_topic=_INT,
    topic_label=_STRING,
    topic_confidence=_DOUBLE,
    note_count=_BIGINT,
    log_notes=_DOUBLE,
    tier=_STRING,
)
NUMERIC_FEATURES = tuple(
    field.name
    for field in FEATURES
    if isinstance(field.dataType, NumericType) and field.name != "post_id"
)

# One row per post. Produced by training and consumed by the dashboard.
PREDICTIONS = _build_schema(
    post_id=_BIGINT,
    dt=_TIME,
    note_count=_BIGINT,
    tier=_STRING,
    log_notes=_DOUBLE,
    pred_tier=_STRING,
    pred_log_notes=_DOUBLE,
    pred_note_count_approx=_DOUBLE,
    prob_low=_DOUBLE,
    prob_mid=_DOUBLE,
    prob_high=_DOUBLE,
    prob_viral=_DOUBLE,
    correct_cls=BooleanType(),
)

# The latest fetch of each post, scored by a saved study. Predictions are null when dt is null.
CURRENT_PREDICTIONS = _build_schema(
    post_id=_BIGINT,
    fetched_at=_TIME,
    dt=_TIME,
    note_count=_BIGINT,
    tier=_STRING,
    word_count=_INT,
    vs_compound=_DOUBLE,
    entity_count=_INT,
    dominant_topic=_INT,
    topic_confidence=_DOUBLE,
    pred_tier=_STRING,
    prob_low=_DOUBLE,
    prob_mid=_DOUBLE,
    prob_high=_DOUBLE,
    prob_viral=_DOUBLE,
    pred_log_notes=_DOUBLE,
)

# Held-out predictions, one row per post and model. fold is null for posts in the test set.
CLASSIFIER_OUTPUTS = _build_schema(
    post_id=_BIGINT,
    model=_STRING,
    fold=_INT,
    pred_class=_INT,
    class_probs=ArrayType(_DOUBLE),
)
REGRESSOR_OUTPUTS = _build_schema(
    post_id=_BIGINT, model=_STRING, pred_log_notes=_DOUBLE
)

# Draft posts submitted for scoring. Rows with the same request_id are duplicates.
REQUESTS = _build_schema(
    request_id=_BIGINT,
    text=_STRING,
    hour=_INT,
    dayofweek=_INT,
    month=_INT,
    sentiment_label=_STRING,
    topic_label=_STRING,
    requested_at=_TIME,
)
# A request may also supply text features that would otherwise use default values.
MEASURED_REQUESTS = StructType(
    [*REQUESTS, *_build_schema(entity_count=_INT, topic_confidence=_DOUBLE)]
)

# Posts with manually annotated named entities. mentions is null if the post has not been annotated yet.
LABELLED_POSTS = _build_schema(
    post_id=_BIGINT,
    text=_STRING,
    mentions=ArrayType(_build_schema(start=_INT, entity=_STRING, label=_STRING)),
)

LEXICON = _build_schema(token=_STRING, valence=_DOUBLE)
MODIFIERS = _build_schema(token=_STRING, kind=_STRING)
GAZETTEER = _build_schema(entity=_STRING, label=_STRING)
STOPWORDS = _build_schema(token=_STRING, list_name=_STRING)
TOPIC_LABELS = _build_schema(topic=_BIGINT, topic_label=_STRING)
TAGGER_WEIGHTS = _build_schema(feature=_STRING, value=_STRING, tag=_STRING, weight=_INT)

SCHEMAS_BY_TABLE = {
    "posts": POSTS,
    "post_features": FEATURES,
    "post_predictions": PREDICTIONS,
    "classifier_outputs": CLASSIFIER_OUTPUTS,
    "regressor_outputs": REGRESSOR_OUTPUTS,
    "scoring_requests": REQUESTS,
    "labelled_posts": LABELLED_POSTS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "gazetteer": GAZETTEER,
    "stopwords": STOPWORDS,
    "topic_labels": TOPIC_LABELS,
    "tagger_weights": TAGGER_WEIGHTS,
}
