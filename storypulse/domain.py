"""Categories and feature lists shared by all jobs."""

SEED = 42

# Engagement tiers in ascending order, and the upper percentile bound of every tier except the last.
TIERS = ("Low", "Mid", "High", "Viral")
TIER_PERCENTILES = (25, 60, 85)
TOP_TIER = TIERS[-1]
PROBABILITY_COLUMNS = tuple(f"prob_{tier.lower()}" for tier in TIERS)

SENTIMENTS = ("Negative", "Neutral", "Positive")
ARC_SEGMENTS = ("Start", "Early", "Middle", "Late", "End")
REPORTED_ENTITY_LABELS = ("PERSON", "GPE", "ORGANIZATION", "LOCATION", "FACILITY")

STYLE_FEATURES = (
    "word_count",
    "sentence_count",
    "avg_sentence_length",
    "paragraph_count",
    "question_count",
    "exclaim_count",
    "quote_count",
    "dialogue_ratio",
    "first_person_ratio",
    "uppercase_ratio",
)
SENTIMENT_SCORES = ("vs_compound", "vs_pos", "vs_neg", "vs_neu")

# Model inputs by group, in feature vector order. Year is deliberately excluded:
# engagement declines as the platform ages, which says nothing about an individual post.
FEATURE_GROUPS = {
    "Text": STYLE_FEATURES,
    "Sentiment": (*SENTIMENT_SCORES, "sentiment_enc"),
    "NLP/Topic": ("entity_count", "dominant_topic", "topic_enc", "topic_confidence"),
    "Temporal": ("hour", "dayofweek", "month"),
}
MODEL_INPUTS = tuple(name for group in FEATURE_GROUPS.values() for name in group)

# Features whose distributions are compared across tiers.
LINGUISTIC_FEATURES = (
    "word_count",
    "sentence_count",
    "avg_sentence_length",
    "question_count",
    "exclaim_count",
    "first_person_ratio",
    "dialogue_ratio",
    "vs_compound",
    "entity_count",
    "topic_confidence",
)

CLASSIFICATION = "classification"
REGRESSION = "regression"

# Tie-break order for model selection, simplest model first.
MODEL_PRECEDENCE = ("logistic", "ridge", "forest", "boosted")
