"""Expressions for bucketing numeric values and for encoding and decoding labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, nullif, when

from storypulse.domain import FEATURE_GROUPS, PROBABILITY_COLUMNS, SENTIMENTS, TIERS
from storypulse.functions.arrays import literal_array

# Compound scores within this distance of zero are neutral.
NEUTRAL_BAND = 0.05


def encode_label(label: Column, labels: Sequence[str] = TIERS) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or null if not found."""
    return (nullif(array_position(literal_array(labels), label), lit(0)) - 1).cast(
        "int"
    )


def decode_label(index: Column, labels: Sequence[str] = TIERS) -> Column:
    """Return the label at a zero-based index, or null if out of range."""
    return get(literal_array(labels), index)


def assign_tier(
    count: Column, upper_edges: Sequence[Column], tiers: Sequence[str] = TIERS
) -> Column:
    """Bucket a count into a tier using inclusive upper edges. The last tier is unbounded."""
    bounded_cases = [
        when(count <= edge, tier)
        for edge, tier in zip(upper_edges, tiers[:-1], strict=True)
    ]
    return coalesce(*bounded_cases, when(count > upper_edges[-1], tiers[-1]))


def sentiment_label(compound: Column) -> Column:
    """Return a published post's sentiment label. Intervals are left-open and right-closed, so -1 maps to null."""
    negative, neutral, positive = SENTIMENTS
    return (
        when(compound > NEUTRAL_BAND, positive)
        .when(compound > -NEUTRAL_BAND, neutral)
        .when(compound > -1, negative)
    )


def classify_draft_tone(compound: Column, override: Column) -> Column:
    """Return the author's override if set, otherwise classify the score. The neutral band excludes both bounds."""
    negative, neutral, positive = SENTIMENTS
    computed_tone = when(compound >= NEUTRAL_BAND, positive).when(
        compound <= -NEUTRAL_BAND, negative
    )
    return coalesce(override, computed_tone, lit(neutral))


def is_correct(actual: Column, predicted: Column) -> Column:
    """Check whether a prediction matches the actual tier. Returns false, not null, if either is null."""
    return coalesce(actual == predicted, lit(False))


def probability_columns(probabilities: Column) -> dict[str, Column]:
    """Expand a probability array in tier order into one column per tier, with null for missing elements."""
    return {
        name: get(probabilities, index)
        for index, name in enumerate(PROBABILITY_COLUMNS)
    }


def feature_group(feature: Column) -> Column:
    """Return the feature group of a model input."""
    return coalesce(
        *[when(feature.isin(*names), group) for group, names in FEATURE_GROUPS.items()]
    )
