"""Lexicon- and rule-based sentiment scoring as row-level column expressions.

The rules and their constants follow Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014). The caller supplies the word lists: ``lookup`` maps
a lowercase token to ``struct<valence, kind>``, where ``kind`` is the modifier type, or to null if not found.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    ceil,
    coalesce,
    floor,
    forall,
    get,
    least,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from storypulse.functions.arrays import (
    array_sum,
    bind_once,
    literal_array,
    array_indices,
)
from storypulse.functions.numeric import ratio_or_zero
from storypulse.functions.text import (
    NON_SPACE,
    SPACE_CHARS,
    count_char,
    is_all_capitals,
    split_sentences,
    sentences,
    text_or_empty,
)

# Published VADER rule constants.
CAPITALS_BOOST = 0.733
MODIFIER_BOOST = 0.293
MODIFIER_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_BOOST, MANY_QUESTIONS_BOOST = 0.18, 0.96
NORMALISER = 15
CONTRAST_WORD = "but"

# Round sums so that valences that cancel out give exactly zero.
_SUM_DECIMALS = 9
_COMPOUND_DECIMALS = 4

# Strip leading and trailing ASCII punctuation from each word unless fewer than three
# characters would remain, which keeps emoticons intact.
_WORD_CHAR = rf"[^\p{{Punct}}{SPACE_CHARS}]"
_TOKEN_CORE = f"{_WORD_CHAR}{NON_SPACE}+{_WORD_CHAR}"
_TOKEN = (
    rf"(?:\p{{Punct}}++(?={_TOKEN_CORE}))?({_TOKEN_CORE}|{NON_SPACE}++)\p{{Punct}}*+"
)

LexiconLookup = Callable[[Column], Column]


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 1)


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))


def lookup_keys(text: Column) -> Column:
    """Return every token that may be looked up when scoring the text or a range of its sentences."""
    return _lowercase_tokens(_tokenize(text_or_empty(text)))


def _token_valences(tokens: Column, lookup: LexiconLookup) -> Column:
    """Return the valence of each lexicon token after applying the capitalisation, modifier and contrast rules."""

    def build_context(lowercase_tokens: Column) -> Column:
        return struct(
            transform(lowercase_tokens, lambda token: lookup(token)).alias("entries"),
            (nullif(array_position(lowercase_tokens, CONTRAST_WORD), lit(0)) - 1).alias(
                "contrast_at"
            ),
            forall(tokens, is_all_capitals).alias("all_shouted"),
        )

    def compute_valence(context: Column, index: Column) -> Column:
        def apply_modifier(valence: Column, offset: Column) -> Column:
            kind = get(context.entries, index - 1 - offset).kind
            boost = (
                signum(valence)
                * MODIFIER_BOOST
                * literal_array(MODIFIER_WEIGHTS)[offset]
            )
            return (
                when(kind.isNull(), valence)
                .when(kind == "booster", valence + boost)
                .when(kind == "dampener", valence - boost)
                .when(kind == "negator", valence * NEGATION_FACTOR)
                .otherwise(valence)
            )

        base_valence = context.entries[index].valence
        has_caps_boost = ~context.all_shouted & is_all_capitals(tokens[index])
        boosted = when(
            has_caps_boost, base_valence + signum(base_valence) * CAPITALS_BOOST
        ).otherwise(base_valence)
        contrast_weight = (
            when(index < context.contrast_at, BEFORE_CONTRAST)
            .when(index > context.contrast_at, AFTER_CONTRAST)
            .otherwise(1.0)
        )
        return (
            aggregate(
                literal_array(range(len(MODIFIER_WEIGHTS))), boosted, apply_modifier
            )
            * contrast_weight
        )

    def score_tokens(context: Column) -> Column:
        matched_indices = F.filter(
            array_indices(tokens),
            lambda index: context.entries[index].valence.isNotNull(),
        )
        return transform(matched_indices, lambda index: compute_valence(context, index))

    return bind_once(bind_once(_lowercase_tokens(tokens), build_context), score_tokens)


def emphasis_from_counts(exclamation_count: Column, question_count: Column) -> Column:
    """Compute the punctuation emphasis boost from exclamation and question mark counts."""
    boost = bind_once(
        question_count,
        lambda n: when(n > 3, MANY_QUESTIONS_BOOST).when(n > 1, n * QUESTION_BOOST),
    )
    return least(
        exclamation_count, lit(MAX_EXCLAMATIONS)
    ) * EXCLAMATION_BOOST + coalesce(boost, lit(0.0))


def _punctuation_emphasis(text: Column) -> Column:
    return emphasis_from_counts(count_char(text, "!"), count_char(text, "?"))


def compound_score(valences: Column, emphasis: Column) -> Column:
    """Sum the valences, apply the emphasis boost and normalise the result to [-1, 1]."""
    raw_score = bind_once(
        F.round(array_sum(valences), _SUM_DECIMALS), lambda s: s + signum(s) * emphasis
    )
    return bind_once(
        raw_score, lambda s: F.round(s / sqrt(s * s + NORMALISER), _COMPOUND_DECIMALS)
    )


def sentiment_scores(text: Column, lookup: LexiconLookup) -> Column:
    """Return a struct of ``vs_compound`` (-1 to 1) and the proportions ``vs_pos``, ``vs_neg`` and ``vs_neu``."""
    text = text_or_empty(text)

    def compute_measures(tokens: Column) -> Column:
        return struct(
            _token_valences(tokens, lookup).alias("valences"),
            size(tokens).alias("tokens"),
            _punctuation_emphasis(text).alias("emphasis"),
        )

    return scores_from_measures(bind_once(_tokenize(text), compute_measures))


def scores_from_measures(measures: Column) -> Column:
    """Compute the ``sentiment_scores`` struct from a struct of ``valences``, ``tokens`` (a count) and ``emphasis``."""

    def sum_by_polarity(bound_measures: Column) -> Column:
        valences = bound_measures.valences
        positive = array_sum(valences, lambda v: when(v > 0, 1 + v).otherwise(0.0))
        negative = array_sum(valences, lambda v: when(v < 0, 1 - v).otherwise(0.0))
        return struct(
            compound_score(valences, bound_measures.emphasis).alias("compound"),
            F.round(positive, _SUM_DECIMALS).alias("positive"),
            F.round(negative, _SUM_DECIMALS).alias("negative"),
            (bound_measures.tokens - size(F.filter(valences, lambda v: v != 0))).alias(
                "neutral"
            ),
            bound_measures.emphasis.alias("emphasis"),
        )

    def normalise_scores(sums: Column) -> Column:
        positive = sums.positive + when(
            sums.positive > sums.negative, sums.emphasis
        ).otherwise(0.0)
        negative = sums.negative + when(
            sums.negative > sums.positive, sums.emphasis
        ).otherwise(0.0)
        total = positive + negative + sums.neutral
        return struct(
            sums.compound.alias("vs_compound"),
            ratio_or_zero(positive, total).alias("vs_pos"),
            ratio_or_zero(negative, total).alias("vs_neg"),
            ratio_or_zero(sums.neutral, total).alias("vs_neu"),
        )

    return bind_once(bind_once(measures, sum_by_polarity), normalise_scores)


def _text_compound_score(text: Column, lookup: LexiconLookup) -> Column:
    return compound_score(
        bind_once(_tokenize(text), lambda tokens: _token_valences(tokens, lookup)),
        _punctuation_emphasis(text),
    )


def full_sentiment_arc(
    text: Column, lookup: LexiconLookup, num_segments: int
) -> Column:
    """Return each segment's ``sentences`` count and ``compound`` score, or null with fewer sentences than segments.

    Every sentence is included: sentence ``i`` of ``n`` goes to segment ``floor(num_segments * i / n)`` (zero-based).
    """

    def split_segments(all_sentences: Column) -> Column:
        def start_index(segment: Column) -> Column:
            return ceil(segment * size(all_sentences) / num_segments).cast("int")

        def slice_segment(segment: Column) -> Column:
            return F.slice(
                all_sentences,
                start_index(segment) + 1,
                start_index(segment + 1) - start_index(segment),
            )

        return when(
            size(all_sentences) >= num_segments,
            transform(literal_array(range(num_segments)), slice_segment),
        )

    def score_segment(segment_sentences: Column) -> Column:
        compound = bind_once(
            array_join(segment_sentences, " "),
            lambda joined: _text_compound_score(joined, lookup),
        )
        return struct(
            size(segment_sentences).alias("sentences"), compound.alias("compound")
        )

    return transform(bind_once(sentences(text), split_segments), score_segment)


def sentiment_arc(text: Column, lookup: LexiconLookup, num_segments: int) -> Column:
    """Return the compound scores of segments with equal sentence counts, or null with fewer sentences than segments.

    Sentences remaining after the last segment are ignored.
    """

    def split_segments(all_sentences: Column) -> Column:
        segment_size = floor(size(all_sentences) / num_segments).cast("int")
        segment_texts = transform(
            literal_array(range(num_segments)),
            lambda segment: array_join(
                F.slice(all_sentences, segment * segment_size + 1, segment_size), " "
            ),
        )
        return when(segment_size > 0, segment_texts)

    return transform(
        bind_once(split_sentences(text), split_segments),
        lambda x: _text_compound_score(x, lookup),
    )
