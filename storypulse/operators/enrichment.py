"""Features derived only from a post's own text."""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, struct, transform, when

from storypulse.domain import ARC_SEGMENTS, SENTIMENT_SCORES, STYLE_FEATURES
from storypulse.functions.labels import sentiment_label
from storypulse.functions.sentiment import (
    compound_score,
    emphasis_from_counts,
    scores_from_measures,
)
from storypulse.functions.text import (
    starts_with_quote,
    sentences,
    style_features,
    style_features_from_counts,
    text_or_empty,
)
from storypulse.operators.entities import with_entity_count
from storypulse.operators.lookup import LookupTable
from storypulse.operators.reshape import flatten_struct
from storypulse.operators.sentiment import with_arc, with_sentiment
from storypulse.operators.terms import matching_code_points
from storypulse.operators.word_batches import READING, Language, reading_of
from storypulse.shipping import ship_package

TEXT_FEATURES = (*STYLE_FEATURES, *SENTIMENT_SCORES, "sentiment_label", "entity_count")

_TEXTS_AT_ONCE = 5000


def with_style(posts: DataFrame) -> DataFrame:
    """Add the ten writing-style features of ``text``."""
    return flatten_struct(
        posts.withColumn("_style", style_features(col("text"))), "_style"
    )


@cache
def _letters_in_category(category: str) -> frozenset[str]:
    return frozenset(map(chr, matching_code_points(rf"\p{{{category}}}")))


def with_style_and_sentiment(posts: DataFrame, lexicon: LookupTable) -> DataFrame:
    """Add the columns of ``with_style``, ``with_sentiment`` and ``with_arc``.

    If the lexicon is inlined, each text is tokenised only once, in an Arrow UDF.
    """
    if lexicon.inline_keys is None:
        return with_arc(with_sentiment(with_style(posts), lexicon), lexicon)
    ship_package(posts.sparkSession)
    language = Language(
        lexicon.inline_keys,
        lexicon.inline_values,
        _letters_in_category("Lu"),
        _letters_in_category("Ll"),
    )

    @arrow_udf(READING)
    def analyse_texts(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_AT_ONCE)
            for start in range(0, len(texts), _TEXTS_AT_ONCE)
        )
        return pa.concat_arrays(
            [reading_of(batch, language, len(ARC_SEGMENTS)) for batch in batches]
        )

    def emphasis(passage: Column) -> Column:
        return emphasis_from_counts(passage.exclamations, passage.questions)

    text, counts, overall = map(col, ("text", "_reading.counts", "_reading.whole"))
    measures = (
        overall.valences.alias("valences"),
        counts.words.alias("tokens"),
        emphasis(overall).alias("emphasis"),
    )
    arc = transform(
        "_reading.segments",
        lambda segment: compound_score(segment.valences, emphasis(segment)),
    )
    analysed = posts.withColumn("_reading", analyse_texts(text_or_empty(text)))
    styled = flatten_struct(
        analysed.withColumn("_style", style_features_from_counts(text, counts)),
        "_style",
    )
    scored = flatten_struct(
        styled.withColumn("_scores", scores_from_measures(struct(*measures))), "_scores"
    )
    return scored.withColumn(
        "arc", when(counts.sentences >= len(ARC_SEGMENTS), arc)
    ).drop("_reading")


def with_text_features(
    posts: DataFrame,
    lexicon: LookupTable,
    entity_lookup: LookupTable,
    entity_prefix_length: int | None = None,
) -> DataFrame:
    """Add the style, sentiment and entity count features in a single pass over the texts."""
    scored = with_sentiment(with_style(posts), lexicon)
    labelled = scored.withColumn("sentiment_label", sentiment_label(col("vs_compound")))
    return with_entity_count(labelled, entity_lookup, entity_prefix_length)


def post_sentences(posts: DataFrame) -> DataFrame:
    """Explode posts into one row per sentence, numbered from 1 per post and flagged if it starts with a quote."""
    return posts.select(
        "post_id", posexplode(sentences(col("text"))).alias("at", "sentence")
    ).select(
        "post_id",
        (col("at") + 1).alias("sentence_no"),
        "sentence",
        starts_with_quote(col("sentence")).alias("is_dialogue"),
    )
