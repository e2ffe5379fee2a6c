"""Test style, sentiment, entity and term rules against hand-computed results. All texts are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from storypulse.domain import SENTIMENT_SCORES, STYLE_FEATURES
from storypulse.functions.labels import classify_draft_tone, sentiment_label
from storypulse.functions.text import sentences
from storypulse.operators.enrichment import with_style
from storypulse.operators.entities import (
    build_gazetteer_lookup,
    with_entities,
    with_entity_count,
)
from storypulse.operators.sentiment import (
    build_sentiment_lookup,
    with_arc,
    with_sentiment,
)
from storypulse.operators.terms import (
    build_vocabulary,
    count_terms_per_document,
    english_stop_words,
    build_stop_word_lookup,
    with_terms,
)
from storypulse.operators.text_functions import with_text_function, with_text_model
from tests.comparing import assert_same_rows


def make_texts_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "post_id bigint, text string"
    ).coalesce(1)


def compound(valence_sum):
    return round(valence_sum / math.sqrt(valence_sum**2 + 15), 4)


@pytest.fixture(scope="module")
def words(odd_tables):
    return build_sentiment_lookup(odd_tables["lexicon"], odd_tables["modifiers"])


def test_style_features_match_expected_values(spark):
    expected = {
        "I love my dog. We walk daily! Do you?": (9, 3, 3, 1, 1, 1, 0, 0, 3 / 9, 0),
        '"Stop." She left. "Why me?"': (5, 2, 2.5, 1, 1, 0, 2, 1, 0, 0),
        "I'm in the US\n\nNYC is OK.\n": (7, 1, 7, 2, 0, 0, 0, 0, 1 / 7, 3 / 7),
        '“Hi” said "A 42': (4, 1, 4, 1, 0, 0, 0, 0, 0, 1 / 4),
        "a. b": (2, 2, 1, 1, 0, 0, 0, 0, 0, 0),
        "": (0, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        None: (0, 1, 0, 1, 0, 0, 0, 0, 0, 0),
    }
    rows = (
        with_style(make_texts_df(spark, expected))
        .select("text", *STYLE_FEATURES)
        .collect()
    )
    assert {row.text: row[1:] for row in rows} == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text('aAÉé1.!?"  \n\r\x1d\x85 \u200b😢', max_size=30),
        min_size=60,
        max_size=80,
    )
)
def test_word_and_sentence_splitting_matches_python(spark, texts):
    rows = (
        with_style(make_texts_df(spark, texts))
        .withColumn("sentences", sentences(col("text")))
        .collect()
    )
    for row in rows:
        assert row.word_count == len(row.text.split())
        assert row.sentences == re.findall(
            r"(?=\S).*?(?:[.!?](?=\s)|\S(?=\s*\Z))", row.text, re.DOTALL
        )
        assert row.sentence_count == (len(row.sentences) or 1)


def test_compound_score_applies_each_sentiment_rule(spark, words):
    valence_sums = {
        "a good day": 1.9,
        "a (good), day": 1.9,
        "ok, then :)": 1.8,
        "a GOOD day": 1.9 + 0.733,
        "A GOOD DAY": 1.9,
        "very bad": -2.5 - 0.293,
        "barely a good": 1.9 - 0.293 * 0.95,
        "very a b good": 1.9 + 0.293 * 0.9,
        "very a b c good": 1.9,
        "not very good": (1.9 + 0.293) * -0.74,
        "very not good": 1.9 * -0.74 - 0.293 * 0.95,
        "barely meh": -0.2 + 0.293,
        "so": 0,
        "good but bad but good": 0.5 * 1.9 + 1.5 * (1.9 - 2.5),
        "bad!!!!!!": -2.5 - 4 * 0.292,
        "good?": 1.9,
        "good???": 1.9 + 3 * 0.18,
        "good????": 1.9 + 0.96,
        "good sad!": 0,
    }
    rows = with_sentiment(make_texts_df(spark, valence_sums), words).collect()
    assert {row.text: row.vs_compound for row in rows} == {
        text: compound(total) for text, total in valence_sums.items()
    }


def test_sentiment_proportions(spark, words):
    scored_df = with_sentiment(
        make_texts_df(spark, ["good bad day!", "good sad!", " \n", None]), words
    )
    mostly_negative, tied, blank, missing = scored_df.select(
        *SENTIMENT_SCORES
    ).collect()
    assert mostly_negative[1:] == pytest.approx(
        [weight / 7.692 for weight in (2.9, 3.5 + 0.292, 1)]
    )
    assert tuple(tied) == (0, 0.5, 0.5, 0)
    assert tuple(blank) == tuple(missing) == (0, 0, 0, 0)


def test_post_and_draft_labels_differ_at_thresholds(spark):
    scores_df = spark.createDataFrame(
        [(score,) for score in (-1.0, -0.05, 0.0, 0.05, 0.0501)], "score double"
    )
    labels = scores_df.select(
        sentiment_label(scores_df.score),
        classify_draft_tone(scores_df.score, lit(None)),
    ).collect()
    assert list(zip(*labels)) == [
        (None, "Negative", "Neutral", "Neutral", "Positive"),
        ("Negative", "Negative", "Neutral", "Positive", "Positive"),
    ]


def test_equal_runs_arc_requires_five_segments_and_drops_remainder(spark, words):
    texts = [
        "good. B! C? bad.",
        "good. B! C? bad. ",
        "good. good. " + "x. " * 7 + "not. bad. bad.",
    ]
    arcs = [
        row.arc
        for row in with_arc(
            make_texts_df(spark, texts), words, equal_runs=True
        ).collect()
    ]
    assert arcs == [
        None,
        [compound(1.9), 0, 0, compound(-2.5), 0],
        [compound(3.8), 0, 0, 0, 0],
    ]


def test_default_arc_includes_last_sentence(spark, words):
    story_df = make_texts_df(spark, ["good. x. x. x. x. x. x. good. bad."])
    assert with_arc(story_df, words).first().arc == [
        compound(1.9),
        0,
        0,
        compound(1.9),
        compound(-2.5),
    ]


def test_entity_count_scans_full_text_by_default(spark, odd_tables):
    story_df = make_texts_df(spark, ["and so on " * 200 + "in Velm"])
    gazetteer = build_gazetteer_lookup(odd_tables["gazetteer"])
    assert with_entity_count(story_df, gazetteer).first().entity_count == 1
    assert (
        with_entity_count(story_df, gazetteer, opening=1000).first().entity_count == 0
    )


def test_entity_extraction_applies_each_rule(spark, odd_tables):
    expected = {
        "Velm is far": [("Velm", "GPE")],
        "Dr. Ost River": [("Ost River", "GPE")],
        "Mrs. Bridge": [("Bridge", "PERSON")],
        "Nobody came. Vale did": [],
        "met Vale, Orn and  Pell": [("Vale", "PERSON"), ("Orn", "PERSON")],
        "Bridge River University": [("Bridge River University", "ORGANIZATION")],
        "at Bridge River by Old Bridge": [
            ("Bridge River", "LOCATION"),
            ("Old Bridge", "FACILITY"),
        ],
        "a McRiver or iPhone, I said": [("McRiver", "PERSON")],
    }
    rows = with_entities(
        make_texts_df(spark, expected), build_gazetteer_lookup(odd_tables["gazetteer"])
    ).collect()
    assert {row.text: list(map(tuple, row.entities)) for row in rows} == expected


def test_bigrams_span_removed_tokens(spark, odd_tables):
    posts_df = make_texts_df(spark, ["The kettle's lid. A KETTLE and lid"])
    documents_df = with_terms(posts_df, build_stop_word_lookup(odd_tables["stopwords"]))
    assert dict(count_terms_per_document(documents_df).collect()) == {
        "kettle": 2,
        "lid": 2,
        "kettle lid": 2,
        "lid kettle": 1,
    }


def test_stop_word_lookup_combines_english_and_corpus_lists(spark, odd_tables):
    stop_words = build_stop_word_lookup(
        english_stop_words(spark), odd_tables["stopwords"]
    )
    assert with_terms(
        make_texts_df(spark, ["We'll see, they said: aren't kettles?"]), stop_words
    ).first().terms == [
        "see",
        "kettles",
        "see kettles",
    ]


def test_vocabulary_bounds_are_inclusive_and_ties_break_alphabetically(spark):
    doc_frequencies = {"everywhere": 18, "common": 17, "zest": 5, "apple": 5, "rare": 4}
    documents = [
        ([term for term, count in doc_frequencies.items() if doc_id < count],)
        for doc_id in range(20)
    ]
    vocabulary_df = build_vocabulary(
        spark.createDataFrame(documents, "terms array<string>"), size=2
    )
    assert_same_rows(
        vocabulary_df.collect(), [("apple", 0, 5, 5), ("common", 1, 17, 17)]
    )


def test_lookups_over_inline_limit_match_inlined_results(odd_tables):
    def run_analysis(**lookup_kwargs):
        sentiment_lookup = build_sentiment_lookup(
            odd_tables["lexicon"], odd_tables["modifiers"], **lookup_kwargs
        )
        scored_df = with_arc(
            with_sentiment(odd_tables["posts"], sentiment_lookup), sentiment_lookup
        )
        entities_df = with_entities(
            odd_tables["posts"],
            build_gazetteer_lookup(odd_tables["gazetteer"], **lookup_kwargs),
        )
        return (
            scored_df.collect()
            + with_terms(
                entities_df,
                build_stop_word_lookup(odd_tables["stopwords"], **lookup_kwargs),
            ).collect()
        )

    assert_same_rows(run_analysis(max_inline=1), run_analysis())


def test_text_model_loads_once_per_task_and_receives_full_text(spark):
    def load_model():
        seen_texts = []
        return lambda text: seen_texts.append(text) or {
            "length": len(text),
            "calls": len(seen_texts),
        }

    result_df = with_text_model(
        make_texts_df(spark, [None, "x" * 200_000]),
        "result",
        load_model,
        "length int, calls int",
    )
    assert [tuple(row.result) for row in result_df.collect()] == [(0, 1), (200_000, 2)]


def test_text_function_error_fails_job(spark):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        with_text_function(
            make_texts_df(spark, [""]), "result", lambda text: 1 / len(text), "double"
        ).collect()
