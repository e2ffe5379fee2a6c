"""Compare batched style, sentiment and arc results with Spark expressions. All texts are synthetic."""

import random
import sys

import pyarrow as pa
import pytest
from storypulse.operators.enrichment import with_style, with_style_and_sentiment
from storypulse.operators.sentiment import (
    build_sentiment_lookup,
    with_arc,
    with_sentiment,
)
from tests.odd_tables import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def posts(spark):
    rng = random.Random(3)
    unicode_chars = map(chr, range(sys.maxunicode + 1))
    separators = [char for char in unicode_chars if char.isspace() or char in "\x00᠎​﻿"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{sep}NOT.{sep}good{sep}{sep}" for sep in separators),
        *(random_text(rng) for _ in range(600)),
    ]
    return spark.createDataFrame(
        list(enumerate([*texts, "very", "good", ""])), "post_id long, text string"
    ).coalesce(2)


def test_single_pass_matches_style_sentiment_and_arc_expressions(posts, odd_tables):
    lookup = build_sentiment_lookup(odd_tables["lexicon"], odd_tables["modifiers"])
    expected_df = with_arc(with_sentiment(with_style(posts), lookup), lookup)
    actual_df = with_style_and_sentiment(posts, lookup)
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.collect() == expected_df.collect()
