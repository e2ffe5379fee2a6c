"""Tests for the pretrained tagger and for both entity extractors against ground-truth labels."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from storypulse.operators.entities import evaluate_entity_extractors
from storypulse.plans import text
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def weights(tables):
    return Counter(
        {tuple(key): weight for *key, weight in tables["tagger_weights"].collect()}
    )


def reference_greedy_decode(tokens, weights, tags):
    words = dict(enumerate(tokens))
    shapes = {i: "X" if token[0].isupper() else "x" for i, token in words.items()}
    entities, tag = [], ""
    for i, token in words.items():
        features = {
            f"word{offset:+}".removesuffix("+0"): words.get(i + offset)
            for offset in (-2, -1, 0, 1)
        }
        features |= {"shape": shapes[i], "shape+1": shapes.get(i + 1), "tag-1": tag}
        prev_tag = tag
        tag = max(
            tags,
            key=lambda candidate: sum(
                weights[*feature, candidate] for feature in features.items()
            ),
        )
        if tag.startswith("I-") and prev_tag[2:] == tag[2:]:
            entities[-1]["entity"] += f" {token}"
        elif tag != "O":
            entities.append({"entity": token, "label": tag[2:]})
    return entities


def test_tagger_does_not_tag_calendar_words_as_entities(spark, data_dir):
    mentions = text.tag_entities_pretrained(spark, data_dir).toPandas()
    assert (mentions.groupby("post_id").mention_no.min() == 1).all()
    assert mentions.entity.isin(["March", "Tuesday", "The", "We"]).mean() < 0.001


def test_tagger_finds_listed_and_unlisted_entities_in_unseen_posts(spark, data_dir):
    totals = (
        text.entity_finder_scores(spark, data_dir)
        .toPandas()
        .groupby(["finder", "listed"])
        .sum()
    )
    f1 = 2 * totals.hits / (totals.labelled + totals.found)
    assert f1["tagger"].min() > 0.95 > f1["rules", False]


def test_true_positives_are_counted_per_post(spark, odd_tables):
    velm = ("Velm", "GPE")
    vale = ("Vale", "PERSON")
    mentions_type = "array<struct<entity: string, label: string>>"
    rows = [
        (1, [velm, velm, None, ("Orn", None)], [velm, vale]),
        (2, [vale], [velm, velm]),
        (3, [], []),
    ]
    posts = spark.createDataFrame(
        rows, f"post_id bigint, mentions {mentions_type}, own {mentions_type}"
    )
    assert_same_rows(
        evaluate_entity_extractors(posts, ["own"], odd_tables["gazetteer"]).collect(),
        [
            ("own", "GPE", True, 2, 3, 1, 1 / 3, 0.5, 0.4),
            ("own", "PERSON", False, 1, 1, 0, 0.0, 0.0, 0.0),
        ],
    )
