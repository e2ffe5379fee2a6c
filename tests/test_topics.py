"""Test how well fitted topic models recover the topics in a corpus."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from storypulse.operators import terms
from storypulse.operators.topics import (
    TopicModel,
    fit_topic_model,
    top_terms,
    with_dominant_topic,
)


@pytest.fixture(scope="module")
def stops(tables):
    return terms.build_stop_word_lookup(tables["stopwords"])


@pytest.fixture(scope="module")
def model(tables, stops):
    return fit_topic_model(terms.with_terms(tables.texts(), stops))


def get_term_occurrences(documents_df, model):
    """Return one row per vocabulary term occurrence, indexed by document, with the document's dominant topic."""
    topics_df = with_dominant_topic(model.with_shares(documents_df), {}).select(
        "dominant_topic", "terms"
    )
    occurrences = topics_df.toPandas().explode("terms")
    return occurrences[occurrences.terms.isin(model.vocabulary)]


@pytest.mark.parametrize("rivals", [15, 500])
def test_vocabulary_is_exact_when_shortlist_may_omit_top_term(
    spark, monkeypatch, rivals
):
    monkeypatch.setattr(terms, "fits_one_wave", lambda df: False)
    common_terms = [f"rival{i}" for i in range(rivals)]
    rows = [(common_terms + ["winner"] * (doc_id < 6),) for doc_id in range(10)]
    documents_df = spark.createDataFrame(rows, "terms array<string>")
    assert terms.build_vocabulary(documents_df, size=1).collect() == [
        ("winner", 0, 6, 6)
    ]


@pytest.mark.parametrize(
    ("table", "bound"), [("posts", 0.7), ("scoring_requests", 0.6)]
)
def test_topics_reduce_perplexity_on_training_and_unseen_texts(
    tables, stops, model, table, bound
):
    occurrences = get_term_occurrences(
        terms.with_terms(tables.texts(table), stops), model
    ).assign(one=1)

    def count_by(*keys):
        return occurrences.groupby(list(keys)).one.transform("sum")

    marginal_prob = count_by("terms") / len(occurrences)
    conditional_prob = count_by("dominant_topic", "terms") / count_by("dominant_topic")
    assert np.exp(np.log(marginal_prob / conditional_prob).mean()) < bound


def test_top_topic_terms_cooccur(spark, tables, stops, model):
    weights_df = model.term_weights(spark)
    weights_pdf = weights_df.toPandas()
    assert len(weights_pdf) == 8 * 1500 and (weights_pdf.weight > 0).all()
    assert (
        not weights_pdf.pivot(index="topic", columns="term", values="weight")
        .round(6)
        .duplicated()
        .any()
    )
    assert weights_pdf.groupby("topic").weight.sum().to_numpy() == pytest.approx(1)

    occurrences = get_term_occurrences(terms.with_terms(tables.texts(), stops), model)
    doc_count = tables["posts"].count()
    docs_by_term = {
        term: set(doc_ids)
        for term, doc_ids in occurrences.groupby("terms").groups.items()
    }
    lifts = [
        np.median(
            [
                doc_count * len(a & b) / (len(a) * len(b))
                for a, b in combinations(map(docs_by_term.get, topic_terms), 2)
            ]
        )
        for _, topic_terms in top_terms(weights_df, {}).toPandas().groupby("topic").term
    ]
    assert sum(lift >= 2 for lift in lifts) >= 4


def test_model_recovers_synthetic_topics_before_and_after_reload(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (theme, [f"{theme}{rng.randrange(10)}" for _ in range(30)])
        for theme in "ab" * 60
    ] + [("none", [])]
    documents_df = spark.createDataFrame(rows, "theme string, terms array<string>")
    fitted_model = fit_topic_model(documents_df, topics=2, passes=5)
    fitted_model.save(spark, str(tmp_path))
    original_rows, reloaded_rows = [
        with_dominant_topic(
            topic_model.with_shares(documents_df), {0: "named"}
        ).collect()
        for topic_model in (fitted_model, TopicModel.load(spark, str(tmp_path)))
    ]
    *themed_rows, empty_row = reloaded_rows
    assert original_rows == reloaded_rows
    assert len({(row.theme, row.dominant_topic) for row in themed_rows}) == 2
    assert {row.topic_label for row in themed_rows} == {"named", "topic_1"}
    assert min(row.topic_confidence for row in themed_rows) > 0.9
    assert (
        empty_row.known_terms,
        empty_row.topic_shares,
        empty_row.dominant_topic,
    ) == (0, [0.5, 0.5], 0)


def test_term_counts_are_preaggregated_within_partition(spark):
    rows = [["é", "b", "é", f"c{doc_id % 3}"] for doc_id in range(50)] + [[]]
    documents_df = spark.createDataFrame(
        [(doc_terms,) for doc_terms in [None, *rows]], "terms array<string>"
    ).coalesce(1)
    doc_frequencies, term_counts = (
        Counter(term for doc_terms in rows for term in container_type(doc_terms))
        for container_type in (set, list)
    )
    expected = [
        (term, doc_frequencies[term], term_counts[term]) for term in doc_frequencies
    ]
    assert sorted(terms._partial_term_counts(documents_df).collect()) == sorted(
        expected
    )


def test_topics_are_independent_of_input_partitioning(spark, tables, stops, model):
    repartitioned_model = fit_topic_model(
        terms.with_terms(tables["posts"].repartition(3, "blog_id"), stops)
    )
    expected, actual = [
        topic_model.lda.topicsMatrix().toArray()
        for topic_model in (model, repartitioned_model)
    ]
    assert actual == pytest.approx(expected, rel=1e-6)
