"""Test the additive model and the quality classifier, evaluating them on held-out rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from storypulse.llm import queries
from storypulse.llm.additive_model import AdditiveModel, BoostingParams
from storypulse.llm.corpus import read_table
from storypulse.llm.quality_classifier import (
    FEATURES,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    text_features,
    with_quality_score,
)
from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, generate_text


def test_pairwise_term_learns_xor_that_main_effects_cannot():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    main_effects_model, pairwise_model = [
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingParams(pairs=pairs))
        for pairs in (0, 1)
    ]
    accuracies = [
        ((model.predict(features[3000:]) >= 0.5) == labels[3000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95


def test_additive_model_matches_reference_cyclic_boosting_of_stumps():
    rng = np.random.default_rng(1)
    params = BoostingParams(rounds=5, rate=0.5, leaves=2, pairs=0)
    features = rng.integers(0, 6, (400, 3)).astype(float)
    labels = (features[:, 0] - features[:, 1] + rng.normal(size=400) > 0).astype(int)
    log_odds = np.full(400, np.log((labels.sum() + 1) / (401 - labels.sum())))
    for column in [*features.T] * params.rounds:
        probs = 1 / (1 + np.exp(-log_odds))
        split_masks = np.array(
            [[column <= value, column > value] for value in range(6)]
        )
        gradients = split_masks @ (labels - probs)
        hessians = split_masks @ (probs * (1 - probs)) + params.ridge
        best_split = (gradients**2 / hessians).sum(axis=1).argmax()
        log_odds += (
            params.rate * (gradients / hessians)[best_split] @ split_masks[best_split]
        )
    assert AdditiveModel.fit(features, labels, params).predict(
        features
    ) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 80).upper() if n % 2 else generate_text(n, 80))
            for n in range(60)
        ],
    )
    model = fit_quality_model(
        docs_df,
        spark.range(50_000).selectExpr("id AS doc_id", "id % 2 AS quality"),
        "quality",
        60,
    )
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in with_quality_score(docs_df, model).collect()
    )


def test_features_are_computed_independently_per_text():
    texts = [
        "A b! c\nA b! c\n\nlongerthantwelve",
        *[text or "" for _, text in edge_case_rows()],
    ]
    batch_features = text_features(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([text_features(pa.array([text])) for text in texts])
    )
    first_row = dict(zip(FEATURES, batch_features[0]))
    assert (
        first_row["words"],
        first_row["capital_share"],
        first_row["repeated_line_share"],
    ) == (7, 2 / 31, 1 / 3)
    assert (first_row["distinct_word_share"], first_row["repeated_trigram_share"]) == (
        4 / 7,
        1 / 7,
    )
    assert not batch_features[1].any()


def test_model_handles_edge_cases_and_scores_identically_after_reload(spark, tmp_path):
    rows = [
        (n, generate_text(n, 80).upper() if n % 2 else generate_text(n, 80))
        for n in range(200)
    ] + edge_case_rows()
    label_rows = [(n, 1 - n % 2) for n in range(150)] + [
        (0, 1),
        (9000, 0),
        (9005, 1),
        (None, 1),
        (160, None),
        (7777, 0),
    ]
    docs_df = documents(spark, rows, ["score", "label"])
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    model = fit_quality_model(docs_df, labels_df, max_training_rows=100)
    save_quality_model(spark, model, str(tmp_path / "model.json"))
    actual = with_quality_score(
        docs_df, load_quality_model(spark, str(tmp_path / "model.json"))
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        with_quality_score(docs_df, model).collect()
    ) and len(actual) == len(rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert all(
        (row.score >= 0.5) == (row.doc_id % 2 == 0)
        for row in actual
        if row.doc_id in range(150, 200)
    )


def test_score_is_one_half_without_training_data(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert with_quality_score(documents(spark, [(1, None)]), model).first().score == 0.5
    assert with_quality_score(documents(spark, []), model).count() == 0


def test_query_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels_df = read_table(spark, data_dir, "labels")
    scored_pdf = (
        queries.quality_classifier(spark, data_dir).toPandas().sort_values("doc_id")
    )
    assert list(scored_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored_pdf.doc_id
    ]
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_df.toPandas())
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9

    flipped_label = when(
        col("doc_id").isin(held_out_pdf.doc_id.tolist()), 1 - col("quality")
    ).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, data_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored_pdf = (
        queries.quality_classifier(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(rescored_pdf.score) == pytest.approx(list(scored_pdf.score))
