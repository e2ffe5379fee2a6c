"""Compare topic shares from batched inference with MLlib's per-document inference."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import CountVectorizerModel

from storypulse.operators.topics import fit_topic_model


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(90)]
    rows = [
        (
            doc_id,
            rng.choices(vocabulary[doc_id % 3 * 25 :][:40], k=rng.randrange(1, 70)),
        )
        for doc_id in range(120)
    ]
    return spark.createDataFrame(rows, "id int, terms array<string>").coalesce(1)


@pytest.fixture(scope="module")
def model(documents):
    return fit_topic_model(documents, topics=8, passes=2)


def test_batched_inference_matches_mllib_without_row_udfs(documents, model, capsys):
    counts_df = CountVectorizerModel.from_vocabulary(
        list(model.vocabulary), "terms", "_counts"
    ).transform(documents)
    expected_rows = model.lda.transform(counts_df).collect()
    actual_df = model.with_shares(documents)
    known_term_counts, shares = zip(
        *actual_df.select("known_terms", "topic_shares").collect()
    )
    assert list(known_term_counts) == [
        row["_counts"].values.sum() for row in expected_rows
    ]
    assert np.array(shares) == pytest.approx(
        np.array([row["_mixture"] for row in expected_rows]), abs=1e-7
    )
    actual_df.explain()
    assert "UDF(" not in capsys.readouterr().out


def test_topic_shares_are_independent_of_other_documents_in_batch(documents, model):
    full_batch_rows = model.with_shares(documents).collect()
    for batch_size in 1, 2, 3, 17:
        assert (
            model.with_shares(documents.filter(f"id < {batch_size}")).collect()
            == full_batch_rows[:batch_size]
        )
