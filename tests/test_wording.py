"""Compare terms counted from materialized content text with terms extracted by Spark expressions."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit
from storypulse.operators import terms, topics

# Synthetic edge cases: non-Latin scripts, combining marks, case mapping, a recent Unicode letter and invalid UTF-8.
TEXTS = [
    None,
    "",
    " a ! ",
    "The kettle, the KETTLE’s lid—and the kettle lid",
    "ΟΔΟΣ İstanbul Straße x² ½½ a_b é éé éé nul\x00byte no break",
    "日本語 \U00010400\U00010400 \U00010400 ok\U0001f600ok \U0001e290\U0001e290",
    "kettle",
    "lid kettle",
]
INVALID_UTF8 = b"bad\xff\xc3 bytes\xe2\x82"


@pytest.fixture(scope="module")
def posts(spark):
    rows = enumerate(
        [*(None if text is None else text.encode() for text in TEXTS), INVALID_UTF8]
    )
    binary_df = spark.createDataFrame(rows, "id int, text binary").coalesce(2)
    return binary_df.withColumn("text", col("text").cast("string"))


@pytest.fixture(scope="module")
def stop_table(spark):
    return spark.createDataFrame([("the",), ("and",)], "token string")


@pytest.fixture(scope="module")
def spelled(posts, stop_table):
    return terms.with_terms(posts, terms.build_stop_word_lookup(stop_table))


@pytest.fixture(scope="module")
def stored(posts, stop_table):
    return terms.materialize_documents(
        posts, terms.build_stop_word_lookup(stop_table), "id"
    )


@pytest.mark.parametrize("max_inline", [0, 10])
def test_content_text_yields_same_terms_as_raw_text(
    posts, stop_table, spelled, monkeypatch, max_inline
):
    monkeypatch.setattr(terms, "_TEXTS_AT_ONCE", 2)
    actual_df = terms.as_documents(
        terms.with_content_text(
            posts, terms.build_stop_word_lookup(stop_table, max_inline=max_inline)
        )
    )
    assert sorted(actual_df.select("id", "terms").collect()) == sorted(
        spelled.select("id", "terms").collect()
    )


def test_shortlist_yields_same_vocabulary_for_materialized_documents(
    stored, spelled, monkeypatch
):
    monkeypatch.setattr(terms, "_DOCUMENTS_WORTH_A_SHORTLIST", 1)
    actual_df, expected_df = (
        terms.build_vocabulary(df, size=3, min_documents=1) for df in (stored, spelled)
    )
    assert not actual_df.inputFiles() and sorted(actual_df.collect()) == sorted(
        expected_df.collect()
    )


def test_term_counts_use_overwritten_terms_column(stored):
    modified_df = stored.withColumn("terms", array(lit("other")))
    assert {row.term for row in terms._partial_term_counts(modified_df).collect()} == {
        "other"
    }
