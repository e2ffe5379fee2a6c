"""Test that token files round-trip losslessly, compress to near their entropy and detect corruption."""

import json
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from storypulse.errors import MissingInputError
from storypulse.llm.rans import (
    CorruptDataError,
    FrequencyTable,
    decode_segment,
    encode_block,
)
from storypulse.llm.token_files import read_token_files, write_token_files
from storypulse.sources import files
from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, generate_text


def make_skewed_ids(n, seed=0):
    return (np.random.default_rng(seed).zipf(1.3, n) % 70_000).astype("<u4")


@settings(max_examples=25, deadline=None)
@given(st.integers(1, 5000), st.booleans())
def test_segments_decode_independently_to_original_block(n, is_constant):
    ids = np.full(n, 3, "<u4") if is_constant else make_skewed_ids(n, n)
    table = FrequencyTable.from_counts(np.bincount(ids))
    decoded = [
        decode_segment(segment, table) for segment in reversed(encode_block(ids, table))
    ]
    assert np.array_equal(np.concatenate(decoded[::-1]), ids)


def test_encoded_block_size_is_close_to_entropy():
    ids = make_skewed_ids(300_000)
    counts = np.bincount(ids)
    size = sum(
        len(segment.states) + len(segment.words)
        for segment in encode_block(ids, FrequencyTable.from_counts(counts))
    )
    assert size < 1.03 * -np.log2(counts[ids] / len(ids)).sum() / 8


def test_corrupt_data_and_unknown_ids_raise():
    ids = make_skewed_ids(3000)
    table = FrequencyTable.from_counts(np.bincount(ids))
    segment = encode_block(ids, table)[0]
    # Simulate corruption with a single bit flip and a truncated stream.
    for corrupt_words in (
        bytes([segment.words[0] ^ 1]) + segment.words[1:],
        segment.words[:8],
    ):
        with pytest.raises(CorruptDataError):
            decode_segment(replace(segment, words=corrupt_words), table)
    with pytest.raises(ValueError, match="no slot"):
        encode_block(np.zeros(1, "<u4"), FrequencyTable.from_counts(np.array([0, 5])))


def test_documents_round_trip_in_order_and_support_range_reads(
    spark, vocabulary, plain_ids, tmp_path
):
    rows = (
        [(n * 37 % 101, generate_text(n, n * 3)) for n in range(101)]
        + edge_case_rows()
        + [(500, "a much repeated row")] * 2000
    )
    docs_df = documents(spark, rows, ["ids", "row", "part"])
    write_token_files(
        docs_df, str(tmp_path), vocabulary, block_tokens=4000, part_tokens=15_000
    )
    result_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    decoded = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result_rows
    ]
    assert to_sorted_tuples(decoded) == to_sorted_tuples(
        (doc_id, [*plain_ids(text), 0]) for doc_id, text in rows
    )
    assert [row.doc_id for row in result_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in result_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in result_rows])[:-1],
    ]
    assert to_sorted_tuples(
        read_token_files(spark, str(tmp_path), (40, 43)).collect()
    ) == to_sorted_tuples(result_rows[42:46])

    manifest = json.loads((tmp_path / "manifest.json").read_text())
    files.write_json(
        spark,
        str(tmp_path / "manifest.json"),
        manifest | {"slots": manifest["slots"][::-1]},
    )
    with pytest.raises(PythonException, match="another frequency table"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_incomplete_directory_raises(
    spark, vocabulary, tmp_path
):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).count() == 0
