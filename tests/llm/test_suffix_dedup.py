"""Test suffix array construction against naive sorting, and suffix array deduplication against brute force."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storypulse.llm import queries, queries_sql, window_shards
from storypulse.llm.corpus import select_texts_with_id
from storypulse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from storypulse.llm.suffix_dedup import dedup_bytes
from storypulse.session import session_setting
from storypulse.sources.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
    replace_random_words,
)

repetitive = st.lists(
    st.tuples(st.text("ab\0é", min_size=1, max_size=6), st.integers(1, 60)),
    min_size=1,
    max_size=8,
)


@settings(max_examples=300, deadline=None)
@given(
    st.binary(min_size=1)
    | repetitive.map(
        lambda parts: "".join(part * count for part, count in parts).encode()
    )
)
def test_suffix_array_and_lcp_match_naive_reference(content):
    text = np.frombuffer(content, np.uint8)
    expected = sorted(range(len(content)), key=lambda i: content[i:])
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(commonprefix([content[i:], content[j:]]))
        for i, j in zip(expected, expected[1:])
    ]
    assert compute_permuted_lcp(text, suffix_array)[suffix_array].tolist() == [
        0,
        *expected_lcp,
    ]


def test_suffix_array_sorts_long_repeats_with_deep_recursion():
    story = generate_text("story", 1200)
    content = (story + replace_random_words(story, 1, 2) + "=" * 3000 + story).encode()
    suffix_array = build_suffix_array(np.frombuffer(content, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(content)))
    assert all(
        content[i:] < content[j:] for i, j in zip(suffix_array, suffix_array[1:])
    )


def brute_force_suffix_dedup(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, content in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(content) - window + 1):
            first_doc_ids.setdefault(content[start : start + window], doc_id)
    for doc_id, content in encoded:
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1) if doc_id is not None else ():
            if first_doc_ids[content[start : start + window]] < doc_id:
                removed_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, np.frombuffer(content, np.uint8)[
            ~removed_mask
        ].tobytes(), spans.tolist(), int(removed_mask.sum())


def make_test_rows():
    """Build rows with a common passage (some sharing context), duplicates, byte runs and mid-character match bounds."""
    passage = generate_text("passage", 30)
    story = generate_text("story", 400)
    hex_text = generate_text("letters", 40).encode().hex()
    texts = [
        f"{generate_text(n, 12)} {generate_text(n % 9, 3)} {passage} {generate_text(-n, n % 5)}"
        for n in range(1, 90)
    ]
    texts += [
        story,
        story,
        replace_random_words(story, 1, 5),
        generate_text("alone", 30) * 3,
        "-" * 2000,
        "-" * 49,
        "x" + "-" * 50,
    ]
    texts += [
        f"{delimiter}{hex_text[:50]}{delimiter}{hex_text[60:109]}{delimiter}"
        for delimiter in "()"
    ]
    texts += [
        f"{prefix}{hex_text[120:175]}{suffix}" for prefix, suffix in ("é😀", "©😁")
    ]
    texts += [hex_text[200:230], hex_text[230:260], hex_text[200:260]]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, story),
        (2**63 - 1, story),
        (9100, edge_case_rows()[4][1][16_000:17_000]),
    ]


@pytest.mark.parametrize(
    "window, windows_per_piece, crowd", [(50, 16_384, 64), (50, 200, 3), (9, 5000, 40)]
)
def test_dedup_matches_brute_force_for_any_sharding(
    spark, monkeypatch, window, windows_per_piece, crowd
):
    monkeypatch.setattr(window_shards, "WINDOWS_PER_PIECE", windows_per_piece)
    monkeypatch.setattr(window_shards, "CROWD", crowd)
    rows = make_test_rows()
    docs_df = documents(
        spark, rows, ["text_key", "spans", "n_removed", "offset", "bytes", "odd.name"]
    )
    result_rows = dedup_bytes(docs_df, window).collect()
    actual = [
        (row.doc_id, bytes(row.kept), list(map(list, row.removed_spans)), row.n_removed)
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_suffix_dedup(rows, window)
    )
    assert all(
        (row.doc_id, row.text) in rows for row in result_rows if not row.n_removed
    )
    assert {
        (row.text_key, row.spans, row.offset, row.bytes, row["odd.name"])
        for row in result_rows
    } == {("extra",) * 5}


def test_finds_all_duplicates_when_block_spans_multiple_arrow_batches(spark):
    rows = [
        (n, f"{generate_text(n, 10)} {generate_text('shared', 20)} {n}")
        for n in range(40)
    ]
    docs_df = (
        documents(spark, rows[:5])
        .coalesce(2)
        .union(documents(spark, rows[5:]).coalesce(1))
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        result_rows = dedup_bytes(docs_df).collect()
    actual = [
        (row.doc_id, bytes(row.kept), list(map(list, row.removed_spans)), row.n_removed)
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_suffix_dedup(rows, 50)
    )


def test_text_drops_partial_utf8_characters(spark):
    row = (
        dedup_bytes(documents(spark, [(1, "é-😀"), (2, "a©-😁z")]), window=2)
        .filter("doc_id = 2")
        .first()
    )
    assert (bytes(row.kept), row.text, row.n_removed) == (b"a\xc2\x81z", "az", 5)


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rows = [
        (n, f"{generate_text(n, 10)} {generate_text('everywhere', 20)} {n}")
        for n in range(3000)
    ]
    passages_df = window_shards.shard_passages(
        select_texts_with_id(documents(spark, rows)), 50, materialize
    )
    assert (
        passages_df.groupBy(*window_shards.SHARD_KEY)
        .count()
        .agg({"count": "max"})
        .first()[0]
        < len(rows) / 5
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_bytes(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.suffix_array_dedup(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.BYTES_LEFT_AFTER_SUFFIX_DEDUP, data_dir)
