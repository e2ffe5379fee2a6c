"""Test the source audit against a pure Python reference that uses dense term distributions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storypulse.llm import queries, queries_sql, source_divergence
from storypulse.llm.source_divergence import audit_sources
from storypulse.llm.sparse_merge import Profile, intersect
from tests.comparing import assert_matches_sql
from tests.llm.corpora import to_sorted_tuples, edge_case_rows, generate_text

TERM_PATTERN = re.compile(rb"[a-z\x80-\xff]+")
INPUT_SCHEMA = "lang string, source string, text string, term string, count string"
rising = st.sets(st.integers(0, 300), max_size=200).map(
    lambda values: np.array(sorted(values), np.int64)
)


@given(rising, rising)
def test_galloping_intersection_finds_common_values(left, right):
    left_indices, right_indices = intersect(left, right)
    assert (
        left[left_indices].tolist()
        == right[right_indices].tolist()
        == sorted({*left} & {*right})
    )


def test_shares_are_exact_when_product_exceeds_64_bits():
    counts = [0, 1, 10**10 + 1, 3 * 10**16 - 6]
    total = 3 * 10**16
    profile = Profile.of(np.arange(4), np.array(counts), 5, total)
    assert (
        profile.shares.tolist()
        == [1 + 10**9 * (count + 5) // total for count in counts]
        and profile.absent == 1
    )


def brute_force_divergence(rows, min_documents, limit):
    """Return the expected rows of the distance and marked-term reports."""
    tokenized = [
        (lang or "", source or "", TERM_PATTERN.findall((text or "").encode().lower()))
        for lang, source, text in rows
    ]

    def compute_distribution(lang, source=None):
        doc_freqs = Counter(
            term
            for doc_lang, _, terms in tokenized
            if doc_lang == lang
            for term in set(terms)
        )
        term_counts = Counter(
            term
            for *key, terms in tokenized
            if key[0] == lang and source in (None, key[1])
            for term in terms
        )
        vocabulary = [term for term in doc_freqs if doc_freqs[term] >= min_documents]
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }, term_counts

    def rank_descending(group, values):
        sorted_items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (*group, item, values[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    groups = {
        group: compute_distribution(*group) for group in {row[:2] for row in tokenized}
    }
    distances = []
    marked_terms = []
    for group, (p, term_counts) in groups.items():
        other_sources = {
            other[1]: q
            for other, (q, _) in groups.items()
            if other[0] == group[0] and other != group
        }
        distances += rank_descending(
            group,
            {
                name: sum(abs(p[term] - q[term]) for term in p)
                for name, q in other_sources.items()
            },
        )
        q, _ = compute_distribution(group[0])
        excess = {
            term.decode(): p[term] - q[term]
            for term in p
            if term_counts[term] and p[term] > q[term]
        }
        marked_terms += rank_descending(group, excess)[:limit]
    return distances, marked_terms


def make_test_rows():
    """Build rows with source skew, identical sources, sources without terms, null keys and an empty vocabulary."""
    rng = random.Random(0)
    sources = ["hot"] * 5 + ["a", "B", "é", "😀", "～", "", None, "z"]
    texts = [generate_text(n, rng.randrange(60)).title() for n in range(200)]
    rows = [
        (rng.choice(["en", "en", None, ""]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [
        ("en", source, "Ba_DE ba9de ÉÉ éé ba")
        for source in ("twin 1", "twin 2")
        for _ in range(3)
    ]
    rows += [("en", "odd", text) for _, text in edge_case_rows()]
    rows += [("en", "silent", "123"), ("en", "null", None)]
    return rows + [("xx", "a", "once"), ("xx", "b", ""), ("yy", "a", "ba")]


@pytest.mark.parametrize("terms_per_shard, sources_per_tile", [(10**6, 100), (40, 2)])
def test_reports_match_brute_force_for_any_shard_and_tile_size(
    spark, monkeypatch, terms_per_shard, sources_per_tile
):
    monkeypatch.setattr(source_divergence, "TERMS_PER_SHARD", terms_per_shard)
    monkeypatch.setattr(source_divergence, "SOURCES_PER_TILE", sources_per_tile)
    rows = make_test_rows()
    audit = audit_sources(
        spark.createDataFrame([(*row, "extra", "extra") for row in rows], INPUT_SCHEMA),
        min_documents=3,
    )
    expected_distances, expected_terms = brute_force_divergence(
        rows, min_documents=3, limit=7
    )
    assert to_sorted_tuples(audit.distances().collect()) == to_sorted_tuples(
        expected_distances
    )
    assert to_sorted_tuples(audit.marked_terms(7).collect()) == to_sorted_tuples(
        expected_terms
    )
    assert ("xx", "a", "b", 0, 1) in expected_distances


def test_empty_input_returns_empty_reports(spark):
    audit = audit_sources(spark.createDataFrame([], INPUT_SCHEMA))
    assert audit.distances().count() == audit.marked_terms(5).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.source_divergence(spark, data_dir),
        queries_sql.SOURCE_DIVERGENCE,
        data_dir,
    )
