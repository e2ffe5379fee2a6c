"""Tests that decontamination flags only injected leaks and that its components match brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storypulse.llm import queries
from storypulse.llm.corpus import read_table
from storypulse.llm.decontamination import (
    RetrievalConfig,
    find_leaks,
    with_contamination,
)
from storypulse.llm.latent_space import (
    SparseRows,
    distributed_gram_times,
    right_singular_vectors,
)
from storypulse.llm.leak_checks import LeakCriteria, BenchmarkItem
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
    replace_random_words,
)

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def reference_match_lengths(terms, text):
    """Return the lengths of the longest common subsequence and the longest common substring."""
    subsequence_lengths, substring_lengths = np.zeros(
        (2, len(terms) + 1, len(text) + 1), int
    )
    for i, term in enumerate(terms):
        for j, word in enumerate(text):
            subsequence_lengths[i + 1, j + 1] = max(
                subsequence_lengths[i, j] + (term == word),
                subsequence_lengths[i, j + 1],
                subsequence_lengths[i + 1, j],
            )
            substring_lengths[i + 1, j + 1] = (substring_lengths[i, j] + 1) * (
                term == word
            )
    return subsequence_lengths[-1, -1], substring_lengths.max()


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=35),
    st.lists(st.integers(0, 4)),
    st.integers(1, 3),
)
def test_bit_vector_match_lengths_equal_dynamic_programming(terms, text, n_repeats):
    item = BenchmarkItem(terms * n_repeats, 0, {})
    clauses = np.split(
        np.array(item.terms), np.flatnonzero(np.diff(item.clause_of_word)) + 1
    )
    assert item.common_subsequence(text) == sum(
        reference_match_lengths(clause, text)[0] for clause in clauses
    )
    assert item.longest_quote(text) == reference_match_lengths(item.terms, text)[1]


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(500, 40))
        * (rng.random((500, 40)) < 0.3)
        * 0.7 ** np.arange(40)
    )
    matrix_df = spark.createDataFrame(
        [(row,) for row in matrix.tolist()], "row array<double>"
    )

    def to_sparse_rows(batches):
        for dense in (np.array(batch["row"].to_pylist()) for batch in batches):
            yield SparseRows(len(dense), *dense.nonzero(), dense[dense != 0])

    singular_vectors = right_singular_vectors(
        lambda vectors: distributed_gram_times(matrix_df, to_sparse_rows, vectors),
        40,
        rank=4,
    )
    assert np.abs(np.linalg.svd(matrix)[2][:4] @ singular_vectors) == pytest.approx(
        np.eye(4), abs=1e-3
    )


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(rank=48, block_words=1500)]
)
def test_detects_copies_quotes_and_paraphrases_without_false_positives(
    spark, retrieval
):
    items = [
        (
            n,
            generate_text(f"question {n}", 20 + n),
            generate_text(f"answer {n}", 4) if n % 2 else None,
        )
        for n in range(60)
    ]
    words_by_item = {n: text.split() for n, text, _ in items}

    def paraphrase(item_id):
        return " ".join(
            "other" if index % 3 == 1 else word
            for index, word in enumerate(words_by_item[item_id])
        )

    cases = [(f"{text} {answer or ''}", [n]) for n, text, answer in items]
    cases += [
        ("“" + "”,\n“".join(words_by_item[2]).upper() + "”", [2]),
        (f"{items[4][1]} {generate_text(0, 5000)} {items[6][1]}", [4, 6]),
        (" ".join(words_by_item[58][21:37]), [58]),
        (f"{paraphrase(31)} so {items[31][2]}", [31]),
        (paraphrase(33), []),
        (" ".join(words_by_item[40][:8]), []),
        (" ".join(random.Random(0).sample(words_by_item[42], 62)), []),
    ]
    rows = [
        (n, f"{generate_text(n, n)} {text} {generate_text(-n, 3 * n % 50)}")
        for n, (text, _) in enumerate(cases)
    ]
    expected = [
        (n, bool(leaked_ids), leaked_ids) for n, (_, leaked_ids) in enumerate(cases)
    ]
    clean_rows = [
        (1000 + n, generate_text(1000 + n, 300)) for n in range(100)
    ] + edge_case_rows()
    expected += [(doc_id, False, []) for doc_id, _ in clean_rows] + [
        expected[0],
        (None, True, [1]),
    ]

    benchmark_df = spark.createDataFrame(
        [*items, items[0], (90, None, None), (91, " .", "")], BENCHMARK_SCHEMA
    )
    docs_df = documents(
        spark,
        [*rows, *clean_rows, rows[0], (None, rows[1][1])],
        ["contaminated", "item_id", "terms"],
    )
    result_df = with_contamination(docs_df, benchmark_df, retrieval).select(
        "doc_id", "contaminated", "leaked_items"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def brute_force_leaks(rows, items):
    """Yield leaked ``(doc_id, item_id)`` pairs by checking every benchmark item against every full document."""
    docs, items = (
        [(key, re.findall(r"[^\W_]+", text.lower())) for key, text in records]
        for records in (rows, items)
    )
    passages = [
        set(words[start : start + 32])
        for _, words in docs + items
        for start in range(0, len(words), 32)
    ]
    passage_counts = Counter(word for passage in passages for word in passage)
    for item_id, words in items:
        item = BenchmarkItem(
            words,
            0,
            {word: np.log1p(len(passages) / passage_counts[word]) for word in words},
        )
        yield from (
            (doc_id, item_id)
            for doc_id, doc_words in docs
            if item.leak_in(doc_words, LeakCriteria(), np.log1p(len(passages)))
        )


def test_detection_of_replaced_and_reordered_words_approximates_brute_force(
    spark, data_dir, record_property
):
    def rotate_words(text):
        words = text.split(" ")
        return " ".join(words[len(words) * 2 // 5 :] + words[: len(words) * 2 // 5])

    benchmark_df = read_table(spark, data_dir, "benchmark")
    items = [
        (row.item_id, " ".join(row.text.split())) for row in benchmark_df.collect()
    ]
    filler_texts = [
        row.text[:400] for row in read_table(spark, data_dir, "documents").collect()
    ]
    perturbations = [(0.25, str), (0.3, str), (0.15, rotate_words), (0.2, rotate_words)]
    rows = list(enumerate(filler_texts[:200]))
    injected_by_perturbation = [set() for _ in perturbations]
    for injected_pairs, (replace_fraction, reorder) in zip(
        injected_by_perturbation, perturbations
    ):
        for item_id, text in items:
            injected_pairs.add((len(rows), item_id))
            perturbed_text = replace_random_words(
                reorder(text), len(rows), round(replace_fraction * len(text.split()))
            )
            rows.append(
                (
                    len(rows),
                    f"{filler_texts[len(rows) % len(filler_texts)]} {perturbed_text} {filler_texts[item_id % len(filler_texts)]}",
                )
            )

    leaks_df = find_leaks(documents(spark, rows), benchmark_df)
    actual = set(leaks_df.select("doc_id", "item_id").collect())
    expected = set(brute_force_leaks(rows, items))
    recalls = [
        len(actual & ground_truth) / len(ground_truth)
        for ground_truth in (expected, *injected_by_perturbation)
    ]
    record_property("recalls", recalls)
    assert min(recalls) >= 0.95 and len(actual - expected) <= 0.01 * len(actual)
    blockwise_leaks_df = find_leaks(
        documents(spark, rows), benchmark_df, RetrievalConfig(block_words=4000)
    )
    assert to_sorted_tuples(
        blockwise_leaks_df.drop("cosine").collect()
    ) == to_sorted_tuples(leaks_df.drop("cosine").collect())


def test_short_or_common_items_are_skipped_and_logged(spark, data_dir, caplog):
    benchmark_df = spark.createDataFrame(
        [(1, "The", None), (2, "of the and a", None)], BENCHMARK_SCHEMA
    )
    assert (
        find_leaks(read_table(spark, data_dir, "documents"), benchmark_df).count() == 0
    )
    assert "2 benchmark items are too short or common" in caplog.text


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_contamination(
            documents(spark, []),
            spark.createDataFrame([(1, "a b", None)], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    (row,) = with_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    ).collect()
    assert not row.contaminated


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [
        " ".join(row.text.split())
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts_by_id = {
        row.doc_id: " ".join(row.text.split())
        for row in read_table(spark, data_dir, "documents").collect()
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in texts_by_id.items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.decontamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
