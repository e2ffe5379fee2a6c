"""Tests for the Jaccard join (against a brute-force reference), its Bayesian pruning and connected components."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from storypulse.llm.cliques import is_near_centroid
from storypulse.llm.components import connected_components
from storypulse.llm.jaccard_join import jaccard_join, with_duplicate_classes
from storypulse.llm.minhash import MinHashConfig
from storypulse.sources.scratch import materialize
from tests.llm.corpora import (
    WORD_PATTERN,
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
    replace_random_words,
)


def shingles(text):
    words = WORD_PATTERN.findall(text or "")
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_links(rows):
    shingle_sets = sorted(
        {doc_id: shingles(text) for doc_id, text in rows if doc_id is not None}.items()
    )
    similarities = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def least_connected(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def rows():
    cluster_text = generate_text("crowd", 150)
    chain_texts = [generate_text("chain", 200)]
    threshold_text = generate_text("tied", 104)
    for step in range(12):
        chain_texts.append(replace_random_words(chain_texts[-1], step, 3))
    texts = (
        [replace_random_words(cluster_text, n, n % 5) for n in range(120)]
        + chain_texts
        + [generate_text("copied", 80)] * 60
    )
    texts += [
        threshold_text,
        *[" ".join(threshold_text.split()[:n]) for n in (84, 66)],
        "two words",
        "two  words",
        "two others",
    ]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(n, 40)}" for n in range(40)
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (8000, replace_random_words(edge_case_rows()[4][1], 0, 100)),
        (None, cluster_text),
    ]


@pytest.mark.parametrize("block_texts", [1000, 10])
def test_classes_and_link_counts_match_brute_force(spark, rows, block_texts):
    links = brute_force_links(rows)
    roots = least_connected(links)
    expected = [
        (
            doc_id,
            roots.get(doc_id, doc_id),
            sum(doc_id in pair for pair in links),
            "extra",
        )
        for doc_id, _ in rows
    ]
    result_df = with_duplicate_classes(
        documents(spark, rows, ["class_id", "signature", "root"]),
        block_texts=block_texts,
    )
    assert 0.8 in links.values()
    assert to_sorted_tuples(
        result_df.select("doc_id", "class_id", "n_links", "root").collect()
    ) == to_sorted_tuples(expected)


def test_small_blocks_emit_each_representative_pair_once(spark, rows):
    join = jaccard_join(documents(spark, rows), block_texts=10)
    representatives = {row.representative for row in join.membership().collect()}
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_links(rows).items()
        if set(pair) <= representatives
    ]
    assert to_sorted_tuples(join.pairs().collect()) == to_sorted_tuples(expected)
    assert (
        len(representatives)
        == len(
            {
                shingles(text)
                for doc_id, text in dict(rows).items()
                if doc_id is not None
            }
        )
        - 1
    )


def test_near_duplicates_across_blocks_form_one_fully_linked_class(spark):
    base_text = generate_text("hot", 100)
    n_docs = 2_500
    result_df = with_duplicate_classes(
        documents(spark, [(n, f"{base_text} own{n}") for n in range(n_docs)])
    )
    assert to_sorted_tuples(
        result_df.groupBy("class_id", "n_links").count().collect()
    ) == [(0, n_docs - 1, n_docs)]


def test_clique_links_are_counted_without_candidate_pairs(spark):
    base_text = generate_text("hot", 120)
    n_docs = 3_000
    materialized_dfs = {}

    def materialize_and_record(df, name):
        materialized_dfs[name] = materialize(df, name)
        return materialized_dfs[name]

    texts = [f"{replace_random_words(base_text, n, 1)} own{n}" for n in range(n_docs)]
    classes_df = jaccard_join(
        documents(spark, list(enumerate(texts + texts[:10]))),
        store=materialize_and_record,
    ).classes()
    assert to_sorted_tuples(
        classes_df.groupBy("class_id", "n_links").count().collect()
    ) == [(0, n_docs + 9, n_docs + 10)]
    assert materialized_dfs["candidates"].count() == 0


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_sets_near_same_centroid_meet_pairwise_threshold(threshold):
    centroid = np.arange(40)
    perturbations = [
        (n_missing, n_extra) for n_missing in range(15) for n_extra in range(25)
    ]
    left_sets = [
        np.arange(-n_extra, 40 - n_missing) for n_missing, n_extra in perturbations
    ]
    right_sets = [
        np.arange(n_missing, 40 + n_extra) for n_missing, n_extra in perturbations
    ]
    left_sets, right_sets = [
        [
            set(values)
            for values in sets
            if is_near_centroid(values, centroid, threshold)
        ]
        for sets in (left_sets, right_sets)
    ]
    assert (
        threshold
        <= min(len(a & b) / len(a | b) for a in left_sets for b in right_sets)
        < threshold + 0.02
    )


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_classes(documents(spark, [])).count() == 0


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config, n_docs = MinHashConfig(), 300
    tokenized_docs = [generate_text(seed, 104).split() for seed in range(n_docs)]
    texts = [
        " ".join(words[:length]) for length in (104, 84, 44) for words in tokenized_docs
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    original_indices = np.arange(n_docs)
    assert (
        signatures[:n_docs] == signatures[n_docs : 2 * n_docs]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (signatures[:n_docs] == signatures[n_docs : 2 * n_docs]).mean(
        axis=1
    ).std() == pytest.approx((0.16 / 160) ** 0.5, rel=0.2)
    assert (
        len(
            config.surviving(signatures, original_indices, original_indices + n_docs)[0]
        )
        == n_docs
    )
    assert (
        len(
            config.surviving(
                signatures, original_indices, original_indices + 2 * n_docs
            )[0]
        )
        == 0
    )


def test_pruning_false_negative_rate_is_within_documented_bound():
    config = MinHashConfig()
    match_count_probs = np.ones(1)
    assert config.chance_of_reaching(np.array([10]), 10) == pytest.approx(1 - 0.8**11)
    for n_compared in range(1, config.n_values + 1):
        match_count_probs = np.convolve(match_count_probs, [0.2, 0.8])
        match_count_probs[: config.least_matches.get(n_compared, 0)] = 0
    assert 1 - match_count_probs.sum() < 1e-5


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-50, 100), 150)
    edges = [*zip(path, path[1:]), *[(999, leaf) for leaf in range(200, 300)], (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), materialize
    )
    assert to_sorted_tuples(components_df.collect()) == to_sorted_tuples(
        pair for pair in least_connected(edges).items() if pair[0] != pair[1]
    )
