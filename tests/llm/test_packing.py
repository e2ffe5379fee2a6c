"""Test that packing preserves every token and that local search improves on best-fit decreasing."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storypulse.llm import packing, queries
from storypulse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from storypulse.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, generate_text


def test_swaps_use_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_by_swaps(initial_bins, 10))) == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_swaps_recover_most_best_fit_waste_on_triples():
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 300)) for _ in range(300)]
    initial_bins = best_fit_decreasing(
        [length for a, b in pairs for length in (a, b, 1024 - a - b)], 1024
    )
    assert len(initial_bins) > 330 and len(improve_by_swaps(initial_bins, 1024)) < 315


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_lengths_and_reaches_local_optimum(lengths):
    bins = improve_by_swaps([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 30 for items in bins
    )
    if 30 * (len(bins) - 1) >= sum(lengths):
        for target, source in permutations(bins, 2):
            for n_out, n_in in ((0, 1), (1, 1), (1, 2), (2, 1)):
                deltas = [
                    sum(b) - sum(a)
                    for a in combinations(target, n_out)
                    for b in combinations(source, n_in)
                ]
                assert not any(
                    delta > 0 and sum(source) < sum(target) + delta <= 30
                    for delta in deltas
                )


def optimal_bin_count(lengths, capacity):
    """Return the minimum number of bins, using dynamic programming over subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        states = [
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        ]
        best.append(
            min(
                (bins, fill + size) if fill + size <= capacity else (bins + 1, size)
                for bins, fill, size in states
            )
        )
    return best[-1][0]


def test_local_search_almost_always_matches_optimal_bin_count():
    rng = random.Random(1)
    cases = [[rng.randint(15, 55) for _ in range(10)] for _ in range(200)]
    extra_bins = [
        len(improve_by_swaps(best_fit_decreasing(case, 100), 100))
        - optimal_bin_count(case, 100)
        for case in cases
    ]
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 0.05 * len(cases)


def test_pieces_preserve_all_tokens_and_are_packed_contiguously(
    spark, vocabulary, plain_ids
):
    rows = (
        [(n, generate_text(n, n % 40)) for n in range(200)]
        + [(500 + n, " a" * n) for n in (62, 63, 64, 127)]
        + edge_case_rows()
    )
    packed_df = pack_documents(
        documents(spark, rows, ["ids", "length", "piece_key"]),
        vocabulary,
        64,
        pool_pieces=50,
    )
    pieces = packed_df.collect()
    expected = []
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*plain_ids(text), 2]
        bounds = sorted({0, *range(len(ids), 0, -64)})
        expected += [
            (doc_id, n, a, b - a, ids[a:b])
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            np.frombuffer(row.ids, "<u4").tolist(),
        )
        for row in pieces
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    for row in sorted(pieces, key=lambda piece: piece.offset):
        sequences[row.sequence_id].append(row)
    for sequence in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence), initial=0)
        assert [row.offset for row in sequence] == offsets and end <= 64
    expected_ids = {
        sequence_id: b"".join(row.ids for row in sequence)
        for sequence_id, sequence in sequences.items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_ids


def test_sequences_are_independent_of_input_order_and_partitioning(spark, vocabulary):
    rows = [(n, generate_text(n, n % 25)) for n in range(300)] + [
        (None, "no id"),
        (7, generate_text(7, 7)),
        (7, "another text"),
    ]

    def collect_sequences(docs_df):
        packed_df = assemble_sequences(
            pack_documents(docs_df, vocabulary, 64, pool_pieces=100)
        )
        return to_sorted_tuples(packed_df.drop("sequence_id").collect())

    assert collect_sequences(documents(spark, rows).coalesce(1)) == collect_sequences(
        documents(spark, rows[::-1]).repartition(5)
    )


def test_duplicate_rows_do_not_skew_pool_sizes(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id as piece_key", "xxhash64(greatest(id, 3000)) as digest"
    )
    sizes = [
        size
        for _, size in packing._assign_pools(pieces_df, 100)
        .groupBy("pool")
        .count()
        .collect()
    ]
    assert sum(sizes) == 6000 and max(sizes) < 260


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_query_achieves_high_packing_efficiency(spark, data_dir):
    pieces_df = queries.sequence_packing(spark, data_dir)
    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(distinct sequence_id)"
    ).first()
    assert n_tokens / (1024 * n_sequences) > 0.995
