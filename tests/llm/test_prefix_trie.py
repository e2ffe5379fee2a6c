"""Test the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storypulse.llm import prefix_trie, queries, queries_sql
from storypulse.llm.corpus import read_table
from storypulse.llm.prefix_trie import build_prefix_trie
from storypulse.llm.range_minimum import RangeMinimumTable
from storypulse.session import session_setting
from tests.comparing import assert_matches_sql
from tests.llm.corpora import WORD_PATTERN, to_sorted_tuples, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = RangeMinimumTable(np.array(values, int))
    positions = np.arange(len(values) + 1)
    starts, ends = np.triu_indices(len(positions), 1)
    assert table.least(starts, ends).tolist() == [
        min(values[start:end]) for start, end in zip(starts, ends)
    ]
    below_threshold = [i for i, value in enumerate(values) if value < threshold]
    thresholds = np.full(len(positions), threshold)
    assert list(table.end_of_run(positions, thresholds)) == [
        min([k for k in below_threshold if k >= i] + [len(values)]) for i in positions
    ]
    assert list(table.start_of_run(positions, thresholds)) == [
        max([k + 1 for k in below_threshold if k < i] + [0]) for i in positions
    ]


def brute_force_prefix_trie(paths):
    members = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[
                tuple((role or "", text or "") for role, text in path[:depth])
            ].append(conv_id)
    parents = [node[:-1] for node in members if node]
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_words = sum(
            (len(members[other]) - 1) * len(WORD_PATTERN.findall(other[-1][1]))
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(paths[conv_id]) == len(node)
        )
        counts = (
            len(conv_ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            saved_words,
        )
        parent = members[node[:-1]][0] if node else None
        yield conv_ids[0], len(node), parent, *counts, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def make_conversation_paths():
    """Build conversations from few distinct turns so prefixes are shared at every depth; a third are identical."""
    rng = random.Random(0)
    turns = [
        ("user", "hello there"),
        ("user", None),
        ("user", ""),
        (None, "user"),
        ("a b", "c"),
        ("a", "b c"),
    ]
    paths = [
        rng.choices(turns, [9, 2, 1, 1, 1, 1], k=rng.randrange(7)) for _ in range(300)
    ] + [turns[:3]] * 150
    paths += [[("user", generate_text("long", 30_000))] * 2] * 2
    paths += [[("user", f"turn {i}") for i in range(n)] for n in (80, 90)]
    return dict(zip(rng.sample(range(-(10**6), 10**6), len(paths)), paths))


@pytest.mark.parametrize("turns_per_block", [10**6, 20])
def test_trie_matches_brute_force_for_any_block_size(
    spark, monkeypatch, turns_per_block
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", turns_per_block)
    paths = make_conversation_paths()
    rows = [
        (conv_id, 3 * i - 7 if i else None, *turn)
        for conv_id in paths
        for i, turn in enumerate(paths[conv_id])
    ]
    rows = [
        (*row, "extra", "extra")
        for row in [*reversed(rows), (None, 0, "user", "no id")]
    ]
    turns_df = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, path string, step string")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = queries.trie_report(
            turns_df, spark.createDataFrame(zip(paths), "conv_id long")
        ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force_prefix_trie(paths))


def test_node_members_are_contiguous_and_tied_or_duplicate_turns_are_counted(spark):
    tied_turns = [
        (0, "user", "one two"),
        (0, "user", "three"),
        (1, "bot", "again"),
        (1, "bot", "again"),
    ]
    rows = (
        [(1, *turn) for turn in tied_turns]
        + [(2, *turn) for turn in tied_turns[::-1]]
        + [(3, *turn) for turn in tied_turns[:3]]
    )
    trie = build_prefix_trie(
        spark.createDataFrame([*rows, (4, 0, "user", "other")], TURNS_SCHEMA)
    )
    members = trie.members.collect()
    nodes = trie.nodes.collect()
    for node in nodes:
        node_members = [
            member for member in members if node.first <= member.position <= node.last
        ]
        assert (min(node_members).conv_id, len(node_members)) == (
            node.conv_id,
            node.n_convs,
        )
        assert node.n_ends == sum(
            member.n_turns == node.depth for member in node_members
        )
    assert sorted((node.depth, node.n_convs) for node in nodes) == [
        (0, 4),
        (1, 1),
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 2),
    ]
    assert (
        sum((node.n_convs - 1) * node.n_words for node in nodes)
        == max(node.saved_words for node in nodes)
        == 9
    )


def test_empty_turns_produce_at_most_a_root_node(spark):
    empty_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert queries.trie_report(empty_df).count() == 0
    root_only = queries.trie_report(
        empty_df, spark.createDataFrame([(7,)], "conv_id long")
    ).collect()
    assert to_sorted_tuples(root_only) == to_sorted_tuples(
        brute_force_prefix_trie({7: []})
    )


def test_report_matches_reference_sql(spark, data_dir):
    result_df = queries.trie_report(read_table(spark, data_dir, "conversations"))
    assert_matches_sql(
        result_df, queries_sql.trie_nodes("conversations", "conversations"), data_dir
    )
