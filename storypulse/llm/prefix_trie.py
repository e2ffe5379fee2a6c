"""Build a prefix trie over conversation turns to measure the savings from prefix caching.

Each conversation is encoded as a *path*, the concatenated digests of its turns, and the distinct paths are globally
sorted. Conversations that share a prefix then form a contiguous range, which extends in both directions while the
longest common prefix (LCP) of adjacent paths is at least that long. Both ends of each range are found independently
by binary search in a sparse table, and its totals are differences of cumulative sums. No stack or pointers are needed.

Each block of sorted paths is processed by one task. The few nodes whose ranges cross a block boundary, such as the
root and very common prefixes, are aggregated across blocks first, so no task has to hold an entire subtree.
"""

import hashlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    bounds_from_sizes,
    map_batches,
    map_cogroups,
    map_groups,
    concat_ranges,
    unpack_binary_column,
)
from storypulse.llm.corpus import WORD, fingerprint
from storypulse.llm.range_minimum import RangeMinimumTable
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store, materialize, workspace

TURNS_PER_BLOCK = 500_000

# Salt the join on path to avoid skew: duplicates of one conversation are spread over up to this many tasks.
_NUM_SALTS = 1024

# Ids are sorted in runs of at most 2 ** _ID_RUN_BITS before a single task hashes the runs.
_ID_RUN_BITS = 16

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "shared_words")
_NODES_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, first long, last long, n_convs long, n_ends long, "
    "n_children long, n_leaves long, n_words long, saved_words long"
)


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and a ``members`` table mapping each ``conv_id`` to its ``position`` and ``n_turns``.

    A node is keyed by its minimum member ``conv_id`` and its ``depth``; ``parent_conv_id`` is null for the root.
    Its members are the conversations with a position between ``first`` and ``last``, inclusive. ``n_convs`` counts
    them, and ``n_ends`` counts those that end at the node. ``n_words`` is the word count of its last turn. Over its
    subtree, including the node itself, ``n_leaves`` counts leaves and ``saved_words`` sums ``(n_convs - 1) * n_words``.
    """

    nodes: DataFrame
    members: DataFrame

    def with_ends_digest(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-separated ids ending at each node.

        SHA-256 cannot be merged from partial results, so ids are sorted and concatenated in runs, which one task
        then hashes incrementally.
        """
        ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        runs = self.members.groupBy(
            "position", "n_turns", shiftright("conv_id", _ID_RUN_BITS).alias("run")
        ).agg(ids)
        sorted_runs = (
            runs.repartition("position")
            .sortWithinPartitions("position", "run")
            .drop("run")
        )
        digests = map_batches(
            sorted_runs, _hash_runs, "first long, depth long, ends_sha256 string"
        )
        joined = self.nodes.join(digests.hint("merge"), ["first", "depth"], "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()}).select(
            *self.nodes.columns, "ends_sha256"
        )


def _hash_runs(batches: Batches) -> Columns:
    hashers = {}
    for batch in batches:
        for position, depth, ids in zip(*batch.to_pydict().values()):
            if (position, depth) in hashers:
                ids = f",{ids}"
            hashers.setdefault((position, depth), hashlib.sha256()).update(ids.encode())
        carry_over = hashers.popitem()
        yield _digest_columns(hashers)
        hashers = dict([carry_over])
    yield _digest_columns(hashers)


def _digest_columns(hashers: dict) -> list[list]:
    positions, depths = ([key[i] for key in hashers] for i in (0, 1))
    return [positions, depths, [hasher.hexdigest() for hasher in hashers.values()]]


class _PathBlock:
    """One block of sorted paths. Rows with ``copies == 0`` are boundary paths from the adjacent blocks.

    Every prefix of every path is a candidate node. Only its first occurrence in the block becomes a node.
    """

    def __init__(self, rows: pa.Table):
        (rows,) = rows.sort_by("position").combine_chunks().to_batches()
        turns, bounds = unpack_binary_column(rows["path"], "V16")
        min_lengths = np.minimum(np.diff(bounds)[:-1], np.diff(bounds)[1:])
        mismatches = np.flatnonzero(
            turns[concat_ranges(bounds[:-2], min_lengths)]
            != turns[concat_ranges(bounds[1:-1], min_lengths)]
        )
        starts = bounds_from_sizes(min_lengths)[:-1]
        next_mismatch = np.append(mismatches, min_lengths.sum())[
            np.searchsorted(mismatches, starts)
        ]
        lcp = np.concatenate(
            [[-1], np.minimum(next_mismatch - starts, min_lengths), [-1]]
        )

        local_rows = np.flatnonzero(rows["copies"].to_numpy())
        self.paths = rows.take(local_rows)
        self.lengths = np.diff(bounds)[local_rows]
        self.before = lcp[local_rows]
        self.after = lcp[local_rows + 1]

        candidate_offsets = bounds_from_sizes(self.lengths + 1)
        lcp_table = RangeMinimumTable(self.after[:-1])
        path_index = np.arange(len(local_rows)).repeat(self.lengths + 1)
        depth = np.arange(len(path_index)) - candidate_offsets[path_index]
        left = lcp_table.start_of_run(path_index, depth)
        right = lcp_table.end_of_run(path_index, depth)
        nodes = np.flatnonzero(left == path_index)
        self.left = left[nodes]
        self.right = right[nodes]
        self.depth = depth[nodes]
        self.parent = np.searchsorted(
            nodes, candidate_offsets[left[nodes - 1]] + self.depth - 1
        ) * (self.depth > 0)
        self.began_earlier = self.depth <= self.before[self.left]
        self.on_edge = np.flatnonzero(
            self.began_earlier | (self.depth <= self.after[self.right])
        )

    @cached_property
    def _word_sums(self) -> np.ndarray:
        return bounds_from_sizes(pc.list_flatten(self.paths["words"]).to_numpy())

    def words(self, paths: np.ndarray, num_turns: np.ndarray) -> np.ndarray:
        """Count the words in the first ``num_turns`` turns of each given path."""
        starts = bounds_from_sizes(self.lengths)[paths]
        return (
            self._word_sums[starts + np.maximum(num_turns, 0)] - self._word_sums[starts]
        )

    def totals(self) -> dict[str, np.ndarray]:
        """Return per-node partial aggregates. ``shared_words`` counts words shared with an earlier conversation."""

        def sum_over_members(values: np.ndarray) -> np.ndarray:
            cumulative_sums = bounds_from_sizes(values)
            return cumulative_sums[self.right + 1] - cumulative_sums[self.left]

        path_indices = np.arange(len(self.paths))
        copies = self.paths["copies"].to_numpy()
        shared_words = (copies - 1) * self.words(
            path_indices, self.lengths
        ) + self.words(path_indices, self.before)
        return {
            "conv_id": RangeMinimumTable(self.paths["conv_id"].to_numpy()).least(
                self.left, self.right + 1
            ),
            "last": self.paths["position"].to_numpy()[self.right],
            "n_convs": sum_over_members(copies),
            "n_children": np.bincount(
                self.parent[~self.began_earlier & (self.depth > 0)],
                minlength=len(self.depth),
            ),
            "n_leaves": sum_over_members(self.after < self.lengths),
            "shared_words": sum_over_members(shared_words),
        }

    def edge_prefixes(self) -> list[bytes]:
        """Return a digest for each boundary node. These nodes are always prefixes of the block's first or last path."""

        def iter_prefix_digests(path: pa.BinaryScalar) -> Iterator[bytes]:
            hasher = hashlib.sha256()
            for turn in [b"", *np.frombuffer(path.as_py(), "V16").tolist()]:
                hasher.update(turn)
                yield hasher.digest()

        first_digests, last_digests = (
            list(iter_prefix_digests(self.paths["path"][i])) for i in (0, -1)
        )
        return [
            (last_digests if self.left[node] else first_digests)[self.depth[node]]
            for node in self.on_edge
        ]


def _emit_boundary_nodes(batches: Batches) -> Columns:
    block = _PathBlock(pa.Table.from_batches(batches))
    key_cols = (
        pa.repeat(block.paths["block"][0], len(block.on_edge)),
        block.on_edge,
        block.edge_prefixes(),
    )
    yield [*key_cols, *(values[block.on_edge] for values in block.totals().values())]


def _build_nodes(paths: pa.Table, edge_totals: pa.Table) -> Columns:
    """Build the nodes that start in a block, using the cross-block ``edge_totals`` for its boundary nodes."""
    block = _PathBlock(paths)
    totals = block.totals()
    left = block.left
    depth = block.depth
    for name, values in totals.items():
        values[edge_totals["node"].to_numpy()] = edge_totals[name].to_numpy()
    ancestor_words = block.words(left, depth - 1)
    starts_in_block = ~block.began_earlier
    # Exclude words shared outside the subtree: ancestor turns, and the first member's LCP with the preceding path.
    saved_words = (
        totals["shared_words"]
        - (totals["n_convs"] - 1) * ancestor_words
        - block.words(left, block.before[left])
    )
    columns = [
        totals["conv_id"],
        depth,
        np.ma.masked_array(totals["conv_id"][block.parent], depth == 0),
        block.paths["position"].to_numpy()[left],
        totals["last"],
        totals["n_convs"],
        block.paths["copies"].to_numpy()[left] * (block.lengths[left] == depth),
        totals["n_children"],
        totals["n_leaves"],
        block.words(left, depth) - ancestor_words,
        saved_words,
    ]
    yield [pa.array(column[starts_in_block]) for column in columns]


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` and per-turn word counts (``words``) without shuffling any text."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digest = unhex(
        substring(sha2(concat_ws(" ", octet_length(role), role, text), 256), 1, 32)
    )
    step = struct(
        "turn", digest.alias("digest"), regexp_count(text, lit(WORD)).alias("words")
    )
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    sorted_steps = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    path = unhex(
        array_join(
            transform("steps.digest", lambda turn_digest: F.hex(turn_digest)), ""
        )
    )
    salt = pmod(xxhash64("conv_id"), lit(_NUM_SALTS)).cast("short")
    return sorted_steps.select(
        "conv_id",
        path.alias("path"),
        col("steps.words").alias("words"),
        salt.alias("salt"),
    )


def _sorted_blocks(paths: DataFrame, store: Store) -> DataFrame:
    """Deduplicate and sort paths, returning ``copies``, minimum ``conv_id``, ascending ``position`` and ``block``.

    The range partition boundaries are actual paths, so only the last block can be empty.
    """
    agg_exprs = (
        count("*").alias("copies"),
        F.min("conv_id").alias("conv_id"),
        collect_set("salt").alias("salts"),
    )
    distinct_paths = store(
        paths.groupBy("path", "words").agg(*agg_exprs), "distinct-paths"
    )
    num_candidates = distinct_paths.agg(F.sum(size("words") + 1)).first()[0] or 0
    partitioned = distinct_paths.repartitionByRange(
        shuffle_partition_count(paths.sparkSession, num_candidates / TURNS_PER_BLOCK),
        "path",
    )
    position_cols = {
        "position": monotonically_increasing_id(),
        "block": spark_partition_id(),
    }
    return store(
        partitioned.sortWithinPartitions("path").withColumns(position_cols),
        "sorted-paths",
    )


def _with_boundary_paths(blocks: DataFrame) -> DataFrame:
    """Add the previous block's last path and the next block's first path to each block, with ``copies`` set to 0."""
    rows = blocks.select("position", "path", "words", "conv_id", "copies", "block")
    path = struct("position", "path", "words", "conv_id")
    last_block = blocks.select(F.max("block")).first()[0]
    endpoints = struct(F.min(path), col("block") - 1), struct(
        F.max(path), col("block") + 1
    )
    endpoint_rows = (
        rows.groupBy("block")
        .agg(array(*endpoints).alias("sides"))
        .select(inline("sides").alias("row", "block"))
    )
    boundary_rows = endpoint_rows.filter(col("block").between(0, last_block)).select(
        "row.*", lit(0).alias("copies"), "block"
    )
    return rows.unionByName(boundary_rows).repartitionById(
        (last_block or 0) + 1, "block"
    )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each distinct conversation prefix, as a sequence of (role, text) pairs, is a node; the root has depth 0.
    ``conversations`` may supply additional ``conv_id`` values. Those with no turns end at the root.

    Turns are ordered by ``turn``, nulls first. Ties are broken by digest, so the order is consistent across
    conversations. Duplicate rows count as separate turns. A null role or text is treated as an empty string. Rows with
    a null ``conv_id`` are dropped, and with no conversations the trie has no nodes, not even a root. Texts of any
    length are shuffled as 128-bit truncated SHA-256 digests, so a conversation needs 20 bytes per turn in one task.
    """
    with workspace(turns.sparkSession, "prefix-trie") as store:
        paths = store(_build_paths(turns, conversations), "paths")
        blocks = _sorted_blocks(paths, store)
        padded_blocks = _with_boundary_paths(blocks)
        schema = f"block int, node long, prefix binary, conv_id long, last long, {' long, '.join(_SUM_COLUMNS)} long"
        prefix_window = Window.partitionBy("prefix")
        agg_exprs = {"conv_id": F.min("conv_id"), "last": F.max("last")} | {
            name: F.sum(name) for name in _SUM_COLUMNS
        }
        boundary_nodes = map_groups(
            padded_blocks, "block", _emit_boundary_nodes, schema
        )
        boundary_nodes = store(
            boundary_nodes.withColumns(
                {name: agg.over(prefix_window) for name, agg in agg_exprs.items()}
            ),
            "edge-nodes",
        )
        nodes = materialize(
            map_cogroups(
                padded_blocks, boundary_nodes, ["block"], _build_nodes, _NODES_SCHEMA
            ),
            "trie-nodes",
        )

        join_key = fingerprint(col("path"))
        path_positions = blocks.select(
            *join_key, explode("salts").alias("salt"), "position"
        ).hint("merge")
        members = paths.select(
            "conv_id", size("words").cast("long").alias("n_turns"), *join_key, "salt"
        )
        members = members.join(path_positions, ["high", "low", "salt"]).select(
            "conv_id", "position", "n_turns"
        )
        return PrefixTrie(nodes, materialize(members, "trie-members"))
