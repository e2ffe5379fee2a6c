"""Partition a corpus into small shards so that identical byte windows are co-located.

A window's *anchor* is its minimizer: the smallest hash among its fixed-length substrings. Identical windows have the
same anchor, and adjacent ones usually do too. An anchor's *home* is the first piece that contains it, by ``doc_id``.

- A window whose anchor occurs only once cannot be a duplicate and is dropped.
- Most others are routed to their anchor's home. Adjacent windows share a home, so they are shuffled as whole passages.
- Windows with a hot anchor are resharded in a second round that uses the hash of the full window as the anchor. The
  home then contains the window itself, so any remaining hot key is salted across many shards, and the home's
  passages are replicated to each of them.

Pieces are stored in blocks. Anchor counts are pre-aggregated per block, and the totals are returned once per block,
so a very frequent anchor does not skew the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    substring,
    when,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    bounds_from_sizes,
    list_column,
    map_batches,
    map_cogroups,
    map_groups,
    mix64,
    pack_binary_column,
    concat_ranges,
    run_bounds,
    slices,
    sliding_reduce,
    unpack_binary_column,
)
from storypulse.llm.corpus import COMPACT_WRITE_OPTIONS, DOCUMENT_KEY
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store

# The columns that identify a passage's source location, and those that identify its shard.
ORIGIN_COLUMNS = [*DOCUMENT_KEY, "offset"]
SHARD_KEY = ["home_id", "home_piece", "salt"]

# A shard holds at most about WINDOWS_PER_PIECE * CROWD windows. An anchor is hot above CROWD occurrences.
WINDOWS_PER_PIECE = 16_384
CROWD = 64

_ANCHORS_PER_BLOCK = 400_000
_ANCHORS_PER_BUCKET = 1_500_000
_HASH_CHUNK_BYTES = 128 * 1024
_PIECE_SCHEMA = "doc_id long, text_key int, offset int, bytes binary"
_ANCHOR_COUNTS_SCHEMA = "anchors array<long>, home_ids array<long>, home_pieces array<int>, counts array<long>"


class _Tally(NamedTuple):
    """Anchors with their home pieces and occurrence counts, as parallel arrays."""

    anchors: np.ndarray
    home_ids: np.ndarray
    home_pieces: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, table: pa.Table) -> "_Tally":
        return cls(*(pc.list_flatten(table[name]).to_numpy() for name in cls._fields))

    def take(self, indices: np.ndarray) -> "_Tally":
        return _Tally(*(column.take(indices) for column in self))

    def merged(self) -> tuple["_Tally", np.ndarray]:
        """Aggregate by anchor. Return the totals in ascending anchor order and each input entry's index into them."""
        order = np.argsort(self.anchors)
        anchors, doc_ids, pieces, counts = self.take(order)
        bounds = run_bounds(anchors)
        inverse = np.empty_like(order)
        starts, sizes = bounds[:-1], np.diff(bounds)
        home_ids = np.minimum.reduceat(doc_ids, starts)
        home_pieces = np.minimum.reduceat(
            np.where(doc_ids == home_ids.repeat(sizes), pieces, pieces.max()), starts
        )
        inverse[order] = np.arange(len(starts)).repeat(sizes)
        return (
            _Tally(
                anchors[starts], home_ids, home_pieces, np.add.reduceat(counts, starts)
            ),
            inverse,
        )

    def distinct(self) -> "_Tally":
        """Deduplicate by anchor. Use this when an anchor's entries are exact copies that must not be summed."""
        return self.take(np.unique(self.anchors, return_index=True)[1])

    def as_lists(self, bounds: np.ndarray) -> list[pa.Array]:
        return [list_column(column, bounds) for column in self]


def _hash_substrings(content: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``length`` bytes, indexed by start offset."""
    hashed_length = min(length, 8)
    words = np.ndarray(
        len(content) - hashed_length + 1, "<u8", np.pad(content, (0, 8)), strides=(1,)
    )
    hashes = words << np.uint64(64 - 8 * hashed_length)
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step] + np.uint64(hashed_length)) + hashes[step:]
        hashed_length = hashed_length + step
    return hashes


@dataclass(frozen=True)
class _ShardingRound:
    """One round of sharding ``window``-byte windows by their ``anchor``-byte anchors."""

    window: int
    anchor: int
    windows_per_piece: int
    crowd: int

    @property
    def _bytes_per_anchor(self) -> float:
        return (self.window - self.anchor) / 2 + 1

    def passages(self, pieces: DataFrame, store: Store) -> DataFrame:
        """Return candidate duplicate passages with their ``SHARD_KEY``. A salt of -1 marks hot ones for resharding."""
        with_block_ids = map_batches(
            pieces, self._number_blocks, f"{_PIECE_SCHEMA}, block long, size int"
        )
        blocks = store(with_block_ids, "blocks", **COMPACT_WRITE_OPTIONS)
        estimated_anchors = (
            blocks.agg(F.sum("size")).first()[0] or 0
        ) / self._bytes_per_anchor
        num_partitions = shuffle_partition_count(
            pieces.sparkSession, estimated_anchors / _ANCHORS_PER_BUCKET
        )
        partial_counts = map_batches(
            blocks,
            lambda batches: self._report(batches, num_partitions),
            f"bucket int, block long, {_ANCHOR_COUNTS_SCHEMA}",
        )
        repeated_anchors = map_groups(
            partial_counts.repartitionById(num_partitions, "bucket"),
            "bucket",
            self._answer,
            f"block long, {_ANCHOR_COUNTS_SCHEMA}",
        )
        cogroup_inputs = [
            df.repartition(num_partitions, "block")
            for df in (
                blocks,
                store(repeated_anchors, "repeated-anchors", **COMPACT_WRITE_OPTIONS),
            )
        ]
        schema = f"{_PIECE_SCHEMA}, home_id long, home_piece int, salt int, size int"
        return store(
            map_cogroups(*cogroup_inputs, ["block"], self._cut, schema),
            "passages",
            **COMPACT_WRITE_OPTIONS,
        )

    def _number_blocks(self, batches: Batches) -> Columns:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            sizes = pc.binary_length(batch["bytes"]).to_numpy()
            starts = bytes_seen + bounds_from_sizes(sizes)[:-1]
            bytes_seen = bytes_seen + int(sizes.sum())
            yield [
                *batch.columns,
                first_block_id
                + starts // math.ceil(_ANCHORS_PER_BLOCK * self._bytes_per_anchor),
                sizes,
            ]

    def _runs(
        self, pieces: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, piece row index and offset in the piece of each run of windows sharing an anchor."""
        runs, first_row = [], 0
        for chunk in slices([pieces], "bytes", _HASH_CHUNK_BYTES):
            content, bounds = unpack_binary_column(chunk["bytes"], "u1")
            anchors = sliding_reduce(
                _hash_substrings(content, self.anchor),
                self.window - self.anchor + 1,
                np.minimum,
            )
            is_run_start = np.zeros(len(content), bool)
            is_run_start[1 : len(anchors)], is_run_start[bounds[:-1]] = (
                anchors[1:] != anchors[:-1],
                True,
            )
            is_run_start[bounds[1:, None] - np.arange(1, self.window)] = False
            starts = np.flatnonzero(is_run_start)
            rows = np.arange(len(chunk)).repeat(
                np.diff(np.searchsorted(starts, bounds))
            )
            runs.append(
                (
                    mix64(anchors[starts]).view(np.int64),
                    first_row + rows,
                    starts - bounds[rows],
                )
            )
            first_row += len(chunk)
        return tuple(map(np.concatenate, zip(*runs)))

    def _report(self, batches: Batches, num_buckets: int) -> Columns:
        """Yield each block's partial anchor counts, bucketed by the anchor's high bits."""
        for batch in batches:
            for start, stop in pairwise(run_bounds(batch["block"].to_numpy())):
                block = batch[start:stop]
                anchors, rows, _ = self._runs(block)
                homes = (
                    block["doc_id"].to_numpy()[rows],
                    (block["offset"].to_numpy() // self.windows_per_piece)[rows],
                )
                anchor_counts, _ = _Tally(
                    anchors, *homes, np.ones_like(anchors)
                ).merged()
                bucket_ids = ((anchor_counts.anchors >> 32) + 2**31) * num_buckets >> 32
                bounds = run_bounds(bucket_ids)
                yield [
                    bucket_ids[bounds[:-1]],
                    pa.repeat(block["block"][0], len(bounds) - 1),
                    *anchor_counts.as_lists(bounds),
                ]

    def _answer(self, batches: Batches) -> Columns:
        """Merge one bucket's partial counts and yield, per block, the home and total count of each repeated anchor."""
        partial_counts = pa.Table.from_batches(batches)
        totals, inverse = _Tally.of_lists(partial_counts).merged()
        is_repeated = totals.counts[inverse] > 1
        bounds = bounds_from_sizes(is_repeated)[
            bounds_from_sizes(
                pc.list_value_length(partial_counts["anchors"]).to_numpy()
            )
        ]
        nonempty_rows = np.flatnonzero(np.diff(bounds))
        yield [
            partial_counts["block"].to_numpy()[nonempty_rows],
            *totals.take(inverse[is_repeated]).as_lists(np.unique(bounds)),
        ]

    def _salts(
        self,
        totals: _Tally,
        doc_ids: np.ndarray,
        pieces: np.ndarray,
        salt_hashes: np.ndarray,
    ) -> np.ndarray:
        if self.anchor < self.window:
            return np.where(totals.counts > self.crowd, -1, 0)
        # Round up to a power of four so that adjacent windows usually get the same shard count and stay together.
        num_shards = 4 ** np.ceil(
            np.log2(np.maximum(totals.counts / self.crowd, 1)) / 2
        ).astype(np.int64)
        return np.where(
            (doc_ids == totals.home_ids) & (pieces == totals.home_pieces),
            0,
            salt_hashes % num_shards,
        )

    def _cut(self, block: pa.Table, repeated_anchors: pa.Table) -> Iterator[list]:
        """Extract a block's repeated runs as passages, merging adjacent runs that belong to the same shard."""
        if not len(repeated_anchors):
            return
        # A block read in several batches can receive an anchor's total once per batch, so deduplicate.
        totals, (pieces,) = (
            _Tally.of_lists(repeated_anchors).distinct(),
            block.combine_chunks().to_batches(),
        )
        anchors, rows, starts = self._runs(pieces)
        content, bounds = unpack_binary_column(pieces["bytes"], "u1")
        is_last = np.diff(rows, append=-1) != 0
        ends = np.where(
            is_last, np.diff(bounds)[rows], np.roll(starts, -1) + self.window - 1
        )

        anchor_indices = (
            pc.index_in(anchors, pa.array(totals.anchors)).fill_null(-1).to_numpy()
        )
        repeated_runs = np.flatnonzero(anchor_indices >= 0)
        totals = totals.take(anchor_indices[repeated_runs])
        rows = rows[repeated_runs]
        doc_ids = pieces["doc_id"].to_numpy()[rows]
        offsets = pieces["offset"].to_numpy()[rows]
        salt_hashes = (
            mix64(mix64(doc_ids.astype(np.uint64)) + offsets.astype(np.uint64))
            >> np.uint64(33)
        ).astype(np.int64)
        salts = self._salts(
            totals, doc_ids, offsets // self.windows_per_piece, salt_hashes
        )
        shard_key = totals.home_ids, totals.home_pieces, salts

        passage_bounds = run_bounds(
            rows, repeated_runs - np.arange(len(repeated_runs)), *shard_key
        )
        first_runs = passage_bounds[:-1]
        passage_starts = starts[repeated_runs[passage_bounds[:-1]]]
        sizes = ends[repeated_runs[passage_bounds[1:] - 1]] - passage_starts
        passages = pack_binary_column(
            content[concat_ranges(bounds[rows[first_runs]] + passage_starts, sizes)],
            bounds_from_sizes(sizes),
        )
        origin = (
            doc_ids[first_runs],
            pieces["text_key"].take(rows[first_runs]),
            offsets[first_runs] + passage_starts,
        )
        yield [*origin, passages, *(column[first_runs] for column in shard_key), sizes]


def _split_into_pieces(
    texts: DataFrame, window: int, windows_per_piece: int
) -> DataFrame:
    """Split each text's bytes into overlapping pieces so that every window falls in exactly one piece."""
    last_start = octet_length("text") - window
    offsets = explode(
        when(last_start >= 0, sequence(lit(0), last_start, lit(windows_per_piece)))
    )
    with_offsets = texts.select(*DOCUMENT_KEY, col("text").cast("binary")).withColumn(
        "offset", offsets
    )
    piece = substring("text", col("offset") + 1, lit(windows_per_piece + window - 1))
    return with_offsets.select(*ORIGIN_COLUMNS, piece.alias("bytes"))


def shard_passages(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Shard texts keyed by ``DOCUMENT_KEY`` into passages: ``ORIGIN_COLUMNS``, ``bytes``, ``size`` and ``SHARD_KEY``.

    Every window that also occurs under a smaller ``doc_id`` shares a shard with at least one such occurrence.
    """
    by_anchor, by_window = (
        _ShardingRound(window, anchor_bytes, WINDOWS_PER_PIECE, CROWD)
        for anchor_bytes in (window * 3 // 5, window)
    )
    first_round = by_anchor.passages(
        _split_into_pieces(texts, window, WINDOWS_PER_PIECE), store
    )
    second_round = by_window.passages(
        first_round.filter("salt < 0").select(*ORIGIN_COLUMNS, "bytes"), store
    )

    is_home_piece = (col("doc_id") == col("home_id")) & (
        expr(f"offset div {WINDOWS_PER_PIECE}") == col("home_piece")
    )
    salted_shards = store(
        second_round.filter("salt > 0").select(*SHARD_KEY).distinct(), "salted-shards"
    )
    home_replicas = store(
        second_round.filter(is_home_piece).drop("salt").distinct(), "homes"
    ).join(salted_shards.hint("merge"), SHARD_KEY[:2])
    return (
        first_round.filter("salt = 0")
        .unionByName(second_round)
        .unionByName(home_replicas)
    )
