"""A blocked count-min sketch that is built, merged and queried on the executors, so it scales with its input.

A key's hash selects one block, and one of 64 counters in each of the block's ``DEPTH`` rows. Each partition
counts its keys and shuffles its non-zero counters to their shards, where they are summed. Counters saturate
at two, which is enough to distinguish unique keys from repeated ones, so the merged sketch stores one bit per
counter. The estimate for a key is the minimum of its counters, so a repeated key is never missed.
"""

import operator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, getbit, shiftrightunsigned, size

from storypulse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    pack_binary_column,
    run_bounds,
    unpack_binary_column,
)
from storypulse.sources.scratch import Store

DEPTH = 3
# At this load the false positive rate (unique keys reported as repeated) is about 1%.
KEYS_PER_BLOCK = 16

_CELL_BITS = 6
_ROW_CELLS = 1 << _CELL_BITS
_SHARD_BLOCKS = 1 << 15
_SHARD_CELLS = _SHARD_BLOCKS * DEPTH * _ROW_CELLS
_KEYS_PER_FLUSH = 1 << 20


def _build_sparse_sketch(keys: np.ndarray, blocks: int) -> list:
    """Return the non-zero counters by shard, each encoded as ``2 * offset_in_shard``, plus one if saturated."""
    block = (keys >> np.uint64(DEPTH * _CELL_BITS)).astype(np.int64) % blocks
    columns = [
        (keys >> np.uint64(row * _CELL_BITS)).astype(np.int64) % _ROW_CELLS
        for row in range(DEPTH)
    ]
    cells = np.concatenate(
        [
            (block * DEPTH + row) * _ROW_CELLS + column
            for row, column in enumerate(columns)
        ]
    )
    cells, counts = np.unique(cells, return_counts=True)
    shards, offsets = np.divmod(cells, _SHARD_CELLS)
    bounds = run_bounds(shards)
    return [
        shards[bounds[:-1]],
        pack_binary_column((2 * offsets + (counts > 1)).astype("<u4"), bounds),
    ]


def _partition_sketch(blocks: int, batches: Batches) -> Columns:
    key_buffer = np.zeros(0, np.uint64)
    for batch in batches:
        key_buffer = np.concatenate(
            [key_buffer, batch["keys"].flatten().to_numpy().view(np.uint64)]
        )
        while len(key_buffer) >= _KEYS_PER_FLUSH:
            yield _build_sparse_sketch(key_buffer[:_KEYS_PER_FLUSH], blocks)
            key_buffer = key_buffer[_KEYS_PER_FLUSH:]
    yield _build_sparse_sketch(key_buffer, blocks)


def _merge_shard(batches: Batches) -> Columns:
    counters = np.zeros(_SHARD_CELLS, np.uint8)
    for batch in batches:
        first_block = batch["shard"][0].as_py() * _SHARD_BLOCKS
        entries, _ = unpack_binary_column(batch["counters"], "<u4")
        offsets, counts = np.unique(entries >> 1, return_counts=True)
        counters[offsets] = np.minimum(counters[offsets] + counts, 2)
        counters[entries[entries % 2 == 1] >> 1] = 2
    bitmaps = (
        np.packbits(counters == 2, bitorder="little").view("<i8").reshape(-1, DEPTH)
    )
    candidate_blocks = np.flatnonzero(bitmaps.all(axis=1))
    yield [first_block + candidate_blocks, *bitmaps[candidate_blocks].T]


@dataclass(frozen=True)
class RepeatSketch:
    """A merged sketch, stored as per-row bitmaps of saturated counters for each block that could report a repeat."""

    table: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        materialized_df: DataFrame,
        store: Store,
        keys_per_block: int = KEYS_PER_BLOCK,
    ) -> "RepeatSketch":
        """Build a sketch of the well-mixed 64-bit hashes in the array column ``keys``, sized by their total count."""
        (num_keys,) = materialized_df.agg(F.sum(size("keys"))).first()
        blocks = (num_keys or 0) // keys_per_block + 1
        sketches = map_batches(
            materialized_df.select("keys"),
            partial(_partition_sketch, blocks),
            "shard long, counters binary",
        )
        schema = ", ".join(["block long", *[f"row_{row} long" for row in range(DEPTH)]])
        return cls(
            store(map_groups(sketches, "shard", _merge_shard, schema), "count-min"),
            blocks,
        )

    def keep_repeated(self, df: DataFrame, key: str) -> DataFrame:
        """Keep rows whose ``key`` has an estimated count of at least two. Allows false positives, never negatives."""
        block = shiftrightunsigned(key, DEPTH * _CELL_BITS) % self.blocks
        columns = [
            shiftrightunsigned(key, row * _CELL_BITS).bitwiseAND(_ROW_CELLS - 1)
            for row in range(DEPTH)
        ]
        is_saturated = [
            getbit(f"row_{row}", column.cast("int")) == 1
            for row, column in enumerate(columns)
        ]
        return df.join(
            self.table,
            reduce(operator.and_, is_saturated, block == col("block")),
            "left_semi",
        )
