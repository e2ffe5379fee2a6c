"""Pack tokenized documents into training sequences, splitting only documents longer than one sequence.

Full-length pieces need no packing. The rest are hash-partitioned by id and content into pools of bounded size, so
each pool is a representative sample of piece lengths. Each pool is bin-packed in its own task using the local search
in :mod:`storypulse.llm.bin_search`. The search only uses lengths; token ids are joined back to its placements.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    pack_binary_column,
    concat_ranges,
    slices,
)
from storypulse.llm.bin_search import assign_bins
from storypulse.llm.corpus import COMPACT_WRITE_OPTIONS, select_keyed_texts
from storypulse.llm.tokens import SLICE_BYTES, Vocabulary
from storypulse.operators.joins import with_group_summary
from storypulse.sources.scratch import materialize

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
POOL_PIECES = 20_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _cut(
    vocabulary: Vocabulary, capacity: int, end_id: int, batches: Batches
) -> Columns:
    for batch in slices(batches, size=SLICE_BYTES):
        token_ids, bounds = vocabulary.encode(batch["text"], end_id)
        token_counts = np.diff(bounds)
        piece_counts = -(-token_counts // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start = np.maximum(
            token_counts[row] - (piece_counts[row] - piece) * capacity, 0
        )
        piece_bounds = np.append(bounds[row] + start, len(token_ids))
        yield [
            batch["doc_id"].take(row),
            piece,
            start,
            np.diff(piece_bounds),
            pack_binary_column(token_ids, piece_bounds),
        ]


def _assign_pools(pieces: DataFrame, pool_pieces: int) -> DataFrame:
    """Assign each piece a ``pool`` by ``digest``. Pools skewed by duplicate rows are salted by ``piece_key``."""
    num_pools = max(1, -(-pieces.count() // pool_pieces))
    pooled = pieces.withColumn("pool", pmod("digest", lit(num_pools)))
    split_counts = pooled.groupBy("pool").agg(
        ceil(count("*") / (2 * pool_pieces)).alias("parts")
    )
    salt = pmod(xxhash64("piece_key"), "parts")
    return (
        with_group_summary(pooled, split_counts, ["pool"])
        .withColumn("pool", col("pool") + num_pools * salt)
        .drop("parts")
    )


def _pack_pool(capacity: int, batches: Batches) -> Columns:
    """Bin-pack one pool. Each sequence uses the ``piece_key`` of its first piece as a globally unique id."""
    pool = pa.Table.from_batches(batches).sort_by(
        [("digest", "ascending"), ("piece_key", "ascending")]
    )
    piece_keys = pool["piece_key"].to_numpy()
    bins, offsets = assign_bins(pool["length"].to_numpy(), capacity)
    sequence_ids = np.empty(bins.max() + 1, np.int64)
    sequence_ids[bins[offsets == 0]] = piece_keys[offsets == 0]
    yield [piece_keys, sequence_ids[bins], offsets]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = EOS_TOKEN_ID,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the results into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` (token offset in the sequence).
    Sequence ids are unique but arbitrary. Sequence contents do not depend on input order or partitioning, unless
    a row is duplicated about ``pool_pieces`` times or more.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    Ties between pieces of equal length are broken by a hash of their id and content. Other columns are dropped.
    Empty input produces empty output.
    """
    raw_pieces = map_batches(
        select_keyed_texts(docs).drop("text_key"),
        partial(_cut, vocabulary, capacity, end_id),
        _PIECES_SCHEMA,
    )
    key_cols = {
        "piece_key": monotonically_increasing_id(),
        "digest": xxhash64("doc_id", "piece", "ids"),
    }
    pieces = materialize(
        raw_pieces.withColumns(key_cols), "pieces", **COMPACT_WRITE_OPTIONS
    )
    short_pieces = pieces.filter(col("length") < capacity)
    pooled = _assign_pools(short_pieces.select(*key_cols, "length"), pool_pieces)
    placements = map_groups(
        pooled,
        "pool",
        partial(_pack_pool, capacity),
        "piece_key long, sequence_id long, offset long",
    )

    packed_pieces = short_pieces.join(placements, "piece_key")
    full_piece_cols = {"sequence_id": col("piece_key"), "offset": lit(0).cast("long")}
    return packed_pieces.unionByName(
        pieces.filter(col("length") == capacity).withColumns(full_piece_cols)
    ).drop(*key_cols)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output into one row per sequence: unpadded ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
