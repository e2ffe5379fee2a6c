"""Write a corpus as entropy-coded token ids, and read it back.

A token folder contains:

``blocks/``
    Parquet files used as a splittable container. Each row is an independent block of whole documents:
    their ids and lengths, and their tokens as :mod:`storypulse.llm.rans` segments. Files are numbered by
    ``part`` in ascending ``doc_id`` order, and ``first_token`` is the block's token offset within its part.
``manifest.json``
    The frequency table shared by all blocks, computed over the whole corpus, and the token offset of
    each part. It is written last, so its presence marks the folder as complete.
"""

import zlib
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from storypulse.llm.batches import (
    Batches,
    Columns,
    bounds_from_sizes,
    map_batches,
    pack_binary_column,
    slices,
    unpack_binary_column,
)
from storypulse.llm.corpus import COMPACT_WRITE_OPTIONS, select_keyed_texts
from storypulse.llm.rans import (
    PRECISION_BITS,
    CorruptDataError,
    FrequencyTable,
    Segment,
    decode_segment,
    encode_block,
)
from storypulse.llm.tokens import ID_TYPE, SLICE_BYTES, Vocabulary
from storypulse.sources import files
from storypulse.sources.scratch import workspace
from storypulse.sources.tables import write_table

FORMAT = f"rans64-{PRECISION_BITS}"
END_ID = 0
BLOCK_TOKENS = 1 << 21
PART_TOKENS = 1 << 24

_TOKENIZED_SCHEMA = "doc_id long, text_key int, ids binary"
_BLOCK_SCHEMA = (
    "part int, first_token long, n_tokens long, first_id long, last_id long, doc_ids array<long>, lengths array<long>, "
    "table_crc32 long, segments array<struct<n_tokens: long, states: binary, words: binary, crc32: long>>"
)
# Each row is megabytes of incompressible data, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _tokenize(vocabulary: Vocabulary, end_id: int, batches: Batches) -> Columns:
    for batch in slices(batches, size=SLICE_BYTES):
        ids, bounds = vocabulary.encode(batch["text"], end_id)
        yield [
            batch["doc_id"],
            batch["text_key"],
            pack_binary_column(ids.astype(vocabulary.narrow_type(end_id)), bounds),
        ]


def _count_batch_tokens(id_type: str, batches: Batches) -> Columns:
    counts = np.zeros(0, np.int64)
    for batch in slices(batches, "ids"):
        updated_counts = np.bincount(
            unpack_binary_column(batch["ids"], id_type)[0], minlength=len(counts)
        )
        updated_counts[: len(counts)] += counts
        counts = updated_counts
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _collect_token_counts(tokenized: DataFrame, id_type: str) -> np.ndarray:
    """Count the occurrences of each token id. At most one count per vocabulary id is collected to the driver."""
    partial_counts = map_batches(
        tokenized.select("ids"),
        partial(_count_batch_tokens, id_type),
        "token long, n long",
    )
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    tokens = totals["token"].to_numpy()
    counts = np.zeros(tokens.max(initial=0) + 1, np.int64)
    counts[tokens] = totals["n"].to_numpy()
    return counts


def _sort_into_parts(tokenized: DataFrame, num_parts: int) -> DataFrame:
    """Range-partition and sort into numbered parts. The row id lets a heavily duplicated document span several parts."""
    sort_keys = ["doc_id", "text_key", "row"]
    sorted_df = tokenized.repartitionByRange(
        num_parts, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_df.select("doc_id", "ids", spark_partition_id().alias("part"))


def _rebatch_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that every batch except the last holds at least ``block_bytes`` of token ids."""
    pending, pending_bytes = [], 0
    for batch in slices(batches, "ids", max(1, block_bytes // 8)):
        pending.append(batch)
        pending_bytes += pc.sum(pc.binary_length(batch["ids"])).as_py()
        if pending_bytes >= block_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def _encode_blocks(
    slots: Broadcast, id_type: str, block_tokens: int, batches: Batches
) -> Columns:
    table = FrequencyTable(slots.value)
    first_token = 0
    for block in _rebatch_into_blocks(
        batches, block_tokens * np.dtype(id_type).itemsize
    ):
        ids, bounds = unpack_binary_column(block["ids"], id_type)
        segments = [
            asdict(segment) for segment in encode_block(ids.astype(ID_TYPE), table)
        ]
        doc_id_range = pc.min_max(block["doc_id"]).as_py()
        header = [
            block["part"][0].as_py(),
            first_token,
            len(ids),
            doc_id_range["min"],
            doc_id_range["max"],
        ]
        payload = [
            block["doc_id"].to_pylist(),
            np.diff(bounds),
            zlib.crc32(table.slots),
            segments,
        ]
        yield [[value] for value in header + payload]
        first_token += len(ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
    part_tokens: int = PART_TOKENS,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``folder`` in ascending ``doc_id`` order.

    A null or empty text is encoded as ``end_id`` alone. Every row is written: null ids sort first, and rows that
    share an id are adjacent. Other columns are dropped. Empty input produces a valid folder with no blocks.
    """
    spark = docs.sparkSession
    id_type = vocabulary.narrow_type(end_id)
    encoded = map_batches(
        select_keyed_texts(docs),
        partial(_tokenize, vocabulary, end_id),
        _TOKENIZED_SCHEMA,
    )
    with workspace(spark, "token-ids") as store:
        tokenized = store(
            encoded.withColumn("row", monotonically_increasing_id()),
            "tokenized",
            **COMPACT_WRITE_OPTIONS,
        )
        counts = _collect_token_counts(tokenized, id_type)
        table = FrequencyTable.from_counts(counts)
        total_tokens = int(counts.sum())
        parallelism = spark.sparkContext.defaultParallelism
        num_parts = max(
            total_tokens // part_tokens + 1,
            min(total_tokens // block_tokens, parallelism),
        )
        encode = partial(
            _encode_blocks,
            spark.sparkContext.broadcast(table.slots),
            id_type,
            block_tokens,
        )
        blocks = map_batches(
            _sort_into_parts(tokenized, num_parts), encode, _BLOCK_SCHEMA
        )
        written_blocks = write_table(
            blocks, files.join_path(folder, "blocks"), **_PARQUET_OPTIONS
        )

    part_sizes = dict(written_blocks.groupBy("part").sum("n_tokens").collect())
    part_starts = bounds_from_sizes(
        [part_sizes.get(part, 0) for part in range(max(part_sizes, default=-1) + 1)]
    )
    manifest = {
        "format": FORMAT,
        "end_id": end_id,
        "part_starts": part_starts.tolist(),
        "slots": table.slots.tolist(),
    }
    files.write_json(spark, files.join_path(folder, "manifest.json"), manifest)


def _decode_range(
    segments: list[Segment], start: int, stop: int, table: FrequencyTable
) -> np.ndarray:
    """Decode a block's token ids in ``[start, stop)``, using only the segments that overlap the range."""
    bounds = bounds_from_sizes([segment.n_tokens for segment in segments])
    first, last = np.searchsorted(bounds, [start, stop - 1], "right") - 1
    ids = np.concatenate(
        [decode_segment(segment, table) for segment in segments[first : last + 1]]
    )
    return ids[start - bounds[first] : stop - bounds[first]]


def _decode_blocks(
    shared: Broadcast, id_range: tuple[int, int] | None, batches: Batches
) -> Columns:
    slots, part_starts = shared.value
    table = FrequencyTable(slots)
    for (block,) in (
        batch.slice(row, 1).to_pylist()
        for batch in batches
        for row in range(len(batch))
    ):
        if block["table_crc32"] != zlib.crc32(slots):
            raise CorruptDataError(
                "A block was encoded with another frequency table than the manifest's."
            )
        doc_ids, bounds = block["doc_ids"], bounds_from_sizes(block["lengths"])
        if id_range:
            matching_rows = [
                row
                for row, doc_id in enumerate(doc_ids)
                if doc_id is not None and id_range[0] <= doc_id <= id_range[1]
            ]
            if not matching_rows:
                continue
            doc_ids, bounds = (
                doc_ids[matching_rows[0] : matching_rows[-1] + 1],
                bounds[matching_rows[0] : matching_rows[-1] + 2],
            )
        ids = _decode_range(
            [Segment(**segment) for segment in block["segments"]],
            bounds[0],
            bounds[-1],
            table,
        )
        starts = part_starts[block["part"]] + block["first_token"] + bounds[:-1]
        yield [
            doc_ids,
            starts,
            np.diff(bounds),
            pack_binary_column(ids, bounds - bounds[0]),
        ]


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a token folder in parallel, optionally filtered to the documents in the inclusive ``id_range``.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids`` (little-endian
    32-bit, including the end id). Reading fails with :class:`CorruptDataError` on a checksum mismatch.
    """
    manifest = files.read_json(
        spark, files.join_path(folder, "manifest.json"), "the token files"
    )
    if manifest["format"] != FORMAT:
        raise CorruptDataError(
            f"{folder} has the format {manifest['format']}, not {FORMAT}."
        )
    files.require_input(spark, files.join_path(folder, "blocks"))
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(files.join_path(folder, "blocks"))
    if id_range:
        blocks = blocks.filter(
            (col("last_id") >= id_range[0]) & (col("first_id") <= id_range[1])
        )
    manifest_broadcast = spark.sparkContext.broadcast(
        (np.array(manifest["slots"], np.uint64), np.array(manifest["part_starts"]))
    )
    return map_batches(
        blocks,
        partial(_decode_blocks, manifest_broadcast, id_range),
        "doc_id long, start long, n_tokens long, ids binary",
    )
