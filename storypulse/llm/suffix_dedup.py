"""Exact substring deduplication with suffix arrays: remove byte spans that occur in an earlier document.

A suffix array over the whole corpus does not fit in one task, and arbitrary sharding would miss duplicates across
shards. So :mod:`storypulse.llm.window_shards` first partitions the candidate passages such that identical windows
are co-located. Each task then builds suffix arrays for its shards. Adjacent suffixes that share a full window form a
group, and only the windows from the group's smallest ``doc_id`` are kept. Bytes are compared rather than hashes, so
there are no false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from storypulse.functions.arrays import bind_once
from storypulse.llm.batches import (
    Batches,
    Columns,
    bounds_from_sizes,
    map_batches,
    concat_ranges,
    run_bounds,
    unpack_binary_column,
)
from storypulse.llm.corpus import (
    DOCUMENT_KEY,
    select_texts_with_id,
    document_text,
    join_document_results,
)
from storypulse.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from storypulse.llm.window_shards import SHARD_KEY, shard_passages
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store, materialize, workspace

WINDOW_BYTES = 50

# Shards are batched into one suffix array up to this input size. Building it takes about 80 times as much memory.
_BYTES_PER_ARRAY = 1 << 20
_BYTES_PER_TASK = 8 << 20
_MAX_UTF8_CHAR_BYTES = 4
_NO_DOC_ID = np.iinfo(np.int64).max


def _rebatch_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch shard-sorted passages into batches of about ``_BYTES_PER_ARRAY`` without splitting a shard."""
    pending = []
    for batch in batches:
        passages = pa.concat_batches([*pending, batch])
        shard_starts = run_bounds(*(passages[name].to_numpy() for name in SHARD_KEY))[
            :-1
        ]
        splits = shard_starts[
            run_bounds(
                bounds_from_sizes(passages["size"].to_numpy())[shard_starts]
                // _BYTES_PER_ARRAY
            )[:-1]
        ]
        yield from (passages[start:stop] for start, stop in zip(splits, splits[1:]))
        pending = [passages[splits[-1] :]]
    yield from pending


def _min_doc_id_per_window(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return, for each byte position in the passages, the smallest ``doc_id`` containing the window starting there."""
    text, bounds = unpack_binary_column(passages, "u1")
    suffixes = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (compute_permuted_lcp(text, suffixes) < window)[suffixes]
    )
    # Windows that start too close to the end of a passage cross into the next one, so mask them out.
    min_ids = doc_ids.repeat(np.diff(bounds))
    tail_positions = bounds[1:, None] - np.arange(1, window)
    min_ids[tail_positions] = _NO_DOC_ID
    min_ids[suffixes] = np.minimum.reduceat(min_ids[suffixes], group_starts).repeat(
        np.diff(group_starts, append=len(text))
    )
    min_ids[tail_positions] = _NO_DOC_ID
    return min_ids


def _find_shard_duplicates(window: int, batches: Batches) -> Columns:
    """Yield the spans covered by windows that also occur under a smaller ``doc_id`` in the same suffix array.

    Identical passages are dictionary-encoded, so each is indexed only once.
    """
    for passages in _rebatch_by_shard(batches):
        encoded = passages["bytes"].dictionary_encode()
        doc_ids = passages["doc_id"].to_numpy()
        codes = encoded.indices.to_numpy()
        passage_min_ids = np.full(len(encoded.dictionary), _NO_DOC_ID)
        np.minimum.at(passage_min_ids, codes, doc_ids)
        window_min_ids = _min_doc_id_per_window(
            encoded.dictionary, passage_min_ids, window
        )
        sizes = passages["size"].to_numpy()

        positions = concat_ranges(
            unpack_binary_column(encoded.dictionary, "u1")[1][codes], sizes
        )
        bounds = bounds_from_sizes(sizes)
        starts, rows = np.flatnonzero(
            doc_ids.repeat(sizes) > window_min_ids[positions]
        ), np.arange(len(doc_ids)).repeat(sizes)
        runs = run_bounds(starts - np.arange(len(starts)), rows[starts])
        first, last = starts[runs[:-1]], starts[runs[1:] - 1]
        shift = (passages["offset"].to_numpy() - bounds[:-1])[rows[first]]
        yield [
            *(passages[name].take(rows[first]) for name in DOCUMENT_KEY),
            first + shift,
            last + window + shift,
        ]


def _find_duplicate_spans(docs: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the maximal duplicate ``spans``, in ascending order, for each document that has any."""
    passages = shard_passages(select_texts_with_id(docs), window, store)
    num_partitions = shuffle_partition_count(
        docs.sparkSession,
        (passages.agg(F.sum("size")).first()[0] or 0) / _BYTES_PER_TASK,
    )
    shards = passages.repartition(num_partitions, *SHARD_KEY).sortWithinPartitions(
        *SHARD_KEY
    )
    duplicates = map_batches(
        shards,
        partial(_find_shard_duplicates, window),
        "doc_id long, text_key int, start int, end int",
    )

    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = duplicates.distinct().withColumn(
        "apart", col("start") > prev_max_end
    )
    with_span_id = with_gap_flag.withColumn("span", count_if("apart").over(window_spec))
    spans = with_span_id.groupBy(*DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_byte_spans(spans: Column, whole_characters: bool) -> Column:
    """Return the text with the byte spans removed. ``whole_characters`` also drops partially removed characters."""

    def remove_spans(content: Column) -> Column:
        def align_to_char_boundary(position: Column, direction: int) -> Column:
            candidates = [
                position + direction * step
                for step in range(_MAX_UTF8_CHAR_BYTES if whole_characters else 0)
            ]
            continuation_flags = [
                substring(content, pos + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return coalesce(
                *[
                    when(~is_continuation, pos)
                    for pos, is_continuation in zip(candidates, continuation_flags)
                ],
                position
            )

        starts = array_prepend(
            transform(spans.end, lambda end: align_to_char_boundary(end, 1)), 0
        )
        ends = array_append(
            transform(spans.start, lambda start: align_to_char_boundary(start, -1)),
            length(content),
        )
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return bind_once(document_text().cast("binary"), remove_spans)


def dedup_bytes(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove from ``text`` every run of ``window`` UTF-8 bytes that also occurs in a document with a smaller ``doc_id``.

    Windows may overlap, never cross documents, and are matched against the original input. Adds the maximal
    ``removed_spans`` (zero-based byte offsets, ``end`` exclusive), their total length ``n_removed``, and the exact
    remaining bytes as ``kept``. If a span splits a character, ``text`` drops the whole character to stay valid UTF-8.

    Every row is returned, even if all of its text is removed. Null, empty and short texts are unchanged (``kept`` is
    empty for null), as are passages repeated only within one document. Very long texts are processed in pieces,
    which does not affect the result. Rows that share an id, including duplicate rows, are not deduplicated against
    each other. Rows with a null id are unchanged and excluded from matching. Other columns pass through, unless an
    output column of the same name overwrites them. Empty input gives empty output.
    """
    if window < 2:
        raise ValueError("A window needs at least two bytes.")

    def build_result(duplicates: Column) -> Column:
        spans = coalesce(duplicates.spans, array())
        has_no_duplicates = duplicates.isNull()
        text = when(has_no_duplicates, col("text")).otherwise(
            _remove_byte_spans(spans, whole_characters=True)
        )
        kept_bytes = (
            when(has_no_duplicates, document_text())
            .otherwise(_remove_byte_spans(spans, whole_characters=False))
            .cast("binary")
        )
        n_removed = aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        results = {
            "text": text,
            "kept": kept_bytes,
            "removed_spans": spans,
            "n_removed": n_removed,
        }
        return struct(*[result.alias(name) for name, result in results.items()])

    with workspace(docs.sparkSession, "suffix-dedup") as store:
        duplicate_spans = materialize(
            _find_duplicate_spans(docs, window, store), "repeated-bytes"
        )
    return join_document_results(docs, duplicate_spans, build_result)
