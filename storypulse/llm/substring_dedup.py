"""Substring deduplication: remove long passages that already appear in an earlier document.

A window is a run of consecutive words. Grouping all windows would shuffle several times the corpus size, so a
count-min sketch first gives an upper bound on each window's document frequency. A second pass then groups only the
candidate duplicates, by 128-bit fingerprint. The sketch never underestimates, so no duplicate is missed.

A window's sketch key is its minimizer: the minimum hash of its long n-grams. Equal windows get equal keys, and so
do most adjacent windows, which makes the sketch and its lookups about ten times smaller. Exact duplicate documents
are handled up front and skip both passes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from storypulse.functions.arrays import bind_once
from storypulse.llm.batches import (
    Batches,
    Columns,
    Words,
    bounds_from_sizes,
    list_column,
    map_batches,
    mix64,
    concat_ranges,
    run_bounds,
    ngram_hashes,
    slices,
    sliding_reduce,
)
from storypulse.llm.corpus import (
    DOCUMENT_KEY,
    fingerprint,
    select_texts_with_id,
    document_text,
    join_document_results,
)
from storypulse.llm.count_min import KEYS_PER_BLOCK, RepeatSketch
from storypulse.operators.joins import join_sparse
from storypulse.sources.scratch import Store, materialize, workspace

WINDOW_WORDS = 50

_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_OUTLINES_SCHEMA = "doc_id long, text_key int, high long, low long, n_words int, keys array<long>, run_starts array<int>"


def _compute_sketch_runs(window: int, batches: Batches) -> Columns:
    """Run-length encode the sketch keys of each text's windows, skipping texts shorter than one window."""
    ngram_size = window - window * 3 // 8
    for batch in slices(batches):
        words = Words.of(batch["text"])
        keys = sliding_reduce(
            ngram_hashes(words.hashes()[0], ngram_size),
            window - ngram_size + 1,
            np.minimum,
        )
        rows = np.flatnonzero(words.counts >= window)
        n_windows = words.counts[rows] - window + 1
        window_starts = concat_ranges(words.bounds[rows], n_windows)
        window_rows = np.repeat(rows, n_windows)
        run_starts = run_bounds(keys[window_starts], window_rows)[:-1]
        bounds = np.searchsorted(run_starts, bounds_from_sizes(n_windows))
        yield [
            *batch.drop_columns("text").take(rows).columns,
            words.counts[rows],
            list_column(mix64(keys[window_starts[run_starts]]).view(np.int64), bounds),
            list_column(
                (
                    window_starts[run_starts] - words.bounds[window_rows[run_starts]]
                ).astype(np.int32),
                bounds,
            ),
        ]


def _filter_duplicate_fingerprints(df: DataFrame, store: Store) -> DataFrame:
    """Return the rows whose fingerprint also occurs under a smaller ``doc_id``.

    Frequent fingerprints are aggregated map-side, and materializing the result lets Spark split the skewed
    partitions in the join.
    """
    doc_id_ranges = df.groupBy("high", "low").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    first_occurrences = store(
        doc_id_ranges.filter("first < last").drop("last"), "firsts"
    )
    return df.join(first_occurrences, ["high", "low"]).filter("doc_id > first")


def _find_candidate_runs(
    sketch_runs: DataFrame, window: int, keys_per_block: int, store: Store
) -> DataFrame:
    """Return each document's runs of windows that the sketch estimates to occur in at least two documents.

    Documents with no such runs are omitted.
    """
    sketch = RepeatSketch.of(
        sketch_runs.select(array_distinct("keys").alias("keys")), store, keys_per_block
    )
    run_ends = array_append(
        F.slice("run_starts", 2, size("keys")), col("n_words") - window + 1
    )
    runs = sketch_runs.select(
        *DOCUMENT_KEY,
        inline(arrays_zip("keys", "run_starts", run_ends)).alias("key", "start", "end")
    )
    candidates_by_doc = sketch.keep_repeated(runs, "key").groupBy(*DOCUMENT_KEY)
    return candidates_by_doc.agg(
        _merge_spans(sort_array(collect_set(struct("start", "end")))).alias("runs")
    )


def _fingerprint_windows(window: int, batches: Batches) -> Columns:
    for batch in slices(batches):
        words = Words.of(batch["text"])
        run_starts, run_ends = [
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        ]
        rows = np.repeat(
            np.repeat(np.arange(len(batch)), batch["runs"].value_lengths()),
            run_ends - run_starts,
        )
        window_starts = concat_ranges(run_starts, run_ends - run_starts)
        hash_halves = [
            ngram_hashes(half, window)[words.bounds[rows] + window_starts].view(
                np.int64
            )
            for half in words.hashes()
        ]
        yield [
            batch["doc_id"].take(rows),
            batch["text_key"].take(rows),
            pa.array(window_starts, pa.int32()),
            *hash_halves,
        ]


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both the starts and the ends must be in ascending order."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return coalesce(left.end < right.start, lit(True))

        first_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(get(sorted_spans, i - 1), span)
        )
        last_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(span, get(sorted_spans, i + 1))
        )
        return zip_with(
            first_spans,
            last_spans,
            lambda first, last: _make_span(first.start, last.end),
        )

    return bind_once(spans, merge)


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_duplicate_spans(
    docs: DataFrame, window: int, keys_per_block: int, store: Store
) -> DataFrame:
    """Return each document's word ``spans`` covered by a window that also occurs under a smaller ``doc_id``.

    Documents with no such spans are omitted.
    """
    texts = select_texts_with_id(docs)
    fingerprinted = texts.select(*DOCUMENT_KEY, *fingerprint(col("text")), "text")
    sketch_runs = store(
        map_batches(
            fingerprinted, partial(_compute_sketch_runs, window), _OUTLINES_SCHEMA
        ),
        "outlines",
    )
    exact_duplicates = store(
        _filter_duplicate_fingerprints(sketch_runs, store)
        .select(*DOCUMENT_KEY, "n_words")
        .distinct(),
        "whole-copies",
    )
    originals = store(
        sketch_runs.join(exact_duplicates, DOCUMENT_KEY, "left_anti"), "originals"
    )

    candidates = store(
        _find_candidate_runs(originals, window, keys_per_block, store), "suspects"
    )
    windows = map_batches(
        join_sparse(texts, candidates, DOCUMENT_KEY),
        partial(_fingerprint_windows, window),
        "doc_id long, text_key int, start int, high long, low long",
    )
    duplicate_windows = _filter_duplicate_fingerprints(store(windows, "windows"), store)
    window_spans = transform(
        sort_array(collect_set("start")),
        lambda start: _make_span(start, start + window),
    )

    full_text_spans = exact_duplicates.select(
        *DOCUMENT_KEY, array(_make_span(lit(0), col("n_words"))).alias("spans")
    )
    return (
        duplicate_windows.groupBy(*DOCUMENT_KEY)
        .agg(_merge_spans(window_spans).alias("spans"))
        .unionByName(full_text_spans)
    )


def _remove_word_spans(spans: Column) -> Column:
    """Return the text with the words in ``spans`` and their trailing whitespace removed."""

    def join_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(tokens))
        remaining_slices = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(remaining_slices), "")

    return bind_once(
        regexp_extract_all(document_text(), lit(_WORD_AND_SPACE), 0), join_remaining
    )


def dedup_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, keys_per_block: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Windows are compared on the input text, before any removal. Adds ``removed_spans`` (zero-based word offsets,
    ``end`` exclusive) and their total word count ``n_removed``. Every row is returned, even if all its text is
    removed. Null, empty and short texts are unchanged, as are passages repeated only within one document. Rows that
    share an id are not deduplicated against each other. Rows with a null id are unchanged and do not affect other
    rows. Empty input produces empty output. ``keys_per_block`` trades sketch size against second-pass work and does
    not affect the result.
    """

    def remove_duplicates(duplicates: Column) -> Column:
        spans = coalesce(duplicates.spans, array())
        n_removed = aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        )
        text = when(duplicates.isNull(), col("text")).otherwise(
            _remove_word_spans(spans)
        )
        return struct(
            text.alias("text"),
            spans.alias("removed_spans"),
            n_removed.alias("n_removed"),
        )

    with workspace(docs.sparkSession, "substring-dedup") as store:
        duplicate_spans = materialize(
            _find_duplicate_spans(docs, window, keys_per_block, store), "repeated-spans"
        )
    return join_document_results(docs, duplicate_spans, remove_duplicates)
