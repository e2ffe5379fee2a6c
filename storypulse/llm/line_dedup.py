"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

Map-side aggregation removes exact duplicates within each task before the shuffle. The distinct lines then go through
the similarity join in :mod:`storypulse.llm.segment_join`. Only hashes are shuffled until lines are known to share
a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from storypulse.functions.arrays import bind_once, array_indices
from storypulse.llm.corpus import (
    DOCUMENT_KEY,
    fingerprint,
    has_word,
    select_texts_with_id,
    lines,
    document_text,
    join_document_results,
)
from storypulse.llm.edit_distance import bigram_parity
from storypulse.llm.segment_join import LINE_KEY, SegmentJoin
from storypulse.operators.joins import join_sparse
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store, materialize, workspace

MAX_EDITS = 2
MIN_NEAR_LENGTH = 30
BLOCK_LINES = 1_000


def _first_occurrences(
    docs: DataFrame, segment_join: SegmentJoin, min_near_length: int
) -> DataFrame:
    """Return each distinct line's first occurrence, with its index keys (``segments``) and extra ``probes`` keys."""
    line = col("line")
    length = col("length")
    size = col("size")
    segments = segment_join.segment_keys(line, size)
    probes = segment_join.probe_keys(line, length, size)
    is_fuzzy_eligible = (length >= min_near_length) & lit(segment_join.max_edits > 0)
    return (
        select_texts_with_id(docs)
        .select(
            *DOCUMENT_KEY, posexplode(lines(col("text"))).alias("line_number", "line")
        )
        .filter(has_word(line))
        .withColumn("length", F.length(line))
        .withColumn("size", segment_join.segment_size(length))
        .withColumn("segments", when(is_fuzzy_eligible, segments))
        .withColumn("probes", when(is_fuzzy_eligible, array_except(probes, "segments")))
        .groupBy(*fingerprint(line))
        .agg(F.min(struct(*LINE_KEY, "segments", "probes")).alias("first"))
        .select("first.*")
    )


def _candidate_join_keys(
    distinct_lines: DataFrame, segment_join: SegmentJoin, store: Store
) -> DataFrame:
    """Return the join keys each line shares with another line, and the number of blocks each key is split into."""
    entries = distinct_lines.select(
        *LINE_KEY,
        F.size("segments").alias("own"),
        posexplode(concat("segments", "probes")).alias("slot", "key"),
    ).select(*LINE_KEY, "key", (col("slot") < col("own")).alias("indexed"))
    shared_keys = (
        entries.groupBy("key")
        .agg(
            count("*").alias("lines"),
            segment_join.blocks(count_if("indexed")).alias("blocks"),
        )
        .filter("lines > 1 and blocks > 0")
        .select("key", "blocks")
    )
    return join_sparse(entries, store(shared_keys, "shared-segments"), ["key"])


def _find_near_duplicates(
    docs: DataFrame, distinct_lines: DataFrame, segment_join: SegmentJoin, store: Store
) -> DataFrame:
    """Return the keys of distinct lines within the edit distance limit of an earlier line. Keys may be repeated."""
    candidate_keys = store(
        _candidate_join_keys(distinct_lines, segment_join, store), "meetings"
    )
    lines_to_fetch = candidate_keys.groupBy(*DOCUMENT_KEY).agg(
        collect_set("line_number").alias("numbers")
    )

    def select_lines(all_lines: Column) -> Column:
        return transform(
            "numbers",
            lambda n: struct(n.alias("line_number"), all_lines[n].alias("line")),
        )

    candidate_lines = (
        join_sparse(
            select_texts_with_id(docs),
            store(lines_to_fetch, "wanted-lines"),
            DOCUMENT_KEY,
        )
        .select(*DOCUMENT_KEY, inline(bind_once(lines(col("text")), select_lines)))
        .repartition(shuffle_partition_count(docs.sparkSession), *LINE_KEY)
        .distinct()
        .withColumn("parity", bigram_parity(col("line")))
        .withColumn("length", F.length("line"))
    )
    entries = candidate_keys.join(store(candidate_lines, "candidate-lines"), LINE_KEY)
    return segment_join.near_copies(
        entries, not candidate_keys.filter("blocks > 1").isEmpty(), store
    )


def _rebuild_text(retained_indices: Column) -> Column:
    """Rebuild the text from its blank lines and the lines at ``retained_indices``, and return it with line counts."""

    def remove_duplicates(all_lines: Column, non_blank: Column) -> Column:
        removed = array_except(
            non_blank,
            when(col("doc_id").isNull(), non_blank).otherwise(retained_indices),
        )
        remaining_lines = transform(
            array_except(array_indices(all_lines), removed), lambda i: all_lines[i]
        )
        return struct(
            when(col("text").isNotNull(), array_join(remaining_lines, "\n")).alias(
                "text"
            ),
            F.size(non_blank).cast("long").alias("n_lines"),
            F.size(removed).cast("long").alias("n_removed"),
        )

    def rebuild_from_lines(all_lines: Column) -> Column:
        non_blank = F.filter(array_indices(all_lines), lambda i: has_word(all_lines[i]))
        return bind_once(
            non_blank, lambda indices: remove_duplicates(all_lines, indices)
        )

    return bind_once(lines(document_text()), rebuild_from_lines)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (non-blank input lines) and ``n_removed``.

    Lines are ordered by ``doc_id`` and then by position. A line is removed if it equals an earlier input line,
    or if both have at least ``min_near_length`` characters and their Levenshtein distance is at most
    ``max_edits``. ``block_lines`` is the approximate maximum number of lines a probe is compared with per task.

    Every row is returned, even if all its lines are removed. Blank lines and null or empty texts are preserved.
    Identical rows are treated as one document and get the same result. Rows with a null id pass through
    unchanged and do not affect other rows. Empty input produces empty output.
    """
    if min_near_length <= max_edits:
        raise ValueError(
            "min_near_length must exceed max_edits, so that no segment is empty."
        )
    segment_join = SegmentJoin(max_edits, block_lines)
    with workspace(docs.sparkSession, "line-dedup") as store:
        distinct_lines = store(
            _first_occurrences(docs, segment_join, min_near_length), "first-lines"
        )
        near_duplicates = _find_near_duplicates(
            docs, distinct_lines, segment_join, store
        )
        retained_by_doc = distinct_lines.join(
            near_duplicates, LINE_KEY, "left_anti"
        ).groupBy(*DOCUMENT_KEY)
        doc_results = materialize(
            retained_by_doc.agg(collect_list("line_number").alias("kept")), "kept-lines"
        )
    return join_document_results(
        docs, doc_results, lambda result: _rebuild_text(coalesce(result.kept, array()))
    )
