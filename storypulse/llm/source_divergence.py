"""Measure how each source's term distribution diverges from other sources and from its language overall.

Texts are scanned once and aggregated to counts per language, source and term. Each group's counts are stored as sorted
arrays of term ids, split into shards of bounded size. The arrays are co-grouped once per unordered pair of groups and
merged by :mod:`storypulse.llm.sparse_merge`, which accounts for absent terms without materializing them.
Sources are bucketed into small tiles, so each array is replicated once per tile rather than once per other source.
"""

from collections.abc import Iterator
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    Words,
    map_batches,
    map_cogroups,
    pack_binary_column,
    run_bounds,
    slices,
    unpack_binary_column,
)
from storypulse.llm.corpus import COMPACT_WRITE_OPTIONS
from storypulse.llm.sparse_merge import SHARE_DIGITS, Profile, distance
from storypulse.operators.joins import with_group_summary
from storypulse.operators.reshape import top_n_per_group
from storypulse.sources.scratch import Store, materialize, workspace

MIN_DOCUMENTS = 30
SMOOTHING = 5

TERMS_PER_SHARD = 50_000
SOURCES_PER_TILE = 8

_SLICE_BYTES = 16 * 1024 * 1024
_GROUP_KEY = ["lang", "source"]

# Translation table: lowercase ASCII letters, keep non-ASCII bytes, and map everything else to a space.
_TERM_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


class SourceAudit(NamedTuple):
    """Term counts for each ``(lang, source)`` group, with one row per ``shard`` of the language's vocabulary.

    A term's *share* is its smoothed relative frequency in a group or a whole language, in fixed point:
    ``1 + floor(10**9 * (count + s) / (N + s * V))``, where ``s`` is ``smoothing``, ``V`` is the language's vocabulary
    size and ``N`` is the total count over that vocabulary.
    """

    profiles: DataFrame
    smoothing: int

    def distances(self) -> DataFrame:
        """Return the L1 distance between the shares of each group and each ``other`` source in its language.

        ``place`` ranks the other sources within a group by descending distance, with ties broken by name.
        """
        array_cols = col("terms.id").alias("ids"), col("terms.count").alias("counts")
        sparse_vectors = self.profiles.select(
            *_GROUP_KEY, "shard", "n_terms", "whole", "tile", "tiles", *array_cols
        )
        tile = col("tile")
        last_tile = col("tiles") - 1
        lower = sparse_vectors.withColumns(
            {"low": tile, "high": explode(sequence(tile, last_tile))}
        )
        upper = sparse_vectors.withColumns(
            {"low": explode(sequence(lit(0), tile)), "high": tile}
        )
        compare_tiles = partial(_compute_partial_distances, self.smoothing)
        schema = "lang string, first string, second string, part long"
        partial_distances = map_cogroups(
            lower,
            upper.toDF(*upper.columns),
            ["lang", "shard", "low", "high"],
            compare_tiles,
            schema,
        )
        pairs = partial_distances.groupBy("lang", "first", "second").agg(
            F.sum("part").alias("distance")
        )
        symmetric_pairs = pairs.selectExpr(
            "lang",
            "stack(2, first, second, second, first) AS (source, other)",
            "distance",
        )
        rank = row_number().over(
            Window.partitionBy(*_GROUP_KEY).orderBy(desc("distance"), "other")
        )
        return symmetric_pairs.withColumn("place", rank)

    def marked_terms(self, limit: int) -> DataFrame:
        """Return each group's top ``limit`` overrepresented terms by ``excess``, with ties broken by term.

        ``excess`` is the term's share in the group minus its share in the language. Only terms that occur in the
        group and have a positive excess are returned.
        """

        def share(count_col: str, denominator_col: str) -> Column:
            return expr(
                f"cast({count_col} + {self.smoothing} AS decimal(19)) * {10**SHARE_DIGITS} div {denominator_col} + 1"
            )

        group_terms = self.profiles.select(
            *_GROUP_KEY, "whole", "lang_whole", inline("terms")
        )
        excess = (share("count", "whole") - share("lang_count", "lang_whole")).alias(
            "excess"
        )
        overrepresented = group_terms.select(*_GROUP_KEY, "term", excess).filter(
            "excess > 0"
        )
        return top_n_per_group(
            overrepresented, _GROUP_KEY, [desc("excess"), asc("term")], limit
        )


def _compute_partial_distances(
    smoothing: int, lower: pa.Table, upper: pa.Table
) -> Iterator[list]:
    """Yield one shard's contribution to the distance of each unordered pair of sources across two tiles."""

    def iter_profiles(tile: pa.Table) -> Iterator[tuple[str, Profile]]:
        for source, ids, counts, denominator in zip(
            *(tile[name] for name in ("source", "ids", "counts", "whole"))
        ):
            yield source.as_py(), Profile.of(
                ids.values.to_numpy(),
                counts.values.to_numpy(),
                smoothing,
                denominator.as_py(),
            )

    if len(lower) and len(upper):
        lang, shard, vocab_size, low, high = (
            lower[name][0].as_py()
            for name in ("lang", "shard", "n_terms", "low", "high")
        )
        rows = [
            (
                lang,
                first,
                second,
                distance(
                    first_profile, second_profile, vocab_size if shard == 0 else 0
                ),
            )
            for (first, first_profile), (second, second_profile) in product(
                iter_profiles(lower), iter_profiles(upper)
            )
            if low < high or first < second
        ]
        if rows:
            yield list(map(list, zip(*rows)))


def _count_terms(batches: Batches) -> Columns:
    """Yield each slice's occurrence and document counts by group and term, plus a null-term marker row per group."""
    for batch in slices(batches, size=_SLICE_BYTES):
        text_bytes, offsets = unpack_binary_column(batch["text"], "u1")
        normalized = pack_binary_column(
            np.frombuffer(text_bytes.tobytes().translate(_TERM_BYTES), np.uint8),
            offsets,
        )
        words = Words.of(normalized.view(pa.string()))
        terms, (langs, sources) = words.values.dictionary_encode(), (
            batch[name].dictionary_encode() for name in _GROUP_KEY
        )
        groups = np.unique_all(
            langs.indices.to_numpy().astype(np.int64) * len(batch)
            + sources.indices.to_numpy()
        )

        row_ids = np.arange(len(batch)).repeat(words.counts)
        n_terms = len(terms.dictionary)
        sorted_keys = np.sort(
            (groups.inverse_indices[row_ids] * n_terms + terms.indices.to_numpy())
            * len(batch)
            + row_ids
        )
        group_term_bounds = run_bounds(sorted_keys // len(batch))
        group_ids, term_ids = np.divmod(
            sorted_keys[group_term_bounds[:-1]] // len(batch), max(n_terms, 1)
        )
        doc_counts = np.diff(
            np.searchsorted(run_bounds(sorted_keys), group_term_bounds)
        )

        group_keys = batch.select(_GROUP_KEY).take(groups.indices)
        zeros = np.zeros_like(groups.indices)
        yield [
            *group_keys.take(group_ids).columns,
            terms.dictionary.take(term_ids),
            np.diff(group_term_bounds),
            doc_counts,
        ]
        yield [
            *group_keys.columns,
            pa.nulls(len(group_keys), pa.string()),
            zeros,
            zeros,
        ]


def _build_vocabulary(counts: DataFrame, min_documents: int, store: Store) -> DataFrame:
    """Return each language's terms that occur in at least ``min_documents`` documents, with a count and an ``id``."""
    sum_aggs = F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
    terms = (
        counts.dropna(subset="term")
        .groupBy("lang", "term")
        .agg(*sum_aggs)
        .filter(col("documents") >= min_documents)
    )
    return store(
        terms.drop("documents").withColumn("id", monotonically_increasing_id()),
        "vocabulary",
    )


def _language_stats(
    vocabulary: DataFrame, groups: DataFrame, smoothing: int
) -> DataFrame:
    """Return each language's vocabulary size, share denominator, and number of shards and tiles."""

    def bucket_count(count: Column, bucket_size: int) -> Column:
        return greatest(ceil(count / bucket_size), lit(1)).cast("int")

    return (
        vocabulary.unionByName(groups, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.count("term").alias("n_terms"),
            (F.sum("lang_count") + smoothing * F.count("term")).alias("lang_whole"),
            bucket_count(F.count("term"), TERMS_PER_SHARD).alias("shards"),
            bucket_count(F.count("source"), SOURCES_PER_TILE).alias("tiles"),
        )
    )


def _build_term_profiles(
    counts: DataFrame, min_documents: int, smoothing: int, store: Store
) -> DataFrame:
    vocabulary = _build_vocabulary(counts, min_documents, store)
    groups = counts.filter("term IS NULL").select(*_GROUP_KEY)
    vocab_counts = counts.join(vocabulary.hint("merge"), ["lang", "term"]).unionByName(
        groups, allowMissingColumns=True
    )
    lang_stats = _language_stats(vocabulary, groups, smoothing)
    # Give each group a row in every shard, even an empty one: other sources' terms there still add to the distance.
    all_shards = sequence(lit(0), col("shards") - 1)
    shards = when(col("term").isNull(), all_shards).otherwise(
        array(pmod(F.hash("term"), "shards"))
    )
    term_struct = when(
        col("term").isNotNull(), struct("id", "count", "term", "lang_count")
    )
    sharded = (
        with_group_summary(vocab_counts, lang_stats, ["lang"])
        .withColumn("shard", explode(shards))
        .groupBy(*lang_stats.columns, "source", "shard")
        .agg(
            sort_array(collect_list(term_struct)).alias("terms"),
            F.sum("count").alias("count"),
        )
    )
    denominator = coalesce(
        F.sum("count").over(Window.partitionBy(*_GROUP_KEY)), lit(0)
    ) + smoothing * col("n_terms")
    tile = pmod(F.hash("source"), "tiles")
    return sharded.withColumns(
        {"whole": greatest(denominator, lit(1)), "tile": tile}
    ).drop("count", "shards")


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = SMOOTHING
) -> SourceAudit:
    """Count the terms in ``text`` for each ``lang`` and ``source``. All other columns are ignored.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary consists of the
    terms that occur in at least ``min_documents`` of its rows. A null text, language or source is treated as the
    empty string. Texts are not truncated and rows are not deduplicated. A group with no terms is still compared,
    with distance 0 if its language has no vocabulary. Empty input produces empty reports. Only integer arithmetic
    is used, so ties are exact.
    """
    texts = docs.select(
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*_GROUP_KEY, "text")
        ]
    )
    partial_counts = map_batches(
        texts,
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    sum_aggs = [F.sum(name).alias(name) for name in ("count", "documents")]
    with workspace(docs.sparkSession, "source-audit") as store:
        counts = store(
            partial_counts.groupBy(*_GROUP_KEY, "term").agg(*sum_aggs),
            "term-counts",
            **COMPACT_WRITE_OPTIONS,
        )
        profiles = materialize(
            _build_term_profiles(counts, min_documents, smoothing, store),
            "source-profiles",
            **COMPACT_WRITE_OPTIONS,
        )
    return SourceAudit(profiles, smoothing)
