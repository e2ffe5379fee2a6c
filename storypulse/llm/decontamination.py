"""Detect copied, partially quoted or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into passages and encoded as TF-IDF vectors over the rarest words of each benchmark
passage. A distributed randomised SVD of all passages, with corpus and benchmark weighted equally, produces one
low-dimensional latent space for the whole benchmark. An inverted index of the rare words maps each corpus window to
the benchmark passages it could match. These pairs are compared in the latent space, and those with a high cosine
similarity go through the longest-common-subsequence and answer checks in :mod:`storypulse.llm.leak_checks`.

The raw texts are read once; four further passes read them as integer term ids. Words are hashed and the feature
dimension is capped, so the space stays bounded regardless of benchmark size. If the benchmark is too large for a
single broadcast, only the last pass is repeated, which does not affect the results.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    Words,
    bounds_from_sizes,
    map_batches,
    pack_binary_column,
    concat_ranges,
    run_bounds,
    slices,
    unpack_binary_column,
)
from storypulse.llm.corpus import (
    COMPACT_WRITE_OPTIONS,
    DOCUMENT_KEY,
    select_keyed_texts,
    document_text,
    join_document_results,
)
from storypulse.llm.latent_space import (
    SparseRows,
    distributed_gram_times,
    right_singular_vectors,
)
from storypulse.llm.leak_checks import LeakCriteria, BenchmarkItem
from storypulse.operators.reshape import union_all
from storypulse.sources.scratch import Store, materialize, workspace

PASSAGE_WORDS = 32
QUERY_WORDS = 16

# Words are hashed into _WORD_SLOTS slots; feature hashing then maps their term ids to at most _MAX_COLUMNS columns.
_WORD_SLOTS = 1 << 24
_MAX_COLUMNS = 1 << 14

_TERM_DTYPE = "<u4"
_SLICE_BYTES = 1 << 19
_PAIR_BATCH_SIZE = 1 << 14
_LEAKS_SCHEMA = "doc_id long, text_key int, item_id long, lcs_share double, quoted_words int, answer_found boolean, cosine double"
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0x20 for byte in range(256)
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    A document window is compared with a benchmark passage if it contains at least ``probe_share`` of the rarer half of
    that passage's terms. It becomes a candidate if its cosine similarity is at least ``cosine_share`` of what it would
    score with an exact copy of the passage, so unrelated words around a leak do not hide it. ``rank`` is the dimension
    of the latent space, and ``block_words`` is the approximate maximum number of benchmark words per broadcast.
    """

    rank: int = 256
    probe_share: float = 0.25
    cosine_share: float = 0.4
    block_words: int = 4_000_000


def _normalise_words(texts: pa.Array) -> Words:
    """Lowercase the texts and tokenise on whitespace and on ASCII, Latin-1 and general punctuation."""
    content, bounds = unpack_binary_column(pc.utf8_lower(texts), "u1")
    content = np.frombuffer(
        bytearray(content).translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    latin = np.flatnonzero(content == 0xC2)
    general = np.flatnonzero(content == 0xE2)
    content[latin[:, None] + np.arange(2)] = content[
        general[content[general + 1] == 0x80, None] + np.arange(3)
    ] = 0x20
    return Words.of(pack_binary_column(content, bounds).view(pa.string()))


def _hash_words_to_slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of each distinct word, and each token's index into that array."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.int64,
    )
    return hashes % _WORD_SLOTS, encoded.indices.to_numpy()


def _emit_used_slots(batches: Batches) -> Columns:
    for batch in slices(batches):
        yield [_hash_words_to_slots(_normalise_words(batch["text"]))[0]]


def _encode_words(used_slots: Broadcast, batches: Batches) -> Columns:
    """Encode each word of ``text`` as the 1-based index of its slot in ``used_slots``, or 0 if out of vocabulary."""
    for batch in slices(batches):
        words = _normalise_words(batch["text"])
        slots, codes = _hash_words_to_slots(words)
        positions = np.searchsorted(used_slots.value, slots)
        terms = (
            (positions + 1) * (used_slots.value.take(positions, mode="clip") == slots)
        ).astype(_TERM_DTYPE)
        yield [
            *batch.drop_columns("text").columns,
            pack_binary_column(terms[codes], words.bounds),
        ]


def _distinct_ids(ids_df: DataFrame) -> np.ndarray:
    """Collect the sorted distinct values of a slot or term id column. There are at most ``_WORD_SLOTS`` of them."""
    return np.sort(ids_df.distinct().toArrow()[0].to_numpy()).astype(np.int32)


@dataclass(frozen=True)
class _Passages:
    """Slices of ``terms``, each described by the index of its source text, its offset in that text and its length."""

    terms: np.ndarray
    text_bounds: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_documents(cls, batch: pa.RecordBatch) -> "_Passages":
        """Split documents into consecutive, non-overlapping passages."""
        terms, bounds = unpack_binary_column(batch["terms"], _TERM_DTYPE)
        counts = -(-np.diff(bounds) // PASSAGE_WORDS)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        offsets = concat_ranges(0, counts) * PASSAGE_WORDS
        return cls(
            terms,
            bounds,
            text_idx,
            offsets,
            np.minimum(np.diff(bounds)[text_idx] - offsets, PASSAGE_WORDS),
        )

    @classmethod
    def of_items(cls, batch: pa.RecordBatch) -> "_Passages":
        """Split items into shorter passages with 50% overlap, so that any quotation covers most of one passage."""
        terms, bounds = unpack_binary_column(batch["terms"], _TERM_DTYPE)
        sizes = np.minimum(np.diff(bounds), QUERY_WORDS)
        stride = QUERY_WORDS // 2
        last_offsets = np.diff(bounds) - sizes
        counts = (sizes > 0) - (-last_offsets // stride)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        return cls(
            terms,
            bounds,
            text_idx,
            np.minimum(concat_ranges(0, counts) * stride, last_offsets[text_idx]),
            sizes[text_idx],
        )

    def weighted(self, weights: np.ndarray) -> SparseRows:
        """Build one sparse row per passage with the weight of each distinct term. Zero weights are omitted."""
        terms = self.terms[
            concat_ranges(self.text_bounds[self.owners] + self.offsets, self.sizes)
        ]
        nonzero = np.flatnonzero(weights[terms] > 0)
        entries = np.sort(
            np.repeat(np.arange(len(self.sizes)), self.sizes)[nonzero] * len(weights)
            + terms[nonzero]
        )
        rows, columns = np.divmod(entries[run_bounds(entries)[:-1]], len(weights))
        return SparseRows(len(self.sizes), rows, columns, weights[columns])

    def rarer_halves(self, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of passage index and term id for the rarer half of each passage's distinct terms."""
        vectors = self.weighted(idf)
        by_rarity = np.lexsort([-vectors.values, vectors.rows])
        term_counts = np.bincount(vectors.rows)
        selected = by_rarity[
            concat_ranges(bounds_from_sizes(term_counts)[:-1], (term_counts + 1) // 2)
        ]
        return vectors.rows[selected], vectors.columns[selected]


def _iter_passages(batches: Batches) -> Iterator[_Passages]:
    """Yield the passages of encoded documents or benchmark items. Items are identified by their ``answer`` column."""
    for batch in slices(batches, "terms", _SLICE_BYTES):
        yield (
            _Passages.of_items(batch)
            if "answer" in batch.column_names
            else _Passages.of_documents(batch)
        )


def _apply_feature_hashing(vectors: SparseRows) -> SparseRows:
    """Map terms to ``_MAX_COLUMNS`` columns, alternating signs so that collisions do not inflate similarity."""
    wraps, columns = np.divmod(vectors.columns, _MAX_COLUMNS)
    return replace(
        vectors,
        columns=columns,
        values=np.where(wraps % 2, -vectors.values, vectors.values),
    )


def _passage_frequencies(encoded_df: DataFrame, n_terms: int) -> np.ndarray:
    """Count the passages containing each term. Term 0 is unused by vectors and stores the total passage count."""

    def count_terms(batches: Batches) -> Columns:
        counts = np.zeros(n_terms, np.int64)
        term_ids = np.arange(n_terms)
        for vectors in (
            passages.weighted(term_ids) for passages in _iter_passages(batches)
        ):
            np.add.at(counts, vectors.columns, 1)
            counts[0] += vectors.n_rows
        yield [np.flatnonzero(counts), counts[counts > 0]]

    totals = (
        map_batches(encoded_df, count_terms, "term long, n long")
        .groupBy("term")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_terms)


@dataclass(frozen=True)
class _Space:
    """A fitted latent space: per-term ``idf`` and ``weights``, the maximum possible IDF, and the basis ``directions``."""

    idf: np.ndarray
    highest_idf: float
    weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, items: DataFrame, n_terms: int, rank: int
    ) -> "_Space":
        """Compute IDF weights and a truncated SVD over all document and benchmark passages."""
        dfs = documents.select("terms"), items
        counts = [_passage_frequencies(df, n_terms) for df in dfs]
        idf = np.log1p(sum(counts)[0] / np.maximum(sum(counts), 1)).astype(np.float32)
        rare_terms = map_batches(
            items,
            lambda batches: ([p.rarer_halves(idf)[1]] for p in _iter_passages(batches)),
            "term long",
        )
        weights = idf * np.isin(np.arange(n_terms), _distinct_ids(rare_terms))

        def read_rows(batches: Batches) -> Iterator[SparseRows]:
            return (
                _apply_feature_hashing(passages.weighted(weights).unit_length())
                for passages in _iter_passages(batches)
            )

        def gram_times(directions: np.ndarray) -> np.ndarray:
            products = (distributed_gram_times(df, read_rows, directions) for df in dfs)
            return sum(
                product / max(int(frequencies[0]), 1)
                for product, frequencies in zip(products, counts)
            )

        directions = right_singular_vectors(
            gram_times, min(n_terms, _MAX_COLUMNS), rank
        )
        return cls(idf, math.log1p(sum(counts)[0]), weights, directions)

    def project(self, vectors: SparseRows, row_indices: np.ndarray) -> np.ndarray:
        """Project the selected rows into the latent space. The entries of ``vectors`` must be sorted by row."""
        unique_rows, inverse = np.unique_inverse(row_indices)
        starts, ends = np.searchsorted(vectors.rows, [unique_rows, unique_rows + 1])
        entries = concat_ranges(starts, ends - starts)
        rows = np.arange(len(unique_rows)).repeat(ends - starts)
        selected = SparseRows(
            len(unique_rows), rows, vectors.columns[entries], vectors.values[entries]
        )
        return _apply_feature_hashing(selected).times(self.directions)[inverse]


class _BenchmarkIndex:
    """An inverted index from rare terms to passages for one block of the benchmark."""

    def __init__(self, block: pa.RecordBatch, space: _Space):
        self.item_ids = block["item_id"]
        self.answer_words = _normalise_words(block["answer"]).counts
        self.queries = _Passages.of_items(block)
        self.space = space
        self.vectors = self.queries.weighted(space.weights)
        passage_idx, terms = self.queries.rarer_halves(space.idf)
        self.listings = np.bincount(passage_idx)
        self.postings = passage_idx[np.argsort(terms)].astype(np.int32)
        self.posting_bounds = bounds_from_sizes(
            np.bincount(terms, minlength=len(space.idf))
        )

    def item(self, item_idx: int) -> BenchmarkItem:
        """Build the :class:`BenchmarkItem` at the given position in the block."""
        terms = self.queries.terms[
            slice(*self.queries.text_bounds[item_idx : item_idx + 2])
        ].tolist()
        return BenchmarkItem(
            terms,
            int(self.answer_words[item_idx]),
            dict(zip(terms, self.space.idf[terms].tolist())),
        )

    def too_common(self, criteria: LeakCriteria) -> list[int | None]:
        """Return the ids of items whose total IDF is so low that even a full match could occur by chance."""
        bounds = self.queries.text_bounds
        item_idx = np.arange(len(self.item_ids))
        vectors = _Passages(
            self.queries.terms, bounds, item_idx, 0 * item_idx, np.diff(bounds)
        ).weighted(self.space.idf)
        total_idf = np.bincount(vectors.rows, vectors.values, len(item_idx))
        return self.item_ids.filter(
            total_idf < self.space.highest_idf + criteria.rarity_margin
        ).to_pylist()

    def _probe(
        self, windows: SparseRows, probe_share: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (document window, benchmark passage) pairs that share enough rare terms."""
        starts = self.posting_bounds[windows.columns]
        ends = self.posting_bounds[windows.columns + 1]
        row_bounds = run_bounds(windows.rows)
        chunk_bounds = row_bounds[
            run_bounds(
                bounds_from_sizes(ends - starts)[row_bounds[:-1]]
                // (64 * _PAIR_BATCH_SIZE)
            )
        ]
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
            sizes = ends[chunk] - starts[chunk]
            pair_keys = (
                windows.rows[chunk].repeat(sizes) * len(self.listings)
                + self.postings[concat_ranges(starts[chunk], sizes)]
            )
            pairs, shared_counts = np.unique_counts(pair_keys)
            pairs = pairs[
                shared_counts >= probe_share * self.listings[pairs % len(self.listings)]
            ]
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                yield np.divmod(
                    pairs[start : start + _PAIR_BATCH_SIZE], len(self.listings)
                )

    def candidates(
        self, passages: _Passages, retrieval: RetrievalConfig
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage index, item index, cosine) per candidate. Each window spans a passage and the next one."""
        remaining = np.diff(passages.text_bounds)[passages.owners] - passages.offsets
        windows = replace(
            passages, sizes=np.minimum(remaining, 2 * PASSAGE_WORDS)
        ).weighted(self.space.weights)
        for rows, queries in self._probe(windows, retrieval.probe_share):
            window_vecs = self.space.project(windows, rows)
            query_vecs = self.space.project(self.vectors, queries)
            dot_products = np.vecdot(window_vecs, query_vecs)
            query_sq_norms = np.vecdot(query_vecs, query_vecs)
            hits = np.flatnonzero(
                dot_products > retrieval.cosine_share * query_sq_norms
            )
            cosines = dot_products[hits] / np.sqrt(
                np.vecdot(window_vecs[hits], window_vecs[hits]) * query_sq_norms[hits]
            )
            yield from zip(
                rows[hits].tolist(),
                self.queries.owners[queries[hits]].tolist(),
                cosines.tolist(),
            )

    def leaks(
        self, passages: _Passages, retrieval: RetrievalConfig, criteria: LeakCriteria
    ) -> dict[tuple[int, int], tuple]:
        """Return the strongest evidence and its cosine for each (document, item) pair that passes the leak checks."""
        cosines = defaultdict(float)
        leaks = defaultdict(tuple)
        get_item = cache(self.item)
        for passage_idx, item_idx, cosine in self.candidates(passages, retrieval):
            cosines[passage_idx, item_idx] = max(cosines[passage_idx, item_idx], cosine)
        for (passage_idx, item_idx), cosine in cosines.items():
            row = passages.owners[passage_idx]
            offset = passages.offsets[passage_idx]
            item = get_item(item_idx)
            doc_terms = passages.terms[
                passages.text_bounds[row] : passages.text_bounds[row + 1]
            ]
            margin = int(criteria.stretch * len(item.terms))
            context = doc_terms[
                max(offset - margin, 0) : offset + 2 * PASSAGE_WORDS + margin
            ]
            if evidence := item.leak_in(
                context.tolist(), criteria, self.space.highest_idf
            ):
                leaks[row, item_idx] = max(leaks[row, item_idx], (*evidence, cosine))
        return leaks


def _search(
    index: Broadcast,
    retrieval: RetrievalConfig,
    criteria: LeakCriteria,
    batches: Batches,
) -> Columns:
    for batch in slices(batches, "terms", _SLICE_BYTES):
        if leaks := index.value.leaks(
            _Passages.of_documents(batch), retrieval, criteria
        ):
            rows, item_indices = map(list, zip(*leaks))
            key_columns = batch.select(DOCUMENT_KEY).take(rows).columns
            yield [
                *key_columns,
                index.value.item_ids.take(item_indices),
                *zip(*leaks.values()),
            ]


def _search_blocks(
    documents: DataFrame,
    items: DataFrame,
    space: _Space,
    retrieval: RetrievalConfig,
    criteria: LeakCriteria,
) -> Iterator[DataFrame]:
    (total_bytes,) = items.agg(F.sum(length("terms"))).first()
    n_blocks = math.ceil(
        total_bytes / np.dtype(_TERM_DTYPE).itemsize / retrieval.block_words
    )
    for block_idx in range(n_blocks):
        rows = items.filter(
            pmod(xxhash64("item_id", "terms"), lit(n_blocks)) == block_idx
        ).toArrow()
        if len(rows):
            index = _BenchmarkIndex(*rows.combine_chunks().to_batches(), space)
            if skipped := index.too_common(criteria):
                _log.warning(
                    "%d benchmark items are too short or common to judge: %s",
                    len(skipped),
                    skipped[:20],
                )
            index_bc = documents.sparkSession.sparkContext.broadcast(index)
            yield materialize(
                map_batches(
                    documents,
                    partial(_search, index_bc, retrieval, criteria),
                    _LEAKS_SCHEMA,
                ),
                "leaks",
            )
            index_bc.destroy()


def _encode_texts(texts: DataFrame, used_slots: Broadcast, store: Store) -> DataFrame:
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes),
            "terms binary",
        ]
    )
    return store(
        map_batches(texts, partial(_encode_words, used_slots), schema),
        "terms",
        **COMPACT_WRITE_OPTIONS,
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Return one row per document and leaked item, with the document key, ``item_id``, evidence fields and ``cosine``.

    ``benchmark`` must have ``item_id`` and ``text`` columns and may have ``answer``. Case and punctuation are ignored.
    Items too short or too common to distinguish from chance matches are never reported as leaks and are logged in a
    warning. Duplicate rows in either input are reported once.
    """
    spark = docs.sparkSession
    answer = (
        coalesce(col("answer").cast("string"), lit(""))
        if "answer" in benchmark.columns
        else lit("")
    )
    text = concat_ws(" ", document_text(), answer)
    items = benchmark.select(
        col("item_id").cast("long"), answer.alias("answer"), text.alias("text")
    )
    slots = _distinct_ids(map_batches(items, _emit_used_slots, "slot long"))
    if not len(slots):
        return spark.createDataFrame([], _LEAKS_SCHEMA)
    with workspace(spark, "decontamination") as store:
        encode = partial(
            _encode_texts, used_slots=spark.sparkContext.broadcast(slots), store=store
        )
        documents, items = encode(select_keyed_texts(docs)), encode(items.distinct())
        space = _Space.fit(documents, items, len(slots) + 1, retrieval.rank)
        return union_all(
            list(_search_blocks(documents, items, space, retrieval, criteria))
        ).distinct()


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Add ``contaminated``, ``leaked_items`` (sorted item ids) and ``lcs_share`` (the maximum over them, or 0).

    Full texts are searched, as in :func:`find_leaks`. Null and empty texts are never flagged, and an empty benchmark
    flags nothing. Duplicate rows and rows with a null id are searched normally. Empty input produces empty output.
    """

    def build_result(match: Column) -> Column:
        return struct(
            match.isNotNull().alias("contaminated"),
            coalesce(match.leaked, array()).alias("leaked_items"),
            coalesce(match.share, lit(0.0)).alias("lcs_share"),
        )

    leaks_by_doc = find_leaks(docs, benchmark, retrieval, criteria).groupBy(
        *DOCUMENT_KEY
    )
    summary = leaks_by_doc.agg(
        sort_array(collect_set("item_id")).alias("leaked"),
        F.max("lcs_share").alias("share"),
    )
    return join_document_results(docs, summary, build_result)
