"""Link documents whose word shingles have a high Jaccard similarity and group them into near-duplicate classes.

The join follows BayesLSH-Lite (Satuluri and Parthasarathy 2012):

1. Documents with identical shingle sets are deduplicated into one text, represented by the smallest id.
2. Texts that agree on a band of MinHash values are assigned to the same LSH bucket.
3. Their signatures are compared a few values at a time, and a pair is pruned as soon as its posterior
   probability of reaching the threshold falls below the tolerance.
4. Only then are the texts fetched and the remaining pairs verified against their full shingle sets.

Candidate pairs are never materialised as rows. Each bucket is split into blocks of bounded size, each pair of blocks
forms a tile processed by one task, and a candidate pair is one bit in a tile member's mask. A pair is compared only in
the first band it shares. Classes are built from each member's link count and component root within a tile, so they
require no stored edge list.

A large cluster of near-duplicates would produce a quadratic number of tiles. When computing classes,
:mod:`storypulse.llm.cliques` first finds the texts in it that are guaranteed to be pairwise linked. Their link counts
are derived from the clique size, and they are compared only with texts outside the clique.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from storypulse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    mix64,
    pack_binary_column,
    run_bounds,
    slices,
    unpack_binary_column,
)
from storypulse.llm.cliques import find_cliques
from storypulse.llm.components import connected_components
from storypulse.llm.corpus import (
    DOCUMENT_KEY,
    select_texts_with_id,
    join_document_results,
)
from storypulse.llm.minhash import SIGNATURE_DTYPE, MinHashConfig
from storypulse.operators.joins import join_sparse
from storypulse.sources.scratch import Store, materialize, workspace

BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 500_000

_CHUNK_BYTES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 10


def _compute_signatures(similarity: MinHashConfig, batches: Batches) -> Columns:
    for batch in slices(batches, size=_CHUNK_BYTES):
        sets = similarity.shingle_sets(batch["text"])
        rows = np.flatnonzero([len(shingles) for shingles in sets])
        sets = [sets[row] for row in rows]
        signatures = pack_binary_column(
            similarity.signatures(sets), np.arange(len(sets) + 1) * similarity.n_values
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        sizes = [len(shingles) for shingles in sets]
        yield [
            batch["doc_id"].take(rows),
            batch["text_key"].take(rows),
            digests,
            sizes,
            signatures,
        ]


def _shared_buckets(
    texts: DataFrame, similarity: MinHashConfig, store: Store
) -> DataFrame:
    """Return one row per text and non-singleton bucket, with the bucket's text count ``n`` and total ``shingles``."""
    band_bytes = similarity.band_size * SIGNATURE_DTYPE.itemsize
    buckets = [
        xxhash64(lit(b), substring("signature", b * band_bytes + 1, band_bytes))
        for b in range(similarity.bands)
    ]
    entries = texts.select(
        *DOCUMENT_KEY, "size", posexplode(array(*buckets)).alias("band", "bucket")
    )
    bucket_sizes = store(
        entries.groupBy("bucket").agg(*_bucket_size_aggs()).filter("n > 1"),
        "shared-buckets",
    )
    return store(join_sparse(entries, bucket_sizes, ["bucket"]), "bucket-members")


def _bucket_size_aggs() -> list[Column]:
    return [count("*").alias("n"), F.sum("size").alias("shingles")]


def _block_count(n_texts: Column, n_shingles: Column, block_texts: int) -> Column:
    return least(
        ceil(greatest(n_texts / block_texts, n_shingles / BLOCK_SHINGLES)), n_texts
    )


def _with_cliques(
    entries: DataFrame, cliques: DataFrame | None, store: Store
) -> DataFrame:
    """Add each text's ``clique`` and the size and id of its bucket's ``largest`` clique. Each is null if absent."""
    if cliques is None:
        largest = lit(None).cast("struct<n: long, shingles: long, clique: long>")
        return entries.withColumns({"clique": largest.clique, "largest": largest})
    clique_sizes = (
        entries.join(cliques, "doc_id")
        .groupBy("bucket", "clique")
        .agg(*_bucket_size_aggs())
    )
    largest = clique_sizes.groupBy("bucket").agg(
        F.max(struct("n", "shingles", "clique")).alias("largest")
    )
    return entries.join(store(largest, "largest-cliques"), "bucket", "left").join(
        cliques, "doc_id", "left"
    )


def _assign_tiles(entries: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per text and tile. ``side`` is 0 if the tile pairs a block with itself, otherwise -1 or 1.

    A bucket's largest clique gets dedicated blocks, numbered after the others and never paired with each other.
    """
    clique_n, clique_shingles = [
        coalesce(col("largest")[name], lit(0)) for name in ("n", "shingles")
    ]
    clique_blocks = _block_count(clique_n, clique_shingles, block_texts)
    regular_blocks = _block_count(
        col("n") - clique_n, col("shingles") - clique_shingles, block_texts
    )
    in_clique = col("clique") == col("largest").clique
    doc_hash = xxhash64("doc_id")
    own_block = col("own")
    other_block = col("other")
    n_tiles = col("met")
    tile = xxhash64(
        "bucket", least(own_block, other_block), greatest(own_block, other_block)
    )
    return (
        entries.withColumn(
            "own",
            when(in_clique, regular_blocks + pmod(doc_hash, clique_blocks)).otherwise(
                pmod(doc_hash, regular_blocks)
            ),
        )
        .withColumn(
            "met",
            when(in_clique, regular_blocks).otherwise(regular_blocks + clique_blocks),
        )
        .withColumn("other", explode(when(n_tiles > 0, sequence(lit(0), n_tiles - 1))))
        .select(
            "doc_id",
            "clique",
            tile.alias("tile"),
            "band",
            signum(own_block - other_block).cast("int").alias("side"),
        )
    )


def _repartition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition by tile across all shuffle partitions, since a tile's byte size understates its compute cost."""
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "doc_id"
    )


def _iter_tile_chunks(
    batches: Batches, column: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by tile into chunks of complete tiles, and yield each chunk with its tiles' row slices."""

    def build_chunk(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, list[slice]]:
        rows = pa.concat_batches(parts)
        bounds = run_bounds(rows["tile"].to_numpy())
        return rows, [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]

    pending = []
    for batch in slices(batches, column, _CHUNK_BYTES):
        last_tile_start = run_bounds(batch["tile"].to_numpy())[-2]
        if last_tile_start or (pending and pending[0]["tile"][0] != batch["tile"][0]):
            yield build_chunk([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield build_chunk(pending)


def _candidate_mask(
    similarity: MinHashConfig, tile: pa.RecordBatch, signatures: np.ndarray
) -> np.ndarray:
    """Return an upper-triangular mask of the tile's pairs that share no clique or earlier band and pass pruning."""
    band, sides, sizes, cliques = tile["band"][0].as_py(), *[
        tile[key].to_numpy() for key in ("side", "size", "clique")
    ]
    size_filter = sizes[:, None] >= np.floor(similarity.threshold * sizes)
    eligible = np.triu(
        (sides[:, None] == -sides)
        & (cliques[:, None] != cliques)
        & size_filter
        & size_filter.T,
        1,
    )
    earlier_buckets = np.zeros((band, len(sizes)), np.uint64)
    for offset in range(similarity.band_size):
        earlier_buckets = mix64(
            earlier_buckets
            + signatures.T[offset : band * similarity.band_size : similarity.band_size]
        )
    for buckets in earlier_buckets:
        eligible &= buckets[:, None] != buckets

    (left, right), candidates = np.nonzero(eligible), np.zeros_like(eligible)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        pair_slice = slice(start, start + _PAIR_BATCH_SIZE)
        candidates[
            similarity.surviving(signatures, left[pair_slice], right[pair_slice])
        ] = True
    return candidates


def _prune_candidates(similarity: MinHashConfig, batches: Batches) -> Columns:
    """Yield the tile members that appear in a candidate pair, each with a bitmask of its partners among them."""
    for chunk, tiles in _iter_tile_chunks(batches, "signature"):
        signatures = unpack_binary_column(chunk["signature"], SIGNATURE_DTYPE)[
            0
        ].reshape(len(chunk), -1)
        rows, masks = [], []
        for tile in tiles:
            candidates = _candidate_mask(similarity, chunk[tile], signatures[tile])
            members = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
            rows.append(tile.start + members)
            masks += [
                mask.tobytes()
                for mask in np.packbits(candidates[members][:, members], axis=1)
            ]
        yield [
            *chunk.select(["tile", *DOCUMENT_KEY, "copies"])
            .take(np.concatenate(rows))
            .columns,
            masks,
        ]


def _exact_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair, using bitsets over the shingles found in at least two sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    entries = np.flatnonzero(doc_freqs[codes] > 1)
    entries = entries[np.argsort(codes[entries])]
    set_idx = np.repeat(np.arange(len(sets)), sizes)[entries]
    columns = (np.cumsum(doc_freqs > 1) - 1)[codes[entries]]

    intersection = np.zeros(len(left), np.int64)
    bounds = run_bounds(columns // _SHINGLE_BATCH_SIZE)
    for start, stop in zip(bounds, bounds[1:]):
        has_shingle = np.zeros((len(sets), _SHINGLE_BATCH_SIZE), bool)
        has_shingle[set_idx[start:stop], columns[start:stop] % _SHINGLE_BATCH_SIZE] = (
            True
        )
        for bits in np.packbits(has_shingle, axis=1).view(np.uint64).T:
            intersection += np.bitwise_count(bits[left] & bits[right])
    return intersection / (sizes[left] + sizes[right] - intersection)


def _component_roots(n_rows: int, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, treating ``pairs`` as edges."""
    roots = np.arange(n_rows)
    while (roots[pairs[0]] != roots[pairs[1]]).any():
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        roots = roots[roots]
    return roots


def _verify_pairs(
    similarity: MinHashConfig, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of complete tiles with the row pairs that meet the threshold and their exact similarities."""
    for chunk, tiles in _iter_tile_chunks(batches, "text"):
        sets, (masks, bounds) = similarity.shingle_sets(
            chunk["text"]
        ), unpack_binary_column(chunk["partners"], "u1")
        links, scores = [], []
        for tile in tiles:
            partners = masks[bounds[tile.start] : bounds[tile.stop]].reshape(
                tile.stop - tile.start, -1
            )
            pairs = np.stack(np.nonzero(np.unpackbits(partners, axis=1)))
            jaccard = _exact_similarities(sets[tile], *pairs)
            links.append(tile.start + pairs[:, jaccard >= similarity.threshold])
            scores.append(jaccard[jaccard >= similarity.threshold])
        yield chunk, np.hstack(links), np.concatenate(scores)


def _emit_similar_pairs(similarity: MinHashConfig, batches: Batches) -> Columns:
    for chunk, pairs, scores in _verify_pairs(similarity, batches):
        yield [*chunk["doc_id"].to_numpy()[pairs], scores]


def _count_links(similarity: MinHashConfig, batches: Batches) -> Columns:
    """Yield each linked member's id, linked document count and component root, computed within its tile."""
    for chunk, pairs, _ in _verify_pairs(similarity, batches):
        ids = chunk["doc_id"].to_numpy()
        copies = chunk["copies"].to_numpy()
        link_counts = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(chunk)
        ).astype(np.int64)
        rows = np.flatnonzero(link_counts)
        yield [
            ids[rows],
            link_counts[rows],
            ids[_component_roots(len(chunk), pairs)[rows]],
        ]


@dataclass(frozen=True)
class JaccardJoin:
    """The materialised signatures and buckets from :func:`jaccard_join`, used to compute pairs or classes."""

    similarity: MinHashConfig
    block_texts: int
    corpus: DataFrame
    sketches: DataFrame
    texts: DataFrame
    entries: DataFrame
    store: Store

    def membership(self) -> DataFrame:
        """Map each document to its ``representative``, the smallest id among the ``copies`` with identical shingles."""
        texts = self.texts.select(
            "digest", col("doc_id").alias("representative"), "copies"
        )
        return (
            self.sketches.select("doc_id", "digest")
            .join(texts, "digest")
            .drop("digest")
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of representatives once, as ``doc_id``, a larger ``other_id`` and ``similarity``."""
        emit_pairs = partial(_emit_similar_pairs, self.similarity)
        return map_batches(
            self._candidate_tiles(),
            emit_pairs,
            "doc_id long, other_id long, similarity double",
        )

    def classes(self) -> DataFrame:
        """Return ``class_id`` and ``n_links`` for each document with at least one link."""
        cliques = self._cliques()
        count_links = partial(_count_links, self.similarity)
        links = map_batches(
            self._candidate_tiles(cliques),
            count_links,
            "doc_id long, linked long, root long",
        )
        if cliques is not None:
            links = links.unionByName(cliques.withColumnRenamed("clique", "root"))
        links = self.store(links, "links")
        roots = connected_components(links.select("doc_id", "root"), self.store).toDF(
            "doc_id", "root"
        )
        link_counts = (
            links.groupBy("doc_id")
            .agg(F.sum("linked").alias("linked"))
            .join(roots, "doc_id", "left")
        )
        n_links = (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links")
        class_id = coalesce("root", "doc_id").alias("class_id")
        text_classes = (
            self.texts.join(link_counts, "doc_id", "left")
            .select("digest", class_id, n_links)
            .filter("n_links > 0")
        )
        # With both sides materialised, Spark can split the skewed join partition of a heavily duplicated text.
        return self.sketches.join(
            self.store(text_classes, "text-classes"), "digest"
        ).select("doc_id", "class_id", "n_links")

    def _cliques(self) -> DataFrame | None:
        """Return each text's ``clique`` (its smallest id) and ``linked`` count within it, or None if no bucket is oversized."""
        oversized = self.entries.filter(
            _block_count(col("n"), col("shingles"), self.block_texts) > 1
        )
        if oversized.isEmpty():
            return None
        cliques = find_cliques(self.corpus, oversized, self.similarity, self.store)
        members = cliques.join(self.texts.select("doc_id", "copies"), "doc_id")
        totals = members.groupBy("clique").agg(
            F.min("doc_id").alias("least"), F.sum("copies").alias("total")
        )
        link_count = (col("total") - col("copies")).alias("linked")
        with_totals = members.join(self.store(totals, "clique-sizes"), "clique")
        return self.store(
            with_totals.select("doc_id", col("least").alias("clique"), link_count),
            "clique-links",
        )

    def _candidate_tiles(self, cliques: DataFrame | None = None) -> DataFrame:
        """Return the tile members that remain after pruning, with their texts. Pairs within a clique are excluded."""
        members = (
            _assign_tiles(
                _with_cliques(self.entries, cliques, self.store), self.block_texts
            )
            .withColumn("clique", coalesce("clique", "doc_id"))
            .join(
                self.texts.select(*DOCUMENT_KEY, "size", "copies", "signature"),
                "doc_id",
            )
        )
        schema = "tile long, doc_id long, text_key int, copies long, partners binary"
        candidates = self.store(
            map_batches(
                _repartition_by_tile(members),
                partial(_prune_candidates, self.similarity),
                schema,
            ),
            "candidates",
        )
        candidate_keys = self.store(
            candidates.select(*DOCUMENT_KEY).distinct(), "wanted-texts"
        )
        candidate_texts = join_sparse(
            self.corpus, candidate_keys, DOCUMENT_KEY
        ).distinct()
        return _repartition_by_tile(candidates.join(candidate_texts, DOCUMENT_KEY))


def jaccard_join(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_texts: int = BLOCK_TEXTS,
    store: Store = materialize,
) -> JaccardJoin:
    """Self-join the documents that have an id and at least one word, in blocks of about ``block_texts`` texts."""
    corpus = select_texts_with_id(docs)
    signatures = map_batches(
        corpus,
        partial(_compute_signatures, similarity),
        "doc_id long, text_key int, digest binary, size long, signature binary",
    )
    first_row = F.min(struct(*signatures.columns)).alias("first")
    sketches = store(
        signatures.groupBy("doc_id").agg(first_row).select("first.*"), "signatures"
    )
    deduplicated = (
        sketches.groupBy("digest")
        .agg(first_row, count("*").alias("copies"))
        .select("first.*", "copies")
    )
    texts = store(deduplicated, "distinct-signatures")
    entries = _shared_buckets(texts, similarity, store)
    return JaccardJoin(similarity, block_texts, corpus, sketches, texts, entries, store)


def with_duplicate_classes(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other documents that meet the similarity threshold.

    A class is a connected component of the link graph, identified by its smallest ``doc_id``. The threshold is
    inclusive. A null or blank text forms a singleton class. A text shorter than one shingle links only to identical
    texts. Rows with the same id are treated as one document, represented by one of their texts. A row with a null id
    has no links and a null class. Empty input produces empty output.
    """

    def build_result(match: Column) -> Column:
        class_id = coalesce(match.class_id, col("doc_id").cast("long"))
        return struct(
            class_id.alias("class_id"), coalesce(match.n_links, lit(0)).alias("n_links")
        )

    with workspace(docs.sparkSession, "jaccard-join") as store:
        classes = materialize(
            jaccard_join(docs, similarity, block_texts, store).classes(), "classes"
        )
    return join_document_results(docs, classes, build_result)
