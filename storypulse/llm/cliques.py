"""Find cliques of texts guaranteed to meet a pairwise Jaccard threshold, without pairwise comparisons.

Take any set of ``size`` shingles as a centroid, and suppose a text is missing ``m`` of them and has ``e`` extra. Two
such texts have an intersection of at least ``size - m1 - m2`` and a union of at most ``size + e1 + e2``. They meet
the threshold ``t`` if each satisfies ``m + t * e <= (1 - t) * size / 2``, which can be checked per text.

A group's centroid is the set of shingles found in a majority of a small sample of its members. It only affects how
many comparisons are skipped: every text is checked exactly and in full, and texts outside a clique are joined as usual.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, min_by, pmod, struct, xxhash64

from storypulse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slices,
    unpack_binary_column,
)
from storypulse.llm.corpus import DOCUMENT_KEY
from storypulse.llm.minhash import MinHashConfig
from storypulse.operators.joins import join_sparse
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store

_CENTROID_SAMPLE_SIZE = 15
_CHUNK_BYTES = 1 << 20
_SHINGLE_TYPE = np.dtype(np.uint64)

# Prevents floating-point rounding from accepting a text just outside the bound.
_ROUNDING_MARGIN = 1 - 1e-9


def _assign_leaders(hot_buckets: DataFrame, store: Store) -> DataFrame:
    """Assign each text to the most central text in its buckets, so a group spanning many buckets shares one leader."""
    centrality = hot_buckets.groupBy("doc_id").agg(F.sum("n").alias("centrality"))
    candidate = F.max(struct("centrality", "doc_id")).alias("candidate")
    bucket_leaders = store(
        hot_buckets.join(centrality, "doc_id").groupBy("bucket").agg(candidate),
        "bucket-leaders",
    )
    return (
        hot_buckets.join(bucket_leaders, "bucket")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("candidate").doc_id.alias("clique"))
    )


def _compute_centroids(similarity: MinHashConfig, batches: Batches) -> Columns:
    for batch in batches:
        for clique, sample in zip(batch["clique"].to_pylist(), batch["voters"]):
            shingles, counts = np.unique(
                np.concatenate(similarity.shingle_sets(sample.values)),
                return_counts=True,
            )
            yield [[clique], [shingles[2 * counts > len(sample)].tobytes()]]


def is_near_centroid(
    shingles: np.ndarray, centroid: np.ndarray, threshold: float
) -> bool:
    """Return whether a shingle set is within the centroid's bound. Any two such sets meet the Jaccard threshold."""
    num_common = len(np.intersect1d(shingles, centroid, assume_unique=True))
    num_missing = len(centroid) - num_common
    num_extra = len(shingles) - num_common
    return (
        num_missing + threshold * num_extra
        <= (1 - threshold) * len(centroid) / 2 * _ROUNDING_MARGIN
    )


def _filter_clique_members(similarity: MinHashConfig, batches: Batches) -> Columns:
    for batch in slices(batches, size=_CHUNK_BYTES):
        centroids, bounds = unpack_binary_column(batch["centre"], _SHINGLE_TYPE)
        is_member = [
            is_near_centroid(shingles, centroids[start:stop], similarity.threshold)
            for shingles, start, stop in zip(
                similarity.shingle_sets(batch["text"]), bounds, bounds[1:]
            )
        ]
        yield batch.select(["doc_id", "clique"]).take(np.flatnonzero(is_member)).columns


def find_cliques(
    corpus: DataFrame, hot_buckets: DataFrame, similarity: MinHashConfig, store: Store
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for each text that belongs to a clique. Cliques are disjoint.

    ``hot_buckets`` has one row per text per oversized ``bucket``, with the bucket's text count in ``n``.
    """
    with_leaders = join_sparse(
        corpus, store(_assign_leaders(hot_buckets, store), "leaders"), DOCUMENT_KEY
    )
    candidates = store(
        with_leaders.repartition(
            shuffle_partition_count(corpus.sparkSession), "doc_id"
        ).distinct(),
        "crowd-texts",
    )
    sample_slot = pmod(xxhash64("doc_id"), lit(_CENTROID_SAMPLE_SIZE))
    sampled_texts = candidates.groupBy("clique", sample_slot).agg(
        min_by("text", "doc_id").alias("text")
    )
    samples = sampled_texts.groupBy("clique").agg(collect_list("text").alias("voters"))
    centroids = store(
        map_batches(
            samples,
            partial(_compute_centroids, similarity),
            "clique long, centre binary",
        ),
        "centres",
    )
    members = map_batches(
        candidates.join(centroids, "clique"),
        partial(_filter_clique_members, similarity),
        "doc_id long, clique long",
    )
    return store(members, "cliques")
