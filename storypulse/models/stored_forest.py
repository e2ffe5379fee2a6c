"""Join-based scoring for forests that are as large as their training data.

Subtrees are stored in a table keyed by part ID (the ``lot`` column) and are never collected to the driver. A small
index of the trees' top splits routes each row to its parts. Rows are cogrouped with those parts and their partial
scores are summed, so the cost scales with data size plus model size rather than their product. A row may reach one
part per tree, so large inputs are scored against batches of trees, with only one batch's row copies on disk at a time.
"""

import hashlib
import threading
from collections import OrderedDict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    xxhash64,
)

from storypulse.models.estimators import (
    TreeEnsemble,
    as_lists,
    as_matrix,
    normalize_gains,
    pack_arrays,
    unpack_arrays,
)
from storypulse.models.trees import find_leaves_columnwise
from storypulse.operators.reshape import union_all
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import checkpoint, materialize, workspace

# A forest part can be several megabytes, so the Parquet writer must check the row group size after every row.
PART_OPTIONS = {
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

# An index has one node per few tens of thousands of rows in each tree. Larger indexes are applied in chunks.
MAX_INDEX_NODES = 2_000_000

# Skew threshold: a part whose rows hold more feature and score values than this is replicated and its rows are salted.
VALUES_PER_GROUP = 8_000_000

# Maximum feature and score values shuffled per core in one batch, unless a single tree group needs more.
VALUES_PER_CORE = 50_000_000

MAX_CACHED_FORESTS = 4
_BYTES_PER_CACHED_PARTITION = 128 * 1024 * 1024

_forest_cache: OrderedDict[tuple[str, str], DataFrame] = OrderedDict()
_batched_scoring_lock = threading.Lock()


def _pack_part(part: TreeEnsemble) -> bytes:
    """Serialize internal-node splits and leaf values only, dictionary-encoding the thresholds and values."""

    def dictionary_encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
        distinct, codes = np.unique_inverse(values)
        return {
            name: distinct,
            f"{name}_codes": codes.astype(np.min_scalar_type(len(distinct))),
        }

    is_internal = part.left != np.arange(len(part.left))
    routing_arrays = {
        "feature": part.feature[is_internal].astype(
            np.min_scalar_type(len(part.input_gain))
        )
    }
    routing_arrays |= {
        "inner": np.packbits(is_internal),
        "steps": np.diff(part.left[is_internal], prepend=np.int32(0)),
    }
    routing_arrays |= dictionary_encode("cuts", part.cut[is_internal])
    return pack_arrays(
        output=part.output,
        **routing_arrays,
        **dictionary_encode("values", part.value[~is_internal]),
    )


def unpack_part(packed: bytes) -> TreeEnsemble:
    """Deserialize the trees in one row of the parts table. Gains are not restored."""
    arrays = unpack_arrays(packed)
    num_nodes = len(arrays["output"])
    leaf_values = arrays["values"][arrays["values_codes"]]
    is_internal = np.unpackbits(arrays["inner"], count=num_nodes).view(bool)
    feature = np.zeros(num_nodes, np.int16)
    cut = np.full(num_nodes, np.inf)
    left = np.arange(num_nodes)
    feature[is_internal], left[is_internal] = (
        arrays["feature"],
        arrays["steps"].cumsum(),
    )
    cut[is_internal] = arrays["cuts"][arrays["cuts_codes"]]
    node_values = np.zeros((num_nodes, leaf_values.shape[1]), np.float32)
    node_values[~is_internal] = leaf_values
    return TreeEnsemble(arrays["output"], feature, cut, left, node_values, np.zeros(0))


def _to_part_row(keyed: tuple[int, TreeEnsemble]) -> tuple:
    part_id, part = keyed
    packed = _pack_part(part)
    return (
        part_id,
        hashlib.sha256(packed).hexdigest(),
        len(packed),
        part.input_gain.tolist(),
        packed,
    )


def store_parts(ensembles: RDD) -> DataFrame:
    """Write an RDD of (part ID, ensemble) pairs to shared storage directly from the executors."""
    schema = "lot int, digest string, size long, input_gain array<double>, trees binary"
    parts_df = SparkSession.active().createDataFrame(
        ensembles.map(_to_part_row), schema, verifySchema=False
    )
    return materialize(parts_df, "forest", **PART_OPTIONS)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. With few duplicates, this is faster than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _find_part_ids(
    index: TreeEnsemble, matrix: np.ndarray, variants: np.ndarray | None
) -> pa.Array:
    """Return the sorted part IDs that each row reaches. Without variants there is one per tree, found column-wise."""
    if variants is not None:
        pair_chunks = [
            _sorted_unique(row_ids << 32 | part_ids)
            for row_ids, part_ids in index.look_up(matrix, variants)
        ]
        row_part_pairs = _sorted_unique(np.concatenate(pair_chunks))
        offsets = np.searchsorted(row_part_pairs >> 32, np.arange(len(matrix) + 1))
        return pa.ListArray.from_arrays(offsets, row_part_pairs.astype(np.int32))
    columns = np.ascontiguousarray(matrix.T, float)
    roots = np.flatnonzero(index.output >= 0)
    part_ids = np.array(
        [
            index.value.take(find_leaves_columnwise(index, columns, root))
            for root in roots
        ]
    ).T.copy()
    part_ids.sort()
    is_first = np.diff(part_ids, prepend=np.int32(-1)) > 0
    return pa.ListArray.from_arrays(
        np.append(0, is_first.sum(axis=1).cumsum()), part_ids[is_first]
    )


def _part_ids_column(
    index: TreeEnsemble, features_col: str, variants: np.ndarray | None
) -> Column:
    broadcast_index = index.shared

    @arrow_udf("array<int>")
    def part_ids_udf(vectors: pa.Array) -> pa.Array:
        return _find_part_ids(broadcast_index.value, as_matrix(vectors), variants)

    return part_ids_udf(features_col)


def _with_part_ids(
    vectors_df: DataFrame, index: TreeEnsemble, variants: np.ndarray | None
) -> DataFrame:
    return vectors_df.withColumn("_lots", _part_ids_column(index, "inputs", variants))


def _score_part(
    variants: np.ndarray | None, rows: pa.Table, parts: pa.Table
) -> pa.Table:
    """Compute the partial scores from one part's subtrees for the rows routed to it."""
    if not (len(rows) and len(parts)):
        return pa.table(
            {"_row": pa.array([], pa.int64()), "scores": as_lists(np.zeros((0, 1)))}
        )
    matrix = as_matrix(rows["inputs"].combine_chunks())
    ensembles = (unpack_part(part.as_py()) for part in parts["trees"])
    if variants is None:
        scores = next(ensembles).predict(matrix)
        columns = np.ascontiguousarray(matrix.T)
        for ensemble in ensembles:
            ensemble.add_scores(scores, matrix, columns)
    else:
        scores = sum(ensemble.predict(matrix, variants) for ensemble in ensembles)
    return pa.table({"_row": rows["_row"], "scores": as_lists(scores)})


def _sum_scores_by_row(scores_df: DataFrame, num_scores: int) -> DataFrame:
    sums = expr(f"array({', '.join(f'sum(scores[{i}])' for i in range(num_scores))})")
    return scores_df.groupBy("_row").agg(sums.alias("scores"))


@dataclass(frozen=True)
class StoredForest:
    """A forest averaging ``voters`` trees of ``outputs`` scores each, stored as a ``parts`` table with ``indexes``."""

    parts: DataFrame
    indexes: Sequence[TreeEnsemble]
    outputs: int
    voters: int

    @classmethod
    def of(
        cls,
        parts_df: DataFrame,
        indexes: Sequence[TreeEnsemble],
        num_outputs: int,
        num_trees: int,
    ) -> "StoredForest":
        """Create a forest, merging its tree groups' indexes into as few broadcastable chunks as possible."""
        chunk_ids = np.cumsum([len(index.left) for index in indexes]) // MAX_INDEX_NODES
        chunks = groupby(zip(chunk_ids, indexes), itemgetter(0))
        return cls(
            parts_df,
            [TreeEnsemble.joined(index for _, index in chunk) for _, chunk in chunks],
            num_outputs,
            int(num_trees),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        """Serialize everything except the parts table to arrays for saving."""
        packed_indexes = [
            np.frombuffer(pack_arrays(**index.arrays()), np.uint8)
            for index in self.indexes
        ]
        sizes = np.array([len(packed_indexes), self.outputs, self.voters])
        return {"sizes": sizes} | {
            f"index_{i}": packed for i, packed in enumerate(packed_indexes)
        }

    @classmethod
    def from_arrays(
        cls, parts_df: DataFrame, arrays: Mapping[str, np.ndarray]
    ) -> "StoredForest":
        """Restore a forest from its parts table and the output of :meth:`arrays`."""
        num_indexes, num_outputs, num_trees = arrays["sizes"].tolist()
        indexes = [
            TreeEnsemble(**unpack_arrays(arrays[f"index_{i}"].tobytes()))
            for i in range(num_indexes)
        ]
        return cls(parts_df, indexes, num_outputs, num_trees)

    def digest(self) -> str:
        """Compute a digest of all parts without reading the ``trees`` column."""
        return str(
            self.parts.agg(
                F.sum(xxhash64("lot", "digest").cast("decimal(38, 0)"))
            ).first()[0]
        )

    def resident(self) -> "StoredForest":
        """Return the forest with its parts cached and partitioned by part ID, for scoring many small batches.

        Only the input rows then need to be shuffled. The cache is backed by a copy in shared storage, so it survives
        executor loss and re-saving the model. Forests with the same digest share a cache entry, and the least
        recently used entry is evicted once there are more than ``MAX_CACHED_FORESTS``.
        """
        spark = self.parts.sparkSession
        cache_key = spark.sparkContext.applicationId, self.digest()
        if cache_key not in _forest_cache:
            (total_bytes,) = self.parts.agg(coalesce(F.sum("size"), lit(0))).first()
            num_partitions = shuffle_partition_count(
                spark, total_bytes / _BYTES_PER_CACHED_PARTITION
            )
            partitioned_df = materialize(
                self.parts, "forest", **PART_OPTIONS
            ).repartition(num_partitions, "lot")
            _forest_cache[cache_key] = partitioned_df.sortWithinPartitions(
                "lot"
            ).persist(StorageLevel.MEMORY_AND_DISK)
            _forest_cache[cache_key].count()
        _forest_cache.move_to_end(cache_key)
        while len(_forest_cache) > MAX_CACHED_FORESTS:
            (app_id, _), evicted_df = _forest_cache.popitem(last=False)
            if app_id == cache_key[0]:
                evicted_df.unpersist()
        return replace(self, parts=_forest_cache[cache_key])

    def with_scores(
        self,
        df: DataFrame,
        features_col: str,
        output_col: str,
        variants: np.ndarray | None = None,
    ) -> DataFrame:
        """Add the raw scores for the array column ``features_col``, or one score for each of its ``variants``.

        The input is assigned row IDs and checkpointed first, so pass only the columns needed downstream.
        """
        indexed_df = checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        num_rows = indexed_df.count()
        num_scores = self.outputs if variants is None else len(variants)
        vectors_df = indexed_df.select("_row", col(features_col).alias("inputs"))
        batches = self._waves(num_rows, num_scores)
        if len(batches) == 1:
            routed_df = checkpoint(_with_part_ids(vectors_df, batches[0], variants))
            scores_df = self._partial_scores(
                routed_df,
                self._demand(routed_df, num_scores),
                num_rows,
                variants,
                num_scores,
            )
            totals_df = _sum_scores_by_row(scores_df, num_scores)
        else:
            totals_df = self._totals_in_waves(
                vectors_df, num_rows, batches, variants, num_scores
            )
        means_df = totals_df.select(
            "_row",
            transform("scores", lambda total: total / self.voters).alias("_means"),
        )
        scored_df = indexed_df.join(means_df.hint("merge"), "_row", "left")
        zero_scores = array_repeat(lit(0.0), num_scores)
        return scored_df.withColumn(output_col, coalesce("_means", zero_scores)).select(
            *dict.fromkeys([*df.columns, output_col])
        )

    def _waves(self, num_rows: int, num_scores: int) -> list[TreeEnsemble]:
        """Split the indexes into batches of whole tree groups. Parts never span groups, so each is scored once."""
        shuffle_budget = (
            VALUES_PER_CORE * self.parts.sparkSession.sparkContext.defaultParallelism
        )
        batches = []
        for index in self.indexes:
            groups = index.groves()
            fanout = max(
                min(
                    np.sum(group.output >= 0),
                    len(np.unique(group.value[group.value >= 0])),
                )
                for group in groups
            )
            batch_size = max(
                1,
                shuffle_budget
                // max(
                    1, num_rows * int(fanout) * (len(index.input_gain) + num_scores)
                ),
            )
            batches += (
                [index]
                if batch_size >= len(groups)
                else map(TreeEnsemble.joined, batched(groups, batch_size))
            )
        return batches

    def _totals_in_waves(
        self,
        vectors_df: DataFrame,
        num_rows: int,
        batches: Sequence[TreeEnsemble],
        variants: np.ndarray | None,
        num_scores: int,
    ) -> DataFrame:
        """Sum each row's scores batch by batch, deleting the shuffle data and previous totals after each batch."""
        spark, totals_df = vectors_df.sparkSession, None
        with _batched_scoring_lock, workspace(
            spark, "forest-inputs"
        ) as store, ExitStack() as totals_stack:
            num_partitions = shuffle_partition_count(
                spark, num_rows * len(batches[0].input_gain) / VALUES_PER_GROUP
            )
            vectors_df = store(
                vectors_df.repartition(num_partitions, "_row"), "vectors"
            )
            routed_df = union_all(
                [_with_part_ids(vectors_df, index, variants) for index in self.indexes]
            )
            replicas_df = store(self._demand(routed_df, num_scores), "demand")
            for index in batches:
                part_ids = index.value[index.value >= 0]
                subforest = replace(
                    self,
                    parts=self.parts.filter(
                        col("lot").between(int(part_ids.min()), int(part_ids.max()))
                    ),
                )
                scores_df = subforest._partial_scores(
                    _with_part_ids(vectors_df, index, variants),
                    replicas_df,
                    num_rows,
                    variants,
                    num_scores,
                )
                totals_df = _sum_scores_by_row(
                    (
                        scores_df
                        if totals_df is None
                        else scores_df.unionByName(totals_df)
                    ),
                    num_scores,
                )
                with totals_stack.pop_all():
                    totals_df = totals_stack.enter_context(
                        workspace(spark, "forest-scores")
                    )(totals_df, "totals")
            return materialize(totals_df, "forest-scores")

    def _group_rows(self, num_scores: int) -> int:
        return VALUES_PER_GROUP // (len(self.indexes[0].input_gain) + num_scores)

    def _demand(self, routed_df: DataFrame, num_scores: int) -> DataFrame:
        """Compute the number of replicas (``copies``) needed for each part that has rows routed to it."""
        exploded_df = routed_df.select(explode_outer("_lots").alias("lot"))
        return exploded_df.groupBy("lot").agg(
            ceil(count("*") / self._group_rows(num_scores)).alias("copies")
        )

    def _partial_scores(
        self,
        routed_df: DataFrame,
        replicas_df: DataFrame,
        num_rows: int,
        variants: np.ndarray | None,
        num_scores: int,
    ) -> DataFrame:
        # A plain explode would add a filter on the array size, which evaluates the part ID UDF a second time.
        exploded_df = routed_df.select(
            "_row", "inputs", explode_outer("_lots").alias("lot")
        )
        group_keys = ["lot"]
        parts_df = self.parts.select("lot", "trees").join(
            replicas_df.hint("shuffle_hash"), "lot"
        )
        if num_rows > self._group_rows(num_scores):
            # Safe to broadcast: there is at most one skewed part per full group of rows, i.e. per task's worth of work.
            skewed_df = broadcast(replicas_df.filter("copies > 1").toDF("lot", "crowd"))
            salt = coalesce(pmod(xxhash64("_row"), "crowd"), lit(0))
            exploded_df = (
                exploded_df.join(skewed_df, "lot", "left")
                .withColumn("copy", salt)
                .drop("crowd")
            )
            group_keys = ["lot", "copy"]
            parts_df = parts_df.withColumn(
                "copy", explode(sequence(lit(0), col("copies") - 1))
            )
        cogrouped = (
            exploded_df.toDF(*exploded_df.columns)
            .groupBy(*group_keys)
            .cogroup(parts_df.drop("copies").groupBy(*group_keys))
        )
        schema = "_row long, scores array<double>"
        return cogrouped.applyInArrow(
            lambda rows, parts: _score_part(variants, rows, parts), schema
        )

    def importance(self) -> np.ndarray:
        """Return each feature's share of the total split gain, or equal shares if there are no splits."""
        gains = sum(index.input_gain for index in self.indexes)
        for feature_idx, gain in (
            self.parts.select(posexplode("input_gain"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            gains[feature_idx] += gain
        return normalize_gains(gains)
