"""Training data that is partitioned once and reused across learners and folds."""

import pickle
import threading
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    sort_array,
    xxhash64,
)

from storypulse.domain import MODEL_INPUTS, TIERS
from storypulse.errors import NoTrainingDataError
from storypulse.functions.labels import encode_label
from storypulse.models.histograms import MAX_BINS
from storypulse.operators.preparation import balanced_class_weights
from storypulse.operators.quantiles import order_statistics
from storypulse.operators.reshape import unpivot_columns
from storypulse.parallel import iterative_partition_count
from storypulse.shipping import ship_package
from storypulse.sources.scratch import checkpoint, materialize

# Below this row count, task launch overhead outweighs the benefit of another task.
_MIN_ROWS_PER_TASK = 8192
_BATCHES_PER_BLOCK = 5
_NO_FOLD = -1


class Block(NamedTuple):
    """A few Arrow batches from one training set, with binned features and, optionally, their raw values."""

    keys: np.ndarray
    bins: np.ndarray
    values: np.ndarray
    labels: np.ndarray
    targets: np.ndarray


class BlockBinner(NamedTuple):
    """Converts pool rows into binned blocks for one training set on the executors.

    ``edges`` holds each feature's upper bin edges, with shape (features, ``MAX_BINS + 1``), padded with infinity.
    """

    held_out: int | None
    inputs: Sequence[str]
    edges: np.ndarray
    label_of_tier: np.ndarray

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        """Return the bin indices for a matrix of shape (rows, features)."""
        return np.column_stack(list(map(np.searchsorted, self.edges, values.T))).astype(
            np.uint8
        )

    def block(self, table: pa.Table, with_values: bool = False) -> Block:
        """Build a block from a table of pool rows, excluding the held-out fold."""
        table = table.filter(table["fold"].to_numpy() != self.held_out)
        values = np.array([table[name].to_numpy() for name in self.inputs], float).T
        keys, tiers, targets = [
            table[name].to_numpy() for name in ("key", "tier_enc", "target")
        ]
        raw_values = values if with_values else np.empty((len(values), 0))
        return Block(
            keys.astype(np.uint64),
            self.bins_of(values),
            raw_values,
            self.label_of_tier[tiers],
            targets,
        )


def _pack_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_BLOCK)):
        yield pa.record_batch({"packed": [pickle.dumps(table)]})


class TrainingPool:
    """Features and targets shared by several training sets. Use as a context manager to release its caches."""

    def __init__(
        self,
        df: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        target: str = "log_notes",
    ):
        fold = (
            coalesce("fold", lit(_NO_FOLD)) if "fold" in df.columns else lit(_NO_FOLD)
        )
        self.inputs = list(inputs)
        self.examples = df.select(
            xxhash64("post_id").alias("key"),
            fold.cast("tinyint").alias("fold"),
            encode_label(col("tier")).cast("tinyint").alias("tier_enc"),
            col(target).alias("target"),
            *inputs,
        )
        target_aggs = [
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
            F.sum("target").alias("total"),
        ]
        self._cells = (
            self.examples.groupBy("fold", "tier_enc")
            .agg(count("*").alias("size"), *target_aggs)
            .collect()
        )
        self._dealt: DataFrame | None = None
        self._tables: RDD | None = None
        self._value_counts: DataFrame | None = None
        self._edges: dict[tuple, np.ndarray] = {}
        self._dealing = threading.Lock()
        self._packing = threading.Lock()
        self._binning = threading.Lock()

    def __enter__(self) -> "TrainingPool":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._tables is not None:
            self._tables.unpersist()

    def dealt(self) -> DataFrame:
        """Return the examples repartitioned for iterative learners.

        They are hash-partitioned by ID and checkpointed, so each partition is a random sample
        and can simply be reread after executor loss.
        """
        with self._dealing:
            if self._dealt is None:
                num_rows = sum(stratum.size for stratum in self._cells)
                num_partitions = iterative_partition_count(
                    self.examples.sparkSession, num_rows, _MIN_ROWS_PER_TASK
                )
                self._dealt = checkpoint(
                    self.examples.repartition(
                        num_partitions, "key"
                    ).sortWithinPartitions("key")
                )
        return self._dealt

    def tables(self) -> RDD:
        """Return the repartitioned examples as a cached RDD of Arrow tables.

        Tree learners make hundreds of passes, each with new state. An RDD avoids query planning on every pass.
        """
        with self._packing:
            if self._tables is None:
                ship_package(self.examples.sparkSession)
                packed_rdd = self.dealt().mapInArrow(_pack_tables, "packed binary").rdd
                self._tables = packed_rdd.map(
                    lambda row: pickle.loads(row.packed)
                ).persist(StorageLevel.MEMORY_AND_DISK)
                self._tables.checkpoint()
                self._tables.count()
        return self._tables

    def training_set(self, held_out: int | None = None) -> "TrainingSet":
        """Return a training set of all rows, excluding the ``held_out`` fold if given."""
        strata = sorted(
            (stratum for stratum in self._cells if stratum.fold != held_out),
            key=lambda s: (s.tier_enc, s.fold),
        )
        if not strata:
            raise NoTrainingDataError("There are no usable rows to train on.")
        tier_sizes: dict[str, int] = {}
        for stratum in strata:
            tier_sizes[TIERS[stratum.tier_enc]] = (
                tier_sizes.get(TIERS[stratum.tier_enc], 0) + stratum.size
            )
        target_range = min(stratum.lowest for stratum in strata), max(
            stratum.highest for stratum in strata
        )
        return TrainingSet(
            self,
            held_out,
            tier_sizes,
            target_range,
            sum(stratum.total for stratum in strata) / sum(tier_sizes.values()),
        )

    def binnings(
        self, training_sets: Sequence["TrainingSet"], bins: int
    ) -> list[BlockBinner]:
        """Return a binner for each training set, with at most ``bins`` quantile bins per feature.

        Bin edges do not depend on targets or held-out rows.
        """
        if not 2 <= bins <= MAX_BINS:
            raise ValueError(f"Inputs can be cut into 2 to {MAX_BINS} bins.")
        with self._binning:
            if missing_folds := [
                dataset.held_out
                for dataset in training_sets
                if (bins, dataset.held_out) not in self._edges
            ]:
                self._edges |= {
                    (bins, fold): edges
                    for fold, edges in zip(
                        missing_folds, self._bin_edges(missing_folds, bins)
                    )
                }
        return [
            BlockBinner(
                dataset.held_out,
                self.inputs,
                self._edges[bins, dataset.held_out],
                dataset.label_of_tier,
            )
            for dataset in training_sets
        ]

    def _bin_edges(self, held_out_folds: Sequence[int | None], bins: int) -> np.ndarray:
        """Compute the exact quantile bin edges of all training sets in a single search.

        The data is scanned once to count each feature's values per fold. A set's counts are the sum over its folds.
        """
        fold_cols = {
            fold: f"rows_{i}"
            for i, fold in enumerate(sorted({stratum.fold for stratum in self._cells}))
        }
        if self._value_counts is None:
            fold_counts = [
                count_if(col("fold") == fold).alias(name)
                for fold, name in fold_cols.items()
            ]
            unpivoted_df = unpivot_columns(self.dealt(), ["fold"], self.inputs)
            self._value_counts = materialize(
                unpivoted_df.groupBy("feature", "value").agg(*fold_counts),
                "value-counts",
            )
        set_counts = [
            sum(col(name) for fold, name in fold_cols.items() if fold != held_out)
            for held_out in held_out_folds
        ]
        counts_df = self._value_counts.select(
            "feature", "value", posexplode(array(*set_counts)).alias("set", "rows")
        )
        ranks = expr(
            f"transform(sequence(1, {bins - 1}), step -> (n - 1) * step div {bins})"
        )
        group_cols = ["set", "feature"]
        quantiles_df = order_statistics(
            counts_df.filter("rows > 0"),
            "value",
            ranks,
            group_cols,
            few_groups=True,
            times="rows",
        )
        edges = np.full((len(held_out_folds), len(self.inputs), MAX_BINS + 1), np.inf)
        for set_idx, name, upper_edges in (
            quantiles_df.groupBy(*group_cols)
            .agg(sort_array(collect_set("value")))
            .collect()
        ):
            edges[set_idx, self.inputs.index(name), : len(upper_edges)] = upper_edges
        return edges


@dataclass(frozen=True)
class TrainingSet:
    """The subset of a pool used to train one model. A row's label is the index of its tier in ``tiers``."""

    pool: TrainingPool
    held_out: int | None
    tier_sizes: Mapping[str, int]
    target_range: tuple[float, float]
    target_mean: float

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.tier_sizes.values())

    @property
    def tiers(self) -> list[str]:
        """The tiers present in this set, in tier order."""
        return list(self.tier_sizes)

    @property
    def tier_weights(self) -> list[float]:
        """The balanced class weight for each label."""
        return list(balanced_class_weights(self.tier_sizes).values())

    @property
    def label_of_tier(self) -> np.ndarray:
        """A lookup array from index in ``TIERS`` to label, valid for the tiers present in this set."""
        return np.cumsum([tier in self.tier_sizes for tier in TIERS], dtype=np.int8) - 1

    def examples(self, many_passes: bool = True) -> DataFrame:
        """Return the features, ``label`` and ``target``. For one or two passes, ``many_passes=False`` skips the shuffle."""
        examples_df = self.pool.dealt() if many_passes else self.pool.examples
        train_df = examples_df.filter(~col("fold").eqNullSafe(self.held_out))
        return train_df.withColumn(
            "label", lit(self.label_of_tier.tolist())[col("tier_enc")]
        )
