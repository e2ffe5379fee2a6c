"""Fitted estimators that map a feature array to raw scores: one per class, or a single regression estimate.

A single-output estimator can also score several what-if *variants* of every row at once. Variants are given as a
(variants, features) matrix of feature overrides, where NaN keeps the row's original value.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import pairwise, product
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, arrow_udf, exp, expr, transform

from storypulse.functions.arrays import array_sum, bind_once, literal_array
from storypulse.models.histograms import to_fixed_point
from storypulse.models.trees import Grove, find_leaves
from storypulse.shipping import ship_package

Link = Literal["softmax", "normalise"]

_TREES_AT_ONCE, _ROWS_AT_ONCE = 12, 4096

# Leaf values are quantized to multiples of this step, so that their sums are exact and equal scores tie exactly.
_VALUE_STEP = 2.0**-40


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to NumPy's ``.npz`` format, which can be loaded without unpickling."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> dict[str, np.ndarray]:
    """Deserialize the output of :func:`pack_arrays`."""
    return dict(np.load(io.BytesIO(packed), allow_pickle=False))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array; the inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def normalize_gains(gains: np.ndarray) -> np.ndarray:
    """Return each feature's fraction of the total split gain, or uniform values if there are no splits."""
    return gains / gains.sum() if gains.any() else np.full(len(gains), 1 / len(gains))


def _split_into_chunks(values: np.ndarray, size: int) -> list[np.ndarray]:
    return [values[start : start + size] for start in range(0, len(values), size)]


def _iter_row_root_pairs(
    num_rows: int, roots: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (row, root) pairs, in chunks small enough for both the trees and the rows to stay in the CPU cache."""
    for root_chunk, row_chunk in product(
        _split_into_chunks(roots, _TREES_AT_ONCE),
        _split_into_chunks(np.arange(num_rows), _ROWS_AT_ONCE),
    ):
        yield np.tile(row_chunk, len(root_chunk)), root_chunk.repeat(len(row_chunk))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into 64-bit words."""
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)]), axis=1)
    ).view(np.uint64)


def to_probabilities(scores: Column, link: Link) -> Column:
    """Convert a classifier's raw scores (logits for ``softmax``, otherwise votes) to probabilities that sum to 1."""
    if link == "softmax":
        scores = bind_once(
            scores,
            lambda logits: transform(
                logits, lambda score: exp(score - array_max(logits))
            ),
        )
    return bind_once(
        scores,
        lambda values: bind_once(
            array_sum(values), lambda total: transform(values, lambda x: x / total)
        ),
    )


@dataclass(frozen=True)
class LinearEstimator:
    """A linear model with one row of coefficients and one intercept per output."""

    coefficients: np.ndarray
    intercepts: np.ndarray

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the parameters by name, for serialization."""
        return dict(vars(self))

    def with_scores(
        self,
        df: DataFrame,
        vector_col: str,
        output_col: str,
        variants: np.ndarray | None = None,
    ) -> DataFrame:
        """Add the raw scores of the array column ``vector_col``, or of its ``variants``, using native Spark SQL."""

        def build_score_exprs(feature_template: str) -> list[str]:
            return [
                " + ".join(
                    [
                        f"{intercept!r}D",
                        *(
                            f"{c!r}D * {feature_template.format(i)}"
                            for i, c in enumerate(coefficients)
                        ),
                    ]
                )
                for intercept, coefficients in zip(
                    self.intercepts.tolist(), self.coefficients.tolist()
                )
            ]

        if variants is None:
            return df.withColumn(
                output_col, array(*map(expr, build_score_exprs(vector_col + "[{0}]")))
            )
        (score_expr,) = build_score_exprs(
            "nanvl(variant[{0}], " + vector_col + "[{0}])"
        )
        variants_df = df.withColumn(
            output_col, literal_array(variants.tolist(), "array<double>")
        )
        return variants_df.withColumn(
            output_col, expr(f"transform({output_col}, variant -> {score_expr})")
        )

    def importance(self) -> np.ndarray:
        """Return each feature's absolute coefficient, averaged over the outputs."""
        return np.abs(self.coefficients).mean(axis=0)


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive tree ensemble: scores are the sum of the trees' leaf values.

    For a root, ``output`` is the index of the first score that its tree contributes to; for other nodes it is -1.
    ``input_gain`` is indexed by feature rather than by node, and holds each feature's total split gain.
    """

    output: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    input_gain: np.ndarray

    @classmethod
    def of_grove(
        cls,
        grove: Grove,
        output: np.ndarray,
        thresholds: np.ndarray,
        values: np.ndarray,
        num_features: int,
    ) -> Self:
        """Build an ensemble from trained trees, with ``thresholds`` given as feature values."""
        split_arrays = grove.feature, thresholds, grove.left.astype(np.int32)
        values = to_fixed_point(values, _VALUE_STEP).astype(np.float32)
        return cls(
            output.astype(np.int8),
            *split_arrays,
            values,
            np.bincount(grove.feature, grove.gain, num_features),
        )

    @classmethod
    def index_of(
        cls,
        grove: Grove,
        thresholds: np.ndarray,
        leaf_ids: np.ndarray,
        num_features: int,
    ) -> Self:
        """Build an index of trees whose leaves hold integer IDs, for :meth:`look_up`."""
        ensemble = cls.of_grove(
            grove, np.where(grove.depth == 0, 0, -1), thresholds, leaf_ids, num_features
        )
        return replace(ensemble, value=leaf_ids.astype(np.int32))

    @classmethod
    def joined(cls, ensembles: Iterable["TreeEnsemble"]) -> "TreeEnsemble":
        """Concatenate ensembles into one whose scores are the sum of their scores."""
        node_arrays, offset, input_gain = [], 0, 0.0
        for ensemble in ensembles:
            node_arrays.append(
                (
                    ensemble.output,
                    ensemble.feature,
                    ensemble.cut,
                    ensemble.left + offset,
                    ensemble.value,
                )
            )
            offset = offset + len(ensemble.left)
            input_gain = input_gain + ensemble.input_gain
        return cls(*map(np.concatenate, zip(*node_arrays)), input_gain)

    def arrays(self) -> dict[str, np.ndarray]:
        """Return the parameters by name, for serialization."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def predict(
        self, matrix: np.ndarray, variants: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the scores of a batch of rows, or one score per row and variant if ``variants`` is given."""
        if variants is not None:
            return self._predict_variants(matrix, variants)
        width = self.value.shape[1]
        scores = np.zeros((len(matrix), self.output.max(initial=0) + width))
        for offset in np.unique(self.output[self.output >= 0]):
            for rows, roots in _iter_row_root_pairs(
                len(matrix), np.flatnonzero(self.output == offset)
            ):
                start, stop = rows[0], rows[-1] + 1
                values = self.value.take(
                    find_leaves(self, matrix, rows, roots), axis=0
                ).reshape(-1, stop - start, width)
                scores[start:stop, offset : offset + width] += values.sum(
                    axis=0, dtype=float
                )
        return scores

    def add_scores(
        self, scores: np.ndarray, matrix: np.ndarray, columns: np.ndarray
    ) -> None:
        """Add the result of :meth:`predict` to ``scores`` in place.

        Optimized for a few trees in which most rows reach a shallow, zero-valued leaf. Large row sets are
        partitioned node by node using the matrix's ``columns``, and skipped when they reach such a leaf.
        """
        width = self.value.shape[1]
        for root in np.flatnonzero(self.output >= 0):
            stack = [(root, np.arange(len(matrix)))]
            nodes = []
            row_sets = []
            while stack:
                node, rows = stack.pop()
                left = self.left[node]
                if left != node and len(rows) > _ROWS_AT_ONCE:
                    goes_right = columns[self.feature[node]].take(rows) > self.cut[node]
                    stack += [
                        (left, rows.compress(~goes_right)),
                        (left + 1, rows.compress(goes_right)),
                    ]
                elif left != node or self.value[node].any():
                    nodes.append(node)
                    row_sets.append(rows)
            if row_sets:
                rows = np.concatenate(row_sets)
                offset = self.output[root]
                leaves = find_leaves(
                    self, matrix, rows, np.repeat(nodes, list(map(len, row_sets)))
                )
                scores[rows, offset : offset + width] += self.value.take(leaves, axis=0)

    def groves(self) -> list["TreeEnsemble"]:
        """Split the result of :meth:`joined` back into ensembles, with gains zeroed. Each begins with its roots."""
        starts = np.flatnonzero(np.diff((self.output >= 0).astype(int), prepend=0) > 0)
        spans = [slice(*bounds) for bounds in pairwise([*starts, len(self.left)])]
        zero_gain = np.zeros_like(self.input_gain)
        split_arrays = [
            (self.feature[span], self.cut[span], self.left[span] - span.start)
            for span in spans
        ]
        return [
            TreeEnsemble(self.output[span], *arrays, self.value[span], zero_gain)
            for span, arrays in zip(spans, split_arrays)
        ]

    def look_up(
        self, matrix: np.ndarray, variants: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices paired with the value of every leaf reached by the row, or by any of its ``variants``."""
        if variants is not None:
            return (
                (rows, self.value[leaves])
                for rows, leaves, _ in self._spread(matrix, variants)
            )
        batches = _iter_row_root_pairs(len(matrix), np.flatnonzero(self.output >= 0))
        return (
            (rows, self.value[find_leaves(self, matrix, rows, roots)])
            for rows, roots in batches
        )

    def _spread(
        self, matrix: np.ndarray, variants: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield row indices, the leaves that their variants reach, and a bitmask of the variants reaching each leaf.

        Each row traverses a tree once. Its mask is divided between the two children only at a fork, meaning a
        split on a feature that some variant overrides.
        """
        node_ids = np.arange(len(self.left))
        is_unchanged = np.isnan(variants)
        forks = np.flatnonzero(
            ~is_unchanged.all(axis=0)[self.feature] & (self.left != node_ids)
        )
        fork_index = np.full(len(node_ids), -1)
        truncated = replace(self, cut=self.cut.copy(), left=self.left.copy())
        fork_index[forks], truncated.left[forks], truncated.cut[forks] = (
            np.arange(len(forks)),
            forks,
            np.inf,
        )
        unchanged_masks = _bits(is_unchanged.T)
        override_right_masks = _bits(
            variants.T[self.feature[forks]] > self.cut[forks, None]
        )

        for rows, nodes in _iter_row_root_pairs(
            len(matrix), np.flatnonzero(self.output >= 0)
        ):
            masks = _bits(np.ones((1, len(variants)), bool)).repeat(len(rows), axis=0)
            while len(rows):
                nodes = find_leaves(truncated, matrix, rows, nodes)
                at_leaf = np.flatnonzero(fork_index[nodes] < 0)
                at_fork = np.flatnonzero(fork_index[nodes] >= 0)
                yield rows[at_leaf], nodes[at_leaf], masks.take(at_leaf, axis=0)
                rows = rows[at_fork]
                nodes = nodes[at_fork]
                masks = masks.take(at_fork, axis=0)
                feature = self.feature[nodes]
                left = self.left[nodes]
                goes_right = matrix[rows, feature] > self.cut[nodes]
                right_masks = unchanged_masks.take(feature, axis=0) * goes_right[
                    :, None
                ] | override_right_masks.take(fork_index[nodes], axis=0)
                masks = np.vstack([masks & ~right_masks, masks & right_masks])
                active = np.flatnonzero(np.bitwise_or.reduce(masks.T.copy()) > 0)
                rows = np.tile(rows, 2)[active]
                nodes = np.append(left, left + 1)[active]
                masks = masks.take(active, axis=0)

    def _predict_variants(self, matrix: np.ndarray, variants: np.ndarray) -> np.ndarray:
        """Score variants using a difference array.

        A leaf's value is added where a run of variants in its mask begins, and subtracted where the run ends.
        """
        num_variants = len(variants)
        deltas = np.zeros(len(matrix) * num_variants)
        for rows, leaves, masks in self._spread(matrix, variants):
            reached = np.unpackbits(
                masks.view(np.uint8), axis=1, count=num_variants
            ).view(np.int8)
            transitions = np.diff(reached, axis=1, prepend=np.int8(0)).ravel()
            boundaries = np.flatnonzero(transitions != 0)
            pair_idx, variant_idx = np.divmod(boundaries, num_variants)
            values = self.value[leaves[pair_idx], 0].astype(float)
            np.add.at(
                deltas,
                rows[pair_idx] * num_variants + variant_idx,
                values * transitions[boundaries],
            )
        return deltas.reshape(-1, num_variants).cumsum(axis=1)

    @cached_property
    def shared(self) -> Broadcast:
        """The ensemble as a broadcast variable, created on first use."""
        spark = SparkSession.active()
        ship_package(spark)
        return spark.sparkContext.broadcast(self)

    def with_scores(
        self,
        df: DataFrame,
        vector_col: str,
        output_col: str,
        variants: np.ndarray | None = None,
    ) -> DataFrame:
        """Add the raw scores of the array column ``vector_col``, or of its ``variants``, using an Arrow UDF."""
        broadcast_ensemble = self.shared

        @arrow_udf("array<double>")
        def tree_scores(vectors: pa.Array) -> pa.Array:
            return as_lists(
                broadcast_ensemble.value.predict(as_matrix(vectors), variants)
            )

        return df.withColumn(output_col, tree_scores(vector_col))

    def importance(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or uniform values if there are no splits."""
        return normalize_gains(self.input_gain)
