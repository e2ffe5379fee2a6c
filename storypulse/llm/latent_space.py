"""Randomised singular value decomposition (Halko et al. 2011) of a sparse matrix partitioned by row across executors."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from storypulse.llm.batches import (
    Batches,
    Columns,
    bounds_from_sizes,
    map_batches,
    map_groups,
    unpack_binary_column,
)

_OVERSAMPLING = 8


@dataclass(frozen=True)
class SparseRows:
    """A block of sparse matrix rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def unit_length(self) -> "SparseRows":
        """Return the rows scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.n_rows))
        return replace(self, values=self.values / norms[self.rows])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        order = np.argsort(self.rows, kind="stable")
        sizes = np.bincount(self.rows, minlength=self.n_rows)
        starts = bounds_from_sizes(sizes)
        values = self.values.astype(matrix.dtype)
        product = np.zeros((self.n_rows, matrix.shape[1]), matrix.dtype)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            entries = order[starts[rows, None] + np.arange(size)]
            product[rows] = np.einsum(
                "re,rec->rc", values[entries], matrix[self.columns[entries]]
            )
        return product

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix of these rows, ``A' A``, by a dense matrix."""
        return SparseRows(len(matrix), self.columns, self.rows, self.values).times(
            self.times(matrix)
        )


RowReader = Callable[[Batches], Iterable[SparseRows]]


def _partial_products(
    read_rows: RowReader, directions: Broadcast, batches: Batches
) -> Columns:
    total = np.zeros(directions.value.shape)
    for rows in read_rows(batches):
        total += rows.gram_times(directions.value)
    yield [
        np.arange(total.shape[1]),
        [column.tobytes() for column in total.astype("<f4").T],
    ]


def _sum_products(batches: Batches) -> Columns:
    total = 0.0
    for batch in batches:
        direction = batch["direction"][:1]
        total += (
            unpack_binary_column(batch["product"], "<f4")[0]
            .reshape(len(batch), -1)
            .sum(axis=0, dtype=float)
        )
    yield [direction, [total.astype("<f4").tobytes()]]


def distributed_gram_times(
    df: DataFrame, read_rows: RowReader, directions: np.ndarray
) -> np.ndarray:
    """Compute :meth:`SparseRows.gram_times` in one pass over all rows that ``read_rows`` produces from ``df``.

    Partial products are summed on the executors, so the broadcast and the collected result are each the size of
    ``directions``.
    """
    directions_bc = df.sparkSession.sparkContext.broadcast(directions)
    schema = "direction int, product binary"
    partials = map_batches(
        df, partial(_partial_products, read_rows, directions_bc), schema
    )
    totals = (
        map_groups(partials, "direction", _sum_products, schema)
        .toArrow()
        .sort_by("direction")
    )
    directions_bc.destroy()
    return (
        unpack_binary_column(totals["product"].combine_chunks(), "<f4")[0]
        .reshape(directions.shape[::-1])
        .T
    )


def right_singular_vectors(
    gram_times: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    seed: int = 0,
) -> np.ndarray:
    """Approximate the top ``rank`` right singular vectors, returned as columns, using two Gram matrix products.

    The first product estimates the range from a random sketch. The second is a power iteration, and its SVD
    orders the directions by singular value.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    basis, _ = np.linalg.qr(gram_times(sketch))
    vectors, _, _ = np.linalg.svd(
        gram_times(np.ascontiguousarray(basis)), full_matrices=False
    )
    return np.ascontiguousarray(vectors[:, :rank])
