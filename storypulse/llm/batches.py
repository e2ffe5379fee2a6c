"""Vectorised word splitting and n-gram hashing for operators that process Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storypulse.shipping import ship_package

SLICE_BYTES = 2 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]
Columns = Iterable[list]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _wrap_with_schema(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str
) -> Callable:
    """Wrap ``func`` to convert each list of columns it yields into a record batch with the given schema."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    return wrapper


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batch iterator. ``func`` must yield lists of columns in ``schema`` order."""
    return df.mapInArrow(_wrap_with_schema(df, func, schema), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[Batches], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but with one batch iterator per value of ``key``."""
    return df.groupBy(key).applyInArrow(_wrap_with_schema(df, func, schema), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but cogroups two DataFrames by ``keys``. Each cogroup must fit in memory."""
    ship_package(left.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(columns, schema=arrow_schema)
            for columns in func(left_table, right_table)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(wrapper, schema)
    )


def slices(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column``, exceeding that by at most one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        bounds = run_bounds(bounds_from_sizes(lengths)[:-1] // size)
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1`` into one array."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list column from flat ``values``, using ``bounds`` as the row offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary column in which each row holds the raw bytes of the values between consecutive bounds."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack_binary_column(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a binary or string column. Inverse of :func:`pack_binary_column`."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class Words:
    """The words of multiple texts in one flat array. Text ``i`` spans ``values[bounds[i] : bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(non_empty),
            bounds_from_sizes(non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each word as a ``(2, num_words)`` array of 64-bit halves."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(encoded.indices.to_numpy(), axis=1)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in ``log2(width)`` steps. The combined windows may overlap."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``width`` words, in order of start position."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    )
