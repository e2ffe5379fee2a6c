"""Parallel reader for multiline CSV files of any size.

Spark reads each multiline CSV file in a single task, because a task that starts mid-file cannot tell whether it is
inside a quoted field. This module reads the file as text, in line-aligned splits, and makes two passes:

1. Each split reports its ending quote state for both possible start states (outside and inside quotes). Chaining
   these transitions from the start of each file, a prefix sum of quote parity, gives each split's actual start state.
2. Each split assembles its lines into records, which Spark's CSV parser parses in the same task. Only fragments of
   records that cross a split boundary are shuffled.

The collected and broadcast state has one entry per split, like Spark's own scan plan.
"""

import csv
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from storypulse.errors import SchemaError
from storypulse.session import session_setting
from storypulse.shipping import ship_package
from storypulse.sources import files
from storypulse.sources.scratch import Store, materialize

# Match lines that end inside quotes, with one pattern per start state (outside, inside). As in Spark's parser, a
# quote only opens a value at the start of a field, so a stray quote such as 5" nail does not affect the parity.
_INSIDE, _BARE = '(?:[^"]|"")*', '(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = f'(?:(?:"{_INSIDE}")?{_BARE},)*"{_INSIDE}'
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_OPEN_QUOTE_PATTERN}$",
    f'^{_INSIDE}(?:"{_BARE},{_OPEN_QUOTE_PATTERN})?$',
)

_MAX_HEADER_BYTES = 1 << 16
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_FileSplit = tuple[int, int]


class _SplitStartState(NamedTuple):
    """Start state of a split. If ``inside`` quotes, ``origin`` is the offset of the split where the record began."""

    inside: bool
    origin: int | None


def _is_blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array([b"", b"\r"])).to_numpy(zero_copy_only=False)


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_FileSplit, bytes | None, Iterator[pa.Array]]]:
    """Yield each split in a task with its header (first split of a file only) and batches of its remaining lines."""

    def iter_split_slices() -> Iterator[tuple[_FileSplit, pa.Array]]:
        for batch in batches:
            file = batch["file"].to_numpy()
            start = batch["start"].to_numpy()
            boundaries = np.flatnonzero(
                (np.diff(start, prepend=-1) != 0) | (file != np.roll(file, 1))
            )
            for first, end in pairwise([*boundaries, len(batch)]):
                yield (int(file[first]), int(start[first])), batch["line"][first:end]

    for (file, start), group in groupby(iter_split_slices(), itemgetter(0)):
        line_batches = map(itemgetter(1), group)
        header = None
        if start == 0:
            lines = next(line_batches)
            header_idx = int(np.argmin(_is_blank(lines)))
            header = lines[header_idx].as_py()[:_MAX_HEADER_BYTES]
            line_batches = chain([lines[header_idx + 1 :]], line_batches)
        yield (file, start), header, line_batches


def _compute_quote_transitions(lines: pa.Array) -> list[np.ndarray]:
    return [
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTES_PATTERNS
    ]


def _resolve_quote_states(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line starts inside quotes, followed by whether the last line ends inside quotes.

    A line whose end state does not depend on its start state acts as a reset. After the most recent reset, the
    state is determined by the parity of the lines that flip it.
    """
    is_reset = np.append(True, from_outside == from_inside)
    flip_counts = np.cumsum(np.append(False, from_outside & ~from_inside))
    last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return np.append(starts_in_quotes, from_outside)[last_reset] ^ (
        (flip_counts - flip_counts[last_reset]) % 2 == 1
    )


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one summary row per split.

    ``ends_inside`` holds the ending quote state for each possible start state. ``closes`` indicates whether a
    record that is open at the start of the split ends within it.
    """
    for (file, start), header, line_batches in _group_by_split(batches):
        ends_inside, closes = [False, True], False
        for transitions in map(_compute_quote_transitions, line_batches):
            states_by_start = [
                _resolve_quote_states(*transitions, in_quotes)
                for in_quotes in ends_inside
            ]
            ends_inside, closes = [
                bool(states[-1]) for states in states_by_start
            ], closes or not states_by_start[1].all()
        columns = {
            "file": [file],
            "start": [start],
            "ends_inside": [ends_inside],
            "closes": [closes],
        }
        yield pa.record_batch(columns | {"header": pa.array([header], pa.binary())})


def _entries(split_summaries: Iterable[Row]) -> dict[_FileSplit, _SplitStartState]:
    start_states = {}
    for file, splits in groupby(sorted(split_summaries), itemgetter(0)):
        state = _SplitStartState(False, None)
        for split in splits:
            start_states[file, split.start], ends_inside = (
                state,
                split.ends_inside[state.inside],
            )
            if split.closes or not state.inside:
                state = _SplitStartState(
                    ends_inside, split.start if ends_inside else None
                )
    return start_states


def _assemble_records(
    entries: Mapping[_FileSplit, _SplitStartState], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield complete records, plus fragments of cross-split records keyed by their shared ``origin``."""

    def build_record_batch(
        lines: pa.Array, record_ends: np.ndarray, first_origin: int | None
    ) -> pa.RecordBatch:
        texts = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, record_ends), lines), b"\n"
        )
        origins = pa.concat_arrays(
            [
                pa.array([first_origin], pa.int64()),
                pa.nulls(len(record_ends) - 1, pa.int64()),
            ]
        )
        split_columns = {
            "file": np.full(len(record_ends), file),
            "start": np.full(len(record_ends), start),
        }
        return pa.record_batch(split_columns | {"origin": origins, "text": texts})

    for (file, start), _, line_batches in _group_by_split(batches):
        if (file, start) not in entries:
            raise RuntimeError(
                "A CSV file, or the way in which Spark splits it, changed while it was being read."
            )
        (in_quotes, origin), pending_lines = entries[file, start], pa.array(
            [], pa.binary()
        )
        for lines in line_batches:
            states = _resolve_quote_states(
                *_compute_quote_transitions(lines), in_quotes
            )
            in_quotes = states[-1]
            is_record_end = ~states[1:]
            keep_mask = states[:-1] | ~_is_blank(lines)
            lines = pc.if_else(
                pc.and_(is_record_end, pc.ends_with(lines, "\r")),
                pc.binary_slice(lines, 0, -1),
                lines,
            )
            record_ends = (
                np.flatnonzero(is_record_end[keep_mask]) + len(pending_lines) + 1
            )
            pending_lines = pa.concat_arrays([pending_lines, lines.filter(keep_mask)])
            if len(record_ends):
                yield build_record_batch(pending_lines, record_ends, origin)
                pending_lines = pending_lines[record_ends[-1] :]
                origin = None
        if len(pending_lines):
            yield build_record_batch(
                pending_lines,
                np.array([len(pending_lines)]),
                start if origin is None else origin,
            )


def _get_common_header(
    split_summaries: Iterable[Row], location: str
) -> list[str] | None:
    lines = {
        bytes(split.header).decode(errors="replace").partition("\r")[0]
        for split in split_summaries
        if split.header
    }
    headers = sorted(
        set(map(tuple, filter(None, (next(csv.reader([line])) for line in lines))))
    )
    if len(headers) > 1:
        raise SchemaError(
            f"The files in {location} have different headers, such as {headers[0]} and {headers[1]}."
        )
    return list(headers[0]) if headers else None


def read_records(
    spark: SparkSession,
    location: str,
    build_parser: Callable[[list[str] | None], Column],
    store: Store = materialize,
) -> DataFrame:
    """Parse the UTF-8 CSV files under ``location`` and return the records, materialized in the checkpoint directory.

    ``build_parser`` receives the column names, or None if there are no files, and returns an expression that parses
    the ``text`` column into a struct. The first non-blank line of every file must be the same header. Records end in
    LF or CRLF; both are preserved inside quoted fields. Blank lines between records are skipped.
    """
    files.require_input(spark, location)
    ship_package(spark)
    # Both passes must see the same splits, even if executors are added or removed between them.
    with session_setting(
        spark, _MIN_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    ):
        lines_df = spark.read.text(
            str(location), lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "_metadata.file_block_start AS start",
            "binary(value) AS line",
        )
        split_summaries = lines_df.mapInArrow(
            _probe,
            "file long, start long, ends_inside array<boolean>, closes boolean, header binary",
        ).collect()
        parsed_row = build_parser(_get_common_header(split_summaries, location))
        is_complete = col("origin").isNull()
        assemble_records = partial(_assemble_records, _entries(split_summaries))
        records_df = lines_df.mapInArrow(
            assemble_records, "file long, start long, origin long, text binary"
        )
        records_df = records_df.withColumn("text", col("text").cast("string"))
        staged_df = store(
            records_df.withColumns(
                {
                    "row": when(is_complete, parsed_row),
                    "text": when(~is_complete, col("text")),
                }
            ),
            "csv",
        )

    merged_text = array_join(
        sort_array(collect_list(struct("start", "text"))).text, "\n"
    )
    cross_split_df = (
        staged_df.filter(~is_complete)
        .groupBy("file", "origin")
        .agg(merged_text.alias("text"))
        .select(parsed_row.alias("row"))
    )
    return (
        staged_df.filter(is_complete)
        .select("row.*")
        .unionByName(store(cross_split_df.select("row.*"), "csv"))
    )
