"""Segment-partition similarity join (Pass-Join, Li et al. 2011) to find lines within a few edits of an earlier line.

Each line is split into ``max_edits + 1`` segments. Any line within ``max_edits`` of it must contain one of those
segments unchanged, at nearly the same offset. Segments are therefore indexed by length class and segment number,
each line probes the few substrings that could be a segment of a line of similar length, and candidates that share
a join key are verified. One earlier match per line is enough, so this is a semi join that never materializes pairs.

Hot keys (keys shared by very many lines) are handled in three steps, none of which loses a match:

1. The key is salted into blocks and each line probes its own block. This matches most lines in a cluster of near
   duplicates.
2. Removing a shared segment, prefix or suffix from two lines preserves their edit distance. The same join is
   therefore applied recursively to the remainders, which separates templated lines by their variable parts.
3. When few lines are still probing, or another split would add work, those lines probe all other blocks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from storypulse.llm.corpus import DOCUMENT_KEY
from storypulse.llm.edit_distance import (
    PARITY_FLIPS_PER_EDIT,
    bounded_edit_distance,
    common_prefix_length,
)
from storypulse.parallel import shuffle_partition_count
from storypulse.sources.scratch import Store

LINE_KEY = [*DOCUMENT_KEY, "line_number"]

# Segment sizes are rounded down to a multiple of this, so lines of similar length share a length class.
_SIZE_STEP = 4

# Allow slight growth: splitting on a template's fixed middle saves no comparisons yet, but moves the next split
# closer to the variable part.
_MAX_GROWTH_FACTOR = 1.1
_MAX_CUTS = 12

_LINE_COLUMNS = [*LINE_KEY, "line", "length", "parity"]


def _remove_span(text: Column, span: Column) -> Column:
    return concat(left(text, span.start), substr(text, span.start + span.size + 1))


def _role_count_aggs() -> list[Column]:
    return [
        count_if("indexed").alias("n_indexed"),
        count_if("probing").alias("n_probing"),
    ]


def _comparison_count() -> Column:
    return col("n_indexed").cast("double") * col("n_probing")


@dataclass(frozen=True)
class SegmentJoin:
    """Similarity join within ``max_edits``, comparing a probe with at most about ``block_lines`` lines per block."""

    max_edits: int
    block_lines: int

    def segment_size(self, length: Column) -> Column:
        """Return the segment size for a line length, which also identifies its length class."""
        size = floor(greatest(length, lit(0)) / (self.max_edits + 1)).cast("int")
        return when(size < _SIZE_STEP, size).otherwise(size - size % _SIZE_STEP)

    def segment_keys(self, line: Column, size: Column) -> Column:
        """Return the index keys of a line whose segments have the given ``size``."""
        return self._keys(
            line,
            size,
            [(segment_index, 0) for segment_index in range(self.max_edits + 1)],
        )

    def probe_keys(self, line: Column, length: Column, size: Column) -> Column:
        """Return the keys of all substrings that could be a segment of a similar line, including the line's own."""
        adjacent_class_keys = [
            when(
                other_size != size, self._keys(line, other_size, self._slots())
            ).otherwise(array())
            for other_size in self._neighbouring_sizes(length)
        ]
        return concat(self._keys(line, size, self._slots()), *adjacent_class_keys)

    def blocks(self, n_indexed: Column) -> Column:
        """Return the number of blocks to salt a key's lines into."""
        return ceil(n_indexed / self.block_lines)

    def near_copies(
        self, entries: DataFrame, has_hot_keys: bool, store: Store
    ) -> DataFrame:
        """Return the ``LINE_KEY`` of each line within ``max_edits`` of an earlier line, possibly with duplicates.

        ``entries`` has one row per line and join key: ``LINE_KEY``, the ``line`` with its ``length`` and ``parity``,
        the ``key`` with its number of ``blocks``, and whether the line is ``indexed`` under that key.
        ``has_hot_keys`` indicates whether any key has more than one block.
        """
        entries = entries.withColumn("probing", lit(True))
        matches = [store(self._probe_own_block(entries), "settled-lines")]
        if not has_hot_keys:
            return matches[0]

        hot_entries = self._with_rest(entries.filter("blocks > 1"))
        unsplit = []
        for depth in range(_MAX_CUTS + 1):
            hot_entries = store(self._retire(hot_entries, matches[-1]), "crowded-lines")
            hot_keys = store(self._crowds(hot_entries), "crowds")
            if depth == _MAX_CUTS or hot_keys.isEmpty():
                unsplit.append(hot_entries)
                break
            split_keys, entries = self._cut_again(hot_entries, hot_keys, store)
            unsplit.append(hot_entries.join(split_keys, "key", "left_anti"))
            matches.append(store(self._probe_own_block(entries), "settled-lines"))
            hot_entries = entries.filter("blocks > 1")
        return reduce(
            DataFrame.unionByName,
            matches,
            self._probe_other_blocks(reduce(DataFrame.unionByName, unsplit)),
        )

    def _neighbouring_sizes(self, length: Column) -> list[Column]:
        return [
            self.segment_size(length + delta)
            for delta in (-self.max_edits, self.max_edits)
        ]

    def _slots(self) -> list[tuple[int, int]]:
        """Return every ``(segment index, shift)`` pair that must be probed.

        The last segment is aligned to the end of the line and the others run consecutively from its start. Let ``i``
        be the first index such that segments 0 through ``i`` contain at most ``i`` edits. Segment ``i`` is then intact
        and shifted by at most ``i``. If it is the last segment, no edits remain to shift it relative to the end.
        """
        shifted = [
            (index, shift)
            for index in range(self.max_edits)
            for shift in range(-index, index + 1)
        ]
        return [*shifted, (self.max_edits, 0)]

    def _start(self, text: Column, size: Column, index: int, shift: int) -> Column:
        return greatest(
            F.length(text) - size if index == self.max_edits else size * index + shift,
            lit(0),
        )

    def _key(self, text: Column, size: Column, index: int, shift: int) -> Column:
        return xxhash64(
            size,
            lit(index),
            substring(text, self._start(text, size, index, shift) + 1, size),
        )

    def _keys(self, text: Column, size: Column, slots: list[tuple[int, int]]) -> Column:
        return array(*[self._key(text, size, *slot) for slot in slots])

    def _with_cuts(self, df: DataFrame, text: Column) -> DataFrame:
        """Explode to one row per probe substring of ``text``.

        The added ``cut`` struct holds the substring's key, start and size, and whether it is a segment of ``text``.
        """
        own_size = self.segment_size(F.length(text))
        size = col("size")
        sizes = array_distinct(
            array(own_size, *self._neighbouring_sizes(F.length(text)))
        )
        spans = [
            struct(
                self._key(text, size, index, shift).alias("key"),
                self._start(text, size, index, shift).alias("start"),
                size,
                ((col("size_number") == 0) & lit(shift == 0)).alias("own"),
            )
            for index, shift in self._slots()
        ]
        with_sizes = df.select("*", posexplode(sizes).alias("size_number", "size"))
        return with_sizes.select(*df.columns, explode(array(*spans)).alias("cut"))

    def _with_rest(self, entries: DataFrame) -> DataFrame:
        """Add ``rest``, the line with the key's substring removed, with one row per matching offset."""
        line, span = col("line"), col("cut")
        with_spans = self._with_cuts(entries, line).filter(span.key == col("key"))
        return with_spans.withColumns(
            {"rest": _remove_span(line, span), "indexed": span.own}
        ).drop("cut")

    @staticmethod
    def _retire(entries: DataFrame, matched: DataFrame) -> DataFrame:
        """Disable probing for matched lines. They stay indexed, since they may be another line's only match."""
        flagged = entries.join(
            matched.distinct().withColumn("settled", lit(True)), LINE_KEY, "left"
        )
        probing = col("probing") & col("settled").isNull()
        return (
            flagged.withColumn("probing", probing)
            .filter("probing or indexed")
            .drop("settled")
        )

    def _crowds(self, entries: DataFrame) -> DataFrame:
        """Return the hot keys, those with more than ``block_lines`` probes.

        ``opening`` and ``ending`` are the lengths of the common prefix and suffix of each key's remainders.
        """
        remainder = col("rest")
        prefix_len, suffix_len = [
            common_prefix_length(F.min(text), F.max(text))
            for text in (remainder, reverse(remainder))
        ]
        length_aggs = [
            prefix_len.alias("opening"),
            suffix_len.alias("ending"),
            F.min(F.length(remainder)).alias("shortest"),
        ]
        return (
            entries.groupBy("key")
            .agg(*_role_count_aggs(), *length_aggs)
            .filter(col("n_probing") > self.block_lines)
            .withColumn("ending", least("ending", col("shortest") - col("opening")))
            .select(
                "key", "opening", "ending", _comparison_count().alias("comparisons")
            )
        )

    def _cut_again(
        self, hot_entries: DataFrame, hot_keys: DataFrame, store: Store
    ) -> tuple[DataFrame, DataFrame]:
        """Split hot keys into subkeys by the segments of their remainders, unless that adds too many comparisons.

        Return the keys that were split and the entries for their subkeys.
        """
        remainder, span = col("rest"), col("cut")
        trimmed = substring(
            remainder,
            col("opening") + 1,
            F.length(remainder) - col("opening") - col("ending"),
        )
        entries = (
            self._with_cuts(
                hot_entries.join(hot_keys, "key").withColumn("rest", trimmed), remainder
            )
            .select(
                *_LINE_COLUMNS,
                col("key").alias("parent"),
                xxhash64("key", span.key).alias("key"),
                _remove_span(remainder, span).alias("rest"),
                (col("indexed") & span.own).alias("indexed"),
                "probing",
            )
            .filter("probing or indexed")
        )
        subkey_counts = entries.groupBy("parent", "key").agg(
            *_role_count_aggs(), count("*").alias("n")
        )
        subkeys = store(
            subkey_counts.filter("n > 1 and n_indexed > 0 and n_probing > 0"),
            "crowd-parts",
        )

        split_costs = subkeys.groupBy(col("parent").alias("key")).agg(
            F.sum(_comparison_count()).alias("left")
        )
        should_split = coalesce("left", lit(0)) <= _MAX_GROWTH_FACTOR * col(
            "comparisons"
        )
        split_keys = store(
            hot_keys.join(split_costs, "key", "left")
            .filter(should_split)
            .select("key"),
            "parted-crowds",
        )
        blocks = self.blocks(col("n_indexed")).alias("blocks")
        selected_subkeys = subkeys.join(split_keys.toDF("parent"), "parent").select(
            "key", blocks
        )
        return split_keys, store(
            entries.drop("parent").join(selected_subkeys, "key"), "parted-lines"
        )

    def _probe_own_block(self, entries: DataFrame) -> DataFrame:
        salted = self._dealt(entries)
        return self._with_earlier_neighbour(salted, salted)

    def _probe_other_blocks(self, entries: DataFrame) -> DataFrame:
        salted = self._dealt(entries)
        other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), col("block"))
        return self._with_earlier_neighbour(
            salted.withColumn("block", explode(other_blocks)), salted
        )

    @staticmethod
    def _dealt(entries: DataFrame) -> DataFrame:
        block = pmod(xxhash64("key", *LINE_KEY), col("blocks"))
        return entries.withColumns({"place": struct(*LINE_KEY), "block": block})

    def _with_earlier_neighbour(
        self, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Return the ``LINE_KEY`` of each probe that matches an earlier line indexed under the same key and block.

        Blocks are repartitioned across all shuffle partitions because their byte size understates their compute cost.
        """
        max_edits = self.max_edits
        num_partitions = shuffle_partition_count(entries.sparkSession)
        is_candidate = (
            (
                bit_count(col("index.parity").bitwiseXOR(col("probe.parity")))
                <= PARITY_FLIPS_PER_EDIT * max_edits
            )
            & (F.abs(col("index.length") - col("probe.length")) <= max_edits)
            & (col("index.place") < col("probe.place"))
        )
        is_match = when(
            is_candidate,
            bounded_edit_distance(col("index.line"), col("probe.line"), max_edits)
            <= max_edits,
        )
        key_conditions = [
            col(f"index.{key}") == col(f"probe.{key}") for key in ("key", "block")
        ]
        index = (
            entries.filter("indexed")
            .repartition(num_partitions, "key", "block")
            .hint("merge")
            .alias("index")
        )
        probes = (
            probes.filter("probing")
            .repartition(num_partitions, "key", "block")
            .alias("probe")
        )
        return probes.join(index, [*key_conditions, is_match], "left_semi").select(
            *LINE_KEY
        )
