"""Key-value lookup tables for use in per-row text expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from storypulse.operators.joins import with_group_summary

MAX_INLINE_ENTRIES = 100_000
_ENTRIES_PER_BUCKET = 4

LookupFunction = Callable[[Column], Column]


class LookupTable:
    """A table of unique string keys and their values, usable inside higher-order array functions.

    A table of up to ``max_inline`` entries is inlined in the query plan as a literal, so lookups need no
    shuffle. A larger table is joined on the keys in each text, and its ``inline_keys`` is None.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        value: Column | str,
        max_inline: int = MAX_INLINE_ENTRIES,
    ):
        self._entries = (
            table.select(key, value).toDF("key", "value").filter(col("key").isNotNull())
        )
        head = (
            self._entries.withColumn("hash", F.hash("key"))
            .limit(max_inline + 1)
            .toArrow()
        )
        self._inline = (
            self._hash_table(head.to_pylist()) if len(head) <= max_inline else None
        )
        self.inline_keys = (
            None if self._inline is None else head["key"].combine_chunks()
        )
        self.inline_values = (
            None if self._inline is None else head["value"].combine_chunks()
        )

    def annotate(
        self,
        df: DataFrame,
        name: str,
        keys: Column,
        compute: Callable[[LookupFunction], Column],
    ) -> DataFrame:
        """Add the column ``name`` as ``compute(lookup)``, where ``lookup(key)`` returns the key's value or null.

        ``keys`` is an array column of all the keys that the expression may look up for a row.
        """
        if self._inline is not None:
            return df.withColumn(name, compute(self._inline))
        if df.isStreaming:
            raise ValueError(
                "This word list is too long to inline; apply it to each batch of the stream instead."
            )

        keyed = df.withColumn("_digest", sha2(to_json(keys), 256))
        lookup_keys = keyed.select(
            "_digest", explode(array_distinct(keys)).alias("key")
        )
        matches = (
            with_group_summary(lookup_keys, self._entries, ["key"])
            .filter(col("value").isNotNull())
            .groupBy("_digest")
            .agg(map_from_entries(collect_set(struct("key", "value"))).alias("_found"))
        )
        # AQE's skew join optimisation applies only if both sides come directly from a shuffle.
        # Joining on an expression of the digest ensures that they do.
        matches = matches.select(unhex("_digest").alias("_found_for"), "_found")
        return (
            keyed.join(matches, unhex("_digest") == col("_found_for"), "left")
            .withColumn(name, compute(lambda key: col("_found")[key]))
            .drop("_digest", "_found_for", "_found")
        )

    def _hash_table(self, entries: list[dict]) -> LookupFunction:
        """Build a lookup over many small hash-bucketed maps, because Spark map lookups are linear scans."""
        buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
        for entry in entries:
            buckets[entry["hash"] % len(buckets)][entry["key"]] = entry["value"]
        table_type = ArrayType(
            MapType(StringType(), self._entries.schema["value"].dataType)
        )
        table = from_json(lit(json.dumps(buckets, separators=(",", ":"))), table_type)
        return lambda key: table[pmod(F.hash(key), lit(len(buckets)))][key]
