"""Shared helpers for corpus operators: reading tables, splitting text and joining results back to documents.

Operators require the columns ``doc_id`` and ``text`` and treat null text as empty. Operators that return
documents pass other columns through, overwriting any that share a name with a result column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    xxhash64,
)

from storypulse.parallel import rebalance_if_small
from storypulse.sources import files

WORD = r"[^\x20\x09-\x0D]+"

# Results are keyed by id and text hash, so rows with a duplicate id but different text keep separate results.
DOCUMENT_KEY = ["doc_id", "text_key"]

# Writer options for intermediate tables that are about as large as the corpus.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(files.join_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table. A single small file is repartitioned across cores to avoid running as one task."""
    documents = read_table(spark, data_dir, "documents")
    return (
        rebalance_if_small(documents)
        if files.is_file(spark, files.join_path(data_dir, "documents.parquet"))
        else documents
    )


def document_text() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds, keeping blank lines."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return btrim(text, lit(" \t\n\x0b\x0c\r")) != ""


def fingerprint(text: Column) -> list[Column]:
    """Return a 128-bit hash of non-null text as the columns ``high`` and ``low``, to shuffle instead of the text."""
    return [
        xxhash64(text).alias("high"),
        xxhash64(octet_length(text), text).alias("low"),
    ]


def _text_key() -> Column:
    return F.hash(document_text())


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, with null text replaced by the empty string."""
    return docs.select(
        col("doc_id").cast("long"),
        _text_key().alias("text_key"),
        document_text().alias("text"),
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Like :func:`select_keyed_texts`, but drops rows with a null id, which have no position in the corpus order."""
    return select_keyed_texts(docs).filter(col("doc_id").isNotNull())


def _temp_column_name(docs: DataFrame) -> str:
    """Return a column name longer than any existing one, so it cannot collide."""
    return "found".rjust(max(map(len, docs.columns)) + 1, "_")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, overwriting any with the same name."""
    temp_col = _temp_column_name(docs)
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to the documents and add the fields of the struct returned by ``derive_fields``.

    ``derive_fields`` receives each document's result row as a struct, or null if there is no match. ``results`` has
    at most one row per ``DOCUMENT_KEY``, or per ``doc_id`` if it has no ``text_key``. It grows with the corpus, so it
    is never broadcast. Only document columns used downstream are shuffled, and a hash join avoids sorting the texts.
    """
    key_col = _temp_column_name(docs)
    result_col = f"_{key_col}"
    keyed = docs.withColumn(key_col, _text_key())
    doc_id = col("doc_id").cast("long")
    result_structs = results.select(struct("*").alias(result_col)).hint("shuffle_hash")
    if "text_key" in results.columns:
        join_condition = doc_id.eqNullSafe(col(result_col).doc_id) & (
            col(key_col) == col(result_col).text_key
        )
        joined = keyed.join(result_structs, join_condition, "left")
    else:
        # Rows with a null id never match and would skew the join by all landing in one partition.
        joined_with_id = keyed.filter(doc_id.isNotNull()).join(
            result_structs, doc_id == col(result_col).doc_id, "left"
        )
        joined = joined_with_id.unionByName(
            keyed.filter(doc_id.isNull()), allowMissingColumns=True
        )
    return with_struct_fields(joined, derive_fields(col(result_col))).drop(
        key_col, result_col
    )
