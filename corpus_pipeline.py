"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir`` is the
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns only
the ``documents`` columns. Nulls outside ``doc_id`` and ``text`` pass through, null text is treated as empty, and
empty input produces empty output. Texts are processed in full, without truncation.

``STAGES`` runs line deduplication before near-duplicate detection. This strips the lines a near-duplicate shares with
its original, so the remainder often goes undetected. ``NEAR_DEDUP_FIRST_STAGES`` drops such documents entirely.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from storypulse.llm.corpus import read_documents, read_table
from storypulse.llm.decontamination import with_contamination
from storypulse.llm.jaccard_join import with_duplicate_classes
from storypulse.llm.line_dedup import dedup_lines
from storypulse.llm.packing import pack_documents
from storypulse.llm.quality_classifier import fit_quality_model, with_quality_score
from storypulse.llm.tokens import Vocabulary
from storypulse.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and keep documents scoring at least 0.5.

    Each row is scored independently on its text, so duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return (
        with_quality_score(docs, model).filter("score >= 0.5").select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that have no lines left.

    The first occurrence in the document with the lowest ID is kept. Null or blank texts, rows with a null ID and
    duplicate rows are preserved.
    """
    deduped_df = dedup_lines(docs).filter("n_removed = 0 or n_removed < n_lines")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each class of exact and near-duplicates, and drop duplicate rows.

    Distinct texts sharing that ID are all kept, as are null or blank texts and rows with a null ID.
    """
    canonical_df = with_duplicate_classes(docs).filter(
        col("class_id").eqNullSafe(col("doc_id"))
    )
    return canonical_df.select(*DOCUMENT_COLUMNS).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy, quote or paraphrase a benchmark item.

    Null or blank texts are kept. Duplicate rows and rows with a null ID are checked like any other row.
    """
    flagged_df = with_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter("not contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks, with token IDs and positions in 1,024-token sequences.

    Every row is packed; null text produces only the end token. Ties in length are broken by a hash of ID and content.
    """
    return pack_documents(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]
NEAR_DEDUP_FIRST_STAGES = [STAGES[0], STAGES[2], STAGES[1], *STAGES[3:]]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
