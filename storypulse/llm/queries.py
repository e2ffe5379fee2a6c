"""Predefined queries that run each corpus operator on a full table and report the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from storypulse.llm.corpus import read_documents, read_table, document_text, words
from storypulse.llm.decontamination import with_contamination
from storypulse.llm.jaccard_join import with_duplicate_classes
from storypulse.llm.license_scan import FAMILY_NAMES, with_licenses
from storypulse.llm.line_dedup import dedup_lines
from storypulse.llm.packing import pack_documents
from storypulse.llm.prefix_trie import build_prefix_trie
from storypulse.llm.quality_classifier import fit_quality_model, with_quality_score
from storypulse.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules
from storypulse.llm.secret_scan import STRONG_DETECTORS, with_secrets
from storypulse.llm.source_divergence import audit_sources
from storypulse.llm.substring_dedup import dedup_substrings
from storypulse.llm.suffix_dedup import dedup_bytes
from storypulse.llm.token_files import read_token_files, write_token_files
from storypulse.llm.tokens import Vocabulary
from storypulse.sources.scratch import create_scratch_dir

TOP_DISTINCTIVE_TERMS = 50


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures, whether it is too short or repetitive, and whether it passes all rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = TOO_SHORT.broken(col) | REPETITIVE.broken(col)
    evaluated = apply_rules(read_documents(spark, data_dir), report=measures)
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of strong credential matches, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    return with_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's mentions of common license families, all its license labels and its best match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    family_matches = F.filter(
        "licenses", lambda match: match.template < len(FAMILY_NAMES)
    )
    return with_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.word).cast("long").alias("first_word"),
        array_max(family_matches.word).cast("long").alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in earlier documents, and hash the remaining words."""
    deduped = dedup_substrings(read_documents(spark, data_dir)).withColumn(
        "kept", words(document_text())
    )
    return deduped.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_documents(spark, data_dir), Vocabulary.load(spark))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as encoded token ids, read them back, and return each one's offset and checksum."""
    output_dir = create_scratch_dir(spark, "token-files")
    write_token_files(
        read_documents(spark, data_dir), output_dir, Vocabulary.load(spark)
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained with one third of the labels held out."""
    documents = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    scored = with_quality_score(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and number of links (five-word shingle Jaccard similarity >= 0.8)."""
    return with_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy, quote or paraphrase benchmark items, and list the leaked items."""
    flagged = with_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    leaked_items = array_join(col("leaked_items").cast("array<string>"), ",")
    return flagged.select(
        "doc_id", "contaminated", "lcs_share", leaked_items.alias("leaked_items")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings seen in earlier documents, and hash the remaining bytes."""
    return dedup_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        (length("kept") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return one row per conversation prefix, with its conversation count, branching and words saved by caching."""
    nodes = (
        build_prefix_trie(turns, conversations)
        .with_ends_digest()
        .withColumnRenamed("saved_words", "saved_tokens")
    )
    count_cols = "n_convs", "n_children", "n_leaves", "saved_tokens"
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *count_cols, "ends_sha256"
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per language and source, the distance to every other source and the most distinctive terms."""
    audit = audit_sources(read_documents(spark, data_dir))
    columns = ("lang", "source", "part", "item", "value", "rank")
    pairs = audit.distances().select(
        "lang", "source", lit("pair"), "other", "distance", "place"
    )
    terms = audit.marked_terms(TOP_DISTINCTIVE_TERMS).select(
        "lang", "source", lit("term"), "term", "excess", "place"
    )
    return pairs.union(terms).toDF(*columns)
