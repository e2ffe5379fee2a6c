"""Term extraction, vocabulary selection and the document-term matrix."""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    count,
    decode,
    desc,
    explode,
    inline,
    lit,
    lower,
    lpad,
    row_number,
    split,
    unhex,
)

from storypulse.functions.terms import (
    WORD_CHARACTER,
    term_counts,
    word_tokens,
    unigrams_and_bigrams,
)
from storypulse.functions.text import text_or_empty
from storypulse.operators.lookup import MAX_INLINE_ENTRIES, LookupFunction, LookupTable
from storypulse.operators.reshape import union_all
from storypulse.operators.term_batches import CodedTerms, extract_content_text
from storypulse.parallel import fits_one_wave, coalesce_batches
from storypulse.shipping import ship_package
from storypulse.sources.scratch import checkpoint, materialize

# Sizes of the candidate list and of each task's sketch, as multiples of the vocabulary size.
_CANDIDATES_PER_TERM = 10
_COUNTERS_PER_TERM = 100

# Materialized documents are cheap to scan, so from this count on a second pass costs less than shuffling rare bigrams.
_DOCUMENTS_WORTH_A_SHORTLIST = 200_000

_BYTES_PER_COUNT_BATCH = 2 << 20
_TEXTS_AT_ONCE = 1000

# Unicode has no letters or numbers beyond its first four planes.
_CODE_POINT_LIMIT = 4 << 16


@dataclass(frozen=True)
class VocabularyLimits:
    """Maximum vocabulary size and the minimum and maximum document frequency of its terms."""

    size: int = 1500
    min_documents: int = 5
    max_document_percent: int = 85


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return MLlib's English stop words as a table, tokenised like the texts so that "aren't" yields "aren"."""
    stop_words_text = lit(" ".join(StopWordsRemover.loadDefaultStopWords("english")))
    return spark.range(1).select(
        explode(array_distinct(word_tokens(stop_words_text))).alias("token")
    )


def build_stop_word_lookup(
    *tables: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> LookupTable:
    """Build a lookup from the union of stop-word tables, such as a language list and a corpus-specific one."""
    tokens = union_all([table.select("token") for table in tables]).distinct()
    return LookupTable(tokens, "token", lit(True), max_inline)


def with_content_words(posts: DataFrame, stop_words: LookupTable) -> DataFrame:
    """Add ``content_words``: the tokens of ``text`` in their original order, with stop words removed."""
    tokens = word_tokens(col("text"))

    def remove_stop_words(lookup: LookupFunction) -> Column:
        return F.filter(tokens, lambda token: lookup(token).isNull())

    return stop_words.annotate(posts, "content_words", tokens, remove_stop_words)


def with_bigrams(posts: DataFrame) -> DataFrame:
    """Replace ``content_words`` with ``terms``, its unigrams and bigrams."""
    return posts.withColumn("terms", unigrams_and_bigrams(col("content_words"))).drop(
        "content_words"
    )


def with_terms(posts: DataFrame, stop_words: LookupTable) -> DataFrame:
    """Add the ``terms`` of ``text``, so that each post can be used as a document."""
    return with_bigrams(with_content_words(posts, stop_words))


def matching_code_points(pattern: str) -> np.ndarray:
    """Return the code points that match a regex. Evaluated in Spark, as Python may use a newer Unicode version."""
    character = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    code_points = (
        SparkSession.active()
        .range(_CODE_POINT_LIMIT)
        .filter(~col("id").between(0xD800, 0xDFFF))
    )
    return code_points.filter(character.rlike(pattern)).toArrow()["id"].to_numpy()


@cache
def _word_character_bitmap() -> np.ndarray:
    """Return a bitmap with one bit per code point, set for word characters."""
    word_char_mask = np.zeros(sys.maxunicode + 1, bool)
    word_char_mask[matching_code_points(WORD_CHARACTER)] = True
    return np.packbits(word_char_mask)


def with_content_text(posts: DataFrame, stop_words: LookupTable) -> DataFrame:
    """Add ``wording``: the content words of ``text`` joined by spaces, which is their preferred storage format."""
    if (inline_stop_words := stop_words.inline_keys) is None:
        content_text = array_join("content_words", " ")
        return (
            with_content_words(posts, stop_words)
            .withColumn("wording", content_text)
            .drop("content_words")
        )
    ship_package(posts.sparkSession)
    bitmap = _word_character_bitmap()

    @arrow_udf("string")
    def content_text_udf(texts: pa.Array) -> pa.Array:
        word_char_mask = np.unpackbits(bitmap).view(bool)
        starts = range(0, len(texts), _TEXTS_AT_ONCE)
        return pa.concat_arrays(
            [
                extract_content_text(
                    texts.slice(start, _TEXTS_AT_ONCE),
                    word_char_mask,
                    inline_stop_words,
                )
                for start in starts
            ]
        )

    return posts.withColumn(
        "wording", content_text_udf(lower(text_or_empty(col("text"))))
    )


def as_documents(posts: DataFrame) -> DataFrame:
    """Derive ``terms`` from ``wording``. Unless ``terms`` is modified, term counting reads only ``wording``."""
    words = array_remove(split("wording", " "), "")
    return posts.drop("terms").select(
        "*", unigrams_and_bigrams(words).alias("terms", metadata={"source": "wording"})
    )


def select_term_column(documents: DataFrame) -> str:
    """Return the name of the cheapest column to read the documents' terms from."""
    source = documents.schema["terms"].metadata.get("source")
    return source if source in documents.columns else "terms"


def materialize_documents(
    posts: DataFrame, stop_words: LookupTable, *keep: str
) -> DataFrame:
    """Tokenise the texts once and materialize the result, for jobs that read ``terms`` more than once."""
    return as_documents(
        materialize(
            with_content_text(posts, stop_words).select(*keep, "wording"),
            "content-words",
        )
    )


def count_terms_per_document(documents: DataFrame, *keep: str) -> DataFrame:
    """Return one row per document and distinct ``term``, with its ``occurrences``. Requires no shuffle."""
    return documents.select(*keep, inline(term_counts(col("terms"))))


def _count_batch_terms(
    wanted: pa.Array | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _BYTES_PER_COUNT_BATCH):
        terms = (
            CodedTerms.of(batch[0])
            if wanted is None
            else CodedTerms.of(batch[0]).among(wanted)
        )
        encoded = pa.array(terms.codes).dictionary_encode()
        term_ids, codes = encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
        doc_term_keys, sort_order = np.sort(terms.rows << 32 | term_ids), np.argsort(
            codes
        )
        deduplicated_ids = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0].astype(
            np.int32
        )
        doc_count, occurrences = (
            np.bincount(ids)[sort_order] for ids in (deduplicated_ids, term_ids)
        )
        yield pa.record_batch(
            {
                "term": terms.spelled(codes[sort_order]),
                "doc_count": doc_count,
                "occurrences": occurrences,
            }
        )


def _partial_term_counts(
    documents: DataFrame, wanted: pa.Array | None = None
) -> DataFrame:
    """Pre-aggregate ``doc_count`` and ``occurrences`` for each ``wanted`` term, per batch of a few thousand documents."""
    ship_package(documents.sparkSession)
    schema = "term string, doc_count bigint, occurrences bigint"
    return documents.select(select_term_column(documents)).mapInArrow(
        partial(_count_batch_terms, wanted), schema
    )


def build_vocabulary(
    documents: DataFrame,
    size: int = VocabularyLimits.size,
    min_documents: int = VocabularyLimits.min_documents,
    max_document_percent: int = VocabularyLimits.max_document_percent,
) -> DataFrame:
    """Return the ``size`` most frequent terms whose document frequency is within the given limits.

    Ties are broken by code-point order, which also determines ``term_index``.

    Counting every bigram of a large corpus would shuffle about as much data as the corpus itself, so
    only candidate terms from a sketch are counted. If a term outside the candidates could still make
    the vocabulary, this falls back to counting all terms. The result is exact in both cases.
    """
    num_documents = documents.select(count("*")).scalar()
    is_eligible = (col("doc_count") >= min_documents) & (
        col("doc_count") * 100 <= num_documents * max_document_percent
    )

    def select_top_terms(partial_counts: DataFrame) -> DataFrame:
        return (
            partial_counts.groupBy("term")
            .agg(
                F.sum("doc_count").alias("doc_count"),
                F.sum("occurrences").alias("occurrences"),
            )
            .filter(is_eligible)
            .orderBy(desc("occurrences"), "term")
            .limit(size)
            .withColumn("term_index", row_number().over(Window.orderBy("term")) - 1)
            .select("term", "term_index", "doc_count", "occurrences")
        )

    is_materialized = select_term_column(documents) == "wording"
    if not fits_one_wave(documents) or (
        is_materialized and documents.count() >= _DOCUMENTS_WORTH_A_SHORTLIST
    ):
        candidates, upper_bound = _find_candidate_terms(
            documents, _CANDIDATES_PER_TERM * size, _COUNTERS_PER_TERM * size
        )
        vocabulary = checkpoint(
            select_top_terms(_partial_term_counts(documents, candidates))
        )
        if vocabulary.filter(col("occurrences") > upper_bound).count() == size:
            return vocabulary
    return select_top_terms(_partial_term_counts(documents))


def _find_candidate_terms(
    documents: DataFrame, length: int, counters: int
) -> tuple[pa.Array, float]:
    """Return the terms estimated to be most frequent, and an upper bound on the count of any other term."""
    heavy_hitters = checkpoint(_estimate_heavy_hitters(documents, length, counters))
    (upper_bound,) = heavy_hitters.agg(
        F.min("occurrences") + F.max("total_occurrences") / counters
    ).first()
    return heavy_hitters.select("term").toArrow()[0].combine_chunks(), (
        math.inf if upper_bound is None else upper_bound
    )


def build_document_term_matrix(
    documents: DataFrame, *keep: str, size: int = VocabularyLimits.size
) -> DataFrame:
    """Return raw term counts over a vocabulary built from the same documents, one row per non-zero entry."""
    vocabulary = build_vocabulary(documents, size).select("term", "term_index")
    entries = count_terms_per_document(documents, *keep).join(
        broadcast(vocabulary), "term"
    )
    return entries.select(*keep, "term_index", "term", "occurrences")


def frequent_terms(
    documents: DataFrame, min_support: float = 1 / 5000, error: float = 1 / 50000
) -> DataFrame:
    """Find terms that make up at least ``min_support`` of all occurrences, in one pass with bounded memory.

    Counts are underestimated by at most ``error`` times the total, so terms with support as low as
    ``min_support - error`` may also be returned.
    """
    threshold = min_support - error
    heavy_hitters = _estimate_heavy_hitters(
        documents, length=math.ceil(1 / threshold), counters=math.ceil(1 / error)
    )
    return heavy_hitters.filter(
        col("occurrences") >= col("total_occurrences") * threshold
    )


def _estimate_heavy_hitters(
    documents: DataFrame, length: int, counters: int
) -> DataFrame:
    """Return the terms with the highest estimated ``occurrences``, along with the exact ``total_occurrences``.

    Each task keeps a Misra-Gries sketch instead of the long tail of rare bigrams, and only its counters
    are shuffled. Counts are never overestimated, and are underestimated by at most ``total / counters``.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, followed by its exact total in a row with a null term."""
        sketch = pa.schema(
            {"term": pa.string(), "occurrences": pa.int64()}
        ).empty_table()
        total = 0
        for batch in batches:
            terms = CodedTerms.of(batch[0])
            total += len(terms.codes)
            codes, counts = np.unique(terms.codes, return_counts=True)
            batch_counts = pa.table(
                [terms.spelled(codes), counts], schema=sketch.schema
            )
            grouped = pa.concat_tables([sketch, batch_counts]).group_by(
                "term", use_threads=False
            )
            merged_terms, counts = grouped.aggregate([("occurrences", "sum")]).columns
            counts = counts.to_numpy()
            decrement = (
                np.partition(counts, -counters)[-counters]
                if len(counts) > counters
                else 0
            )
            sketch = pa.table(
                [merged_terms, counts - decrement], schema=sketch.schema
            ).filter(counts > decrement)
        yield from sketch.to_batches()
        yield pa.record_batch([[None], [total]], schema=sketch.schema)

    ship_package(documents.sparkSession)
    sketches = documents.select(select_term_column(documents)).mapInArrow(
        sketch_partition, "term string, occurrences bigint"
    )
    # The null-term total row sorts ahead of every term, so the limit needs one extra row.
    return (
        sketches.groupBy("term")
        .agg(F.sum("occurrences").alias("occurrences"))
        .orderBy(desc("occurrences"), "term")
        .limit(length + 1)
        .withColumn(
            "total_occurrences", F.max("occurrences").over(Window.partitionBy())
        )
        .dropna()
    )
