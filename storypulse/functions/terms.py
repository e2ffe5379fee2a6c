"""Unigram and bigram extraction for topic modelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
)

from storypulse.functions.arrays import bind_once, array_indices
from storypulse.functions.text import text_or_empty

WORD_CHARACTER = r"[\p{L}\p{N}_]"
MIN_TOKEN_LENGTH = 2

_TOKEN = f"{WORD_CHARACTER}{{{MIN_TOKEN_LENGTH},}}+"


def word_tokens(text: Column) -> Column:
    """Lowercase the text and extract tokens of two or more letters, numbers or underscores."""
    return regexp_extract_all(lower(text_or_empty(text)), lit(_TOKEN), 0)


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-separated bigrams."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words,
            transform(
                next_words, lambda next_word, i: concat(words[i], lit(" "), next_word)
            ),
        )

    return bind_once(tokens, append_bigrams)


def term_counts(terms: Column) -> Column:
    """Return each distinct term as ``struct<term, occurrences>`` by run-length encoding the sorted array."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.filter(
            array_indices(sorted_terms),
            lambda i: ~sorted_terms[i].eqNullSafe(get(sorted_terms, i + 1)),
        )
        return bind_once(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: count_run(sorted_terms, ends, end, i)
            ),
        )

    def count_run(
        sorted_terms: Column, run_ends: Column, end: Column, run_index: Column
    ) -> Column:
        run_length = end - coalesce(get(run_ends, run_index - 1), lit(-1))
        return struct(
            sorted_terms[end].alias("term"),
            run_length.cast("bigint").alias("occurrences"),
        )

    return bind_once(sort_array(terms), run_length_encode)
