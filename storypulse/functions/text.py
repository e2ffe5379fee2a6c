"""Word and sentence tokenization and writing-style features. Null text is treated as empty."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    split,
    struct,
)

from storypulse.functions.arrays import bind_once
from storypulse.functions.numeric import ratio_or_zero

# Whitespace is Unicode White_Space plus the four ASCII separator control characters.
SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

# Pronouns that indicate first-person narration.
FIRST_PERSON_WORDS = ("i", "me", "my", "mine", "myself", "we", "our", "us")

SENTENCE_TERMINATORS = ".!?"
_SENTENCE_BREAK = f"(?<=[{SENTENCE_TERMINATORS}]){SPACE}++"
_ALL_CAPITALS = r"\A[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+\z"


def text_or_empty(text: Column) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def has_words(text: Column) -> Column:
    """Check whether the text contains any non-whitespace character."""
    return text_or_empty(text).rlike(NON_SPACE)


def count_char(text: Column, char: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(char)))


def split_sentences(text: Column) -> Column:
    """Split the untrimmed text on whitespace after '.', '!' or '?'. The last element may be empty."""
    return split(text_or_empty(text), _SENTENCE_BREAK)


def sentences(text: Column) -> Column:
    """Trim the text and return its non-empty sentences."""
    trimmed = regexp_extract(text, f"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)
    return array_remove(split_sentences(trimmed), "")


def starts_with_quote(sentence: Column) -> Column:
    """Check whether a sentence starts with an ASCII double quote."""
    return sentence.startswith('"')


def is_all_capitals(word: Column) -> Column:
    """Check whether a word has at least one uppercase letter and no lowercase letters.

    The range check rejects most words on their first byte, skipping the regex.
    """
    return ~word.between("a", "z~") & word.rlike(_ALL_CAPITALS)


def _word_counts(words: Column) -> Column:
    """Compute the style counts from a word array. A new sentence starts after a word ending in a terminator."""

    def count_if(predicate: Callable) -> Column:
        return size(F.filter(words, predicate))

    def is_sentence_start(index: Column) -> Column:
        return reduce(
            or_,
            [
                words[index - 1].endswith(terminator)
                for terminator in SENTENCE_TERMINATORS
            ],
            index == 0,
        )

    return struct(
        size(words).alias("words"),
        greatest(count_if(lambda _, i: is_sentence_start(i)), lit(1)).alias(
            "sentences"
        ),
        count_if(lambda word, i: starts_with_quote(word) & is_sentence_start(i)).alias(
            "speeches"
        ),
        count_if(lambda word: lower(word).isin(*FIRST_PERSON_WORDS)).alias(
            "first_person"
        ),
        count_if(lambda word: is_all_capitals(word) & (length(word) > 1)).alias(
            "shouted"
        ),
    )


def style_features(text: Column) -> Column:
    """Return a struct of the ten writing-style features, tokenizing the text only once."""
    return style_features_from_counts(
        text,
        bind_once(
            regexp_extract_all(text_or_empty(text), lit(f"{NON_SPACE}++"), 0),
            _word_counts,
        ),
    )


def style_features_from_counts(text: Column, word_counts: Column) -> Column:
    """Compute the ``style_features`` struct from the text and precomputed counts.

    ``word_counts`` is a struct of ``words``, ``sentences``, ``speeches`` (sentences starting with a quote),
    ``first_person`` and ``shouted`` (all-caps words).
    """
    text = text_or_empty(text)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))

    def build_features(counts: Column) -> Column:
        return struct(
            counts.words.alias("word_count"),
            counts.sentences.alias("sentence_count"),
            (counts.words / counts.sentences).alias("avg_sentence_length"),
            greatest(size(non_blank_lines), lit(1)).alias("paragraph_count"),
            count_char(text, "?").alias("question_count"),
            count_char(text, "!").alias("exclaim_count"),
            shiftright(count_char(text, '"'), 1).alias("quote_count"),
            (counts.speeches / counts.sentences).alias("dialogue_ratio"),
            ratio_or_zero(counts.first_person, counts.words).alias(
                "first_person_ratio"
            ),
            ratio_or_zero(counts.shouted, counts.words).alias("uppercase_ratio"),
        )

    return bind_once(word_counts, build_features)
