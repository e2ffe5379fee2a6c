"""Rule-based named entity recognition: detect names by capitalisation, label them by gazetteer and cue words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    ltrim,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from storypulse.functions.text import text_or_empty

# A preceding title indicates a person. Cue words occur within the name and are listed in priority order.
TITLES = ("Dr", "Mr", "Mrs", "Ms")
CUE_WORDS = {"University": "ORGANIZATION", "River": "LOCATION", "Bridge": "FACILITY"}
PERSON = "PERSON"

# Java lookbehind only steps by full code points if the pattern contains a literal character above U+FFFF.
_LETTER = "[\\p{L}\N{DESERET CAPITAL LETTER LONG I}]"
_TITLE = f"(?:{'|'.join(TITLES)})"
_NAME_WORD = rf"(?!{_TITLE}(?!\p{{L}}))\p{{Lu}}\p{{L}}++"
_NAME = rf"(?=\p{{Lu}})(?<!{_LETTER}){_NAME_WORD}(?: {_NAME_WORD})*+"

# A match includes its context as a prefix: ". " after a title, or a space for a mid-sentence name.
_AFTER_TITLE = rf"\. (?<=(?<!{_LETTER}){_TITLE}\. )"
_INSIDE_SENTENCE = rf" (?=\p{{Lu}})(?<=[{_LETTER},] )"
_NAME_IN_CONTEXT = f"(?:{_AFTER_TITLE}|{_INSIDE_SENTENCE})?{_NAME}"


def extract_candidate_names(text: Column) -> Column:
    """Extract sequences of capitalised words in text order, as ``struct<entity, titled, mid_sentence>``."""
    return transform(
        regexp_extract_all(text_or_empty(text), lit(_NAME_IN_CONTEXT), 0),
        lambda match: struct(
            ltrim(match, lit(". ")).alias("entity"),
            match.startswith(".").alias("titled"),
            match.startswith(" ").alias("mid_sentence"),
        ),
    )


def extract_entity_mentions(
    text: Column, lookup_label: Callable[[Column], Column]
) -> Column:
    """Extract entity mentions in text order, including duplicates, as ``struct<entity, label>``.

    ``lookup_label`` returns a name's gazetteer label or null. A single word not in the gazetteer is only
    accepted after a title or mid-sentence, since any word is capitalised at the start of a sentence.
    """

    def label_candidate(candidate: Column) -> Column:
        padded_name = concat(lit(" "), candidate.entity, lit(" "))
        cue_labels = [
            when(padded_name.contains(f" {word} "), label)
            for word, label in CUE_WORDS.items()
        ]
        label = coalesce(
            lookup_label(candidate.entity),
            when(candidate.titled, PERSON),
            when(
                candidate.mid_sentence | candidate.entity.contains(" "),
                coalesce(*cue_labels, lit(PERSON)),
            ),
        )
        return struct(candidate.entity.alias("entity"), label.alias("label"))

    return F.filter(
        transform(extract_candidate_names(text), label_candidate),
        lambda x: x.label.isNotNull(),
    )
