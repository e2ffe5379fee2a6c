"""Detect license names and notices with a positional inverted index, using only built-in Spark functions.

The first pass computes the document frequency of each license word. Each template is then indexed by its anchor
words: the words of its first key phrase with the highest inverse document frequency (IDF), stored with their
offsets. The second pass looks up each document's words in the index. Postings that agree on a start position form
a candidate, and only candidates are verified against the template's required key phrases. Corpus statistics affect
the choice of anchors, and therefore the cost, but never the result. Only the word counts are shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_intersect,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
)

from storypulse.functions.arrays import bind_once, literal_array, array_indices
from storypulse.llm.corpus import document_text, with_struct_fields

ANCHOR_WORDS = 3
POSITION_TOLERANCE = 6

# The index is embedded in the query plan as a literal, so the total template length is capped.
MAX_TEMPLATE_WORDS = 100_000

# A full match of a template with at least this many words scores 1.0; shorter templates score proportionally less.
_FULL_CONFIDENCE_WORDS = 8
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(str.maketrans(_UPPER, _LOWER)))


def license_words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return regexp_extract_all(translate(text, _UPPER, _LOWER), lit(_WORD), 0)


@dataclass(frozen=True)
class LicenseTemplate:
    """The standard wording of a license name or notice, with required key phrases marked by square brackets."""

    label: str
    wording: str

    def __post_init__(self):
        if not (self.key_phrases and all(phrase for _, phrase in self.key_phrases)):
            raise ValueError(
                f"The template for {self.label} needs key phrases of at least one word."
            )

    @property
    def words(self) -> list[str]:
        """The tokenized wording."""
        return _tokenize(self.wording)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and tokens of each key phrase."""
        matches = re.finditer(r"\[(.*?)\]", self.wording, re.DOTALL)
        return [
            (len(_tokenize(self.wording[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]


# Name-only templates for the most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "[GNU General Public License]"),
    LicenseTemplate("apache", "[Apache License]"),
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("mit", "[MIT License]"),
)

# Standard notices and opening sentences of public licenses.
NOTICES = (
    LicenseTemplate(
        "gpl-2.0", "under the terms of the [GNU General Public License], [version 2]"
    ),
    LicenseTemplate(
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation either [version 2]",
    ),
    LicenseTemplate(
        "gpl-3.0", "under the terms of the [GNU General Public License], [version 3]"
    ),
    LicenseTemplate(
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation either [version 3]",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    LicenseTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software [for any purpose]",
    ),
    LicenseTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms] with or without modification [are permitted]",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate("cc0", "dedicated to the public domain under [CC0] 1.0"),
    LicenseTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    LicenseTemplate("cc-by-sa", "licensed under [CC BY-SA] 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a [Creative Commons Attribution]-[ShareAlike] 4.0 International License",
    ),
    LicenseTemplate("cc-by-nc", "licensed under [CC BY-NC] 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution]-[NonCommercial] 4.0 International License",
    ),
    LicenseTemplate("cc-by-nd", "licensed under [CC BY-ND] 4.0"),
    LicenseTemplate(
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution]-[NoDerivatives] 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
)
TEMPLATES = FAMILY_NAMES + NOTICES


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word across all documents."""
    vocab_words = array_intersect(
        license_words(document_text()), literal_array(vocabulary)
    )
    # Append an empty-string sentinel (never a real token) to every document to get the document count in the same pass.
    doc_counts = dict(
        docs.select(explode(array_append(vocab_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def rare_word_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Build an inverted index from each anchor word to its templates and its offset in their first key phrase."""
    postings = defaultdict(list)
    for template_index, template in enumerate(templates):
        _, first_phrase = template.key_phrases[0]
        for offset in sorted(
            range(len(first_phrase)), key=lambda pos: -idf[first_phrase[pos]]
        )[:ANCHOR_WORDS]:
            postings[first_phrase[offset]].append(
                {"template": template_index, "offset": offset}
            )
    return dict(postings)


def _template_table(templates: Sequence[LicenseTemplate]) -> Column:
    """Encode the templates as a constant array column, with phrase offsets relative to the first key phrase."""
    records = []
    for template in templates:
        first_pos, first_phrase = template.key_phrases[0]
        phrases = [
            {
                "offset": pos - first_pos,
                "size": len(phrase),
                "slack": POSITION_TOLERANCE * (pos > first_pos),
                "text": " ".join(phrase),
            }
            for pos, phrase in template.key_phrases
        ]
        num_anchors = min(len(first_phrase), ANCHOR_WORDS)
        records.append(
            {
                "label": template.label,
                "words": template.words,
                "lead": first_pos,
                "anchors": num_anchors,
                "phrases": phrases,
            }
        )
    phrase_type = "struct<offset: int, size: int, slack: int, text: string>"
    return from_json(
        lit(json.dumps(records)),
        f"array<struct<label: string, words: array<string>, lead: int, anchors: int, phrases: array<{phrase_type}>>>",
    )


def _find_candidates(
    tokens: Column, postings: Mapping[str, list[dict]], template_table: Column
) -> Column:
    """Return the ``(word, template)`` pairs where all of the template's anchors imply the same start position."""
    index = from_json(
        lit(json.dumps(postings)),
        "map<string, array<struct<template: int, offset: int>>>",
    )

    def lookup_hits(pos: Column) -> Column:
        return transform(
            index[tokens[pos]],
            lambda posting: struct(
                (pos - posting.offset).alias("word"), posting.template.alias("template")
            ),
        )

    def require_all_anchors(hits: Column) -> Column:
        return F.filter(
            hits,
            lambda hit, i: hit
            == get(hits, i + template_table[hit.template].anchors - 1),
        )

    anchor_positions = F.filter(
        array_indices(tokens), lambda pos: tokens[pos].isin(list(postings))
    )
    return bind_once(
        sort_array(flatten(transform(anchor_positions, lookup_hits))),
        require_all_anchors,
    )


def _verify_candidates(
    tokens: Column, candidates: Column, template_table: Column
) -> Column:
    """Keep candidates that have every key phrase near its expected position, and add their label and score."""

    def slice_window(start: Column, size: Column, tolerance: Column | int) -> Column:
        window_start = greatest(start - tolerance, lit(0))
        return F.slice(
            tokens,
            window_start + 1,
            greatest(start + size + tolerance - window_start, lit(0)),
        )

    def has_key_phrases(candidate: Column) -> Column:
        def contains_phrase(phrase: Column) -> Column:
            window = slice_window(
                candidate.word + phrase.offset, phrase.size, phrase.slack
            )
            padded_window, padded_phrase = [
                concat_ws(" ", lit(""), words, lit(""))
                for words in (window, phrase.text)
            ]
            return padded_window.contains(padded_phrase)

        return forall(template_table[candidate.template].phrases, contains_phrase)

    def score_candidate(candidate: Column) -> Column:
        template = template_table[candidate.template]
        window = slice_window(
            candidate.word - template.lead, F.size(template.words), POSITION_TOLERANCE
        )
        coverage = F.size(array_intersect(template.words, window)) / F.size(
            array_distinct(template.words)
        )
        weight = least(F.size(template.words) / _FULL_CONFIDENCE_WORDS, lit(1.0))
        return candidate.withField("label", template.label).withField(
            "score", coverage * weight
        )

    return transform(F.filter(candidates, has_key_phrases), score_candidate)


def with_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full text, ordered by position.

    A template matches at its first key phrase if every other key phrase is within ``POSITION_TOLERANCE`` words
    of its expected position. Each match has ``word`` (the 0-based word position), ``template`` (an index into
    ``templates``), ``label`` and ``score`` (the fraction of the wording found there, discounted for short
    templates). Null and empty texts, and texts with no match, get an empty array. Rows are scanned
    independently, regardless of ids or duplicates. Empty input produces empty output.
    """
    if sum(len(template.words) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates have over {MAX_TEMPLATE_WORDS} words; scan with a part of them at a time."
        )
    vocabulary = sorted(
        {word for template in templates for word in template.key_phrases[0][1]}
    )
    postings = rare_word_postings(
        templates, inverse_document_frequencies(docs, vocabulary)
    )
    template_table = _template_table(templates)

    def scan(tokens: Column) -> Column:
        matches = _verify_candidates(
            tokens, _find_candidates(tokens, postings, template_table), template_table
        )
        return struct(
            F.size(tokens).cast("long").alias("n_words"), matches.alias("licenses")
        )

    return with_struct_fields(docs, bind_once(license_words(document_text()), scan))
