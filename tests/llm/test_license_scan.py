"""Tests for the license scan against a brute-force reference that tries every template at every word position."""

import random
import re

import pytest

from storypulse.llm import queries
from storypulse.llm.license_scan import (
    POSITION_TOLERANCE,
    TEMPLATES,
    LicenseTemplate,
    inverse_document_frequencies,
    rare_word_postings,
    with_licenses,
)
from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows


def brute_force_license_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )

    def occurs_at_any(phrase, positions):
        return any(
            words[position : position + len(phrase)] == phrase
            for position in positions
            if position >= 0
        )

    matches = []
    for template_index, ((first_offset, first_phrase), *other_phrases) in enumerate(
        template.key_phrases for template in TEMPLATES
    ):
        for start in (
            position
            for position in range(len(words))
            if occurs_at_any(first_phrase, [position])
        ):
            window_start = start - first_offset - POSITION_TOLERANCE
            if all(
                occurs_at_any(
                    phrase,
                    range(
                        window_start + offset,
                        window_start + offset + 2 * POSITION_TOLERANCE + 1,
                    ),
                )
                for offset, phrase in other_phrases
            ):
                matches.append((start, template_index))
    return len(words), sorted(matches)


def test_scan_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        fragment
        for template in TEMPLATES
        for fragment in [template.wording, *re.split(r"[\[\]]", template.wording)]
    ]
    fragments += [
        "CC",
        "cc_by",
        "MİT license",
        "apache licensé",
        "GNU General",
        "public\nLICENSE",
    ] * 5
    rows = [(n, " ".join(rng.choices(fragments, k=n % 25))) for n in range(200)]
    rows += [*edge_case_rows(), rows[24], (None, rows[23][1])]
    result_rows = with_licenses(
        documents(spark, rows, ["licenses", "word", "n_words"])
    ).collect()
    actual = [
        (row.doc_id, row.n_words, [match[:2] for match in row.licenses])
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *brute_force_license_scan(text or "")) for doc_id, text in rows
    )


def test_template_is_indexed_by_rarest_words_in_corpus(spark):
    template = LicenseTemplate("own", "[free for any good use]")
    docs_df = documents(spark, [(1, "for any use"), (2, "for any"), (3, None)])
    idf = inverse_document_frequencies(docs_df, template.words)
    assert {
        word: postings[0]["offset"]
        for word, postings in rare_word_postings([template], idf).items()
    } == {
        "free": 0,
        "good": 3,
        "use": 4,
    }


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="key phrases"):
        LicenseTemplate("own", "no brackets")


def test_empty_input_returns_no_rows(spark):
    assert with_licenses(documents(spark, [])).count() == 0


def test_query_reports_license_families_and_versions(spark, tmp_path):
    texts = [
        "Licensed under the Apache License, Version 2.0. Or CC-BY.",
        "An MIT license",
        "All rights reserved",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_tuples(queries.license_scan(spark, str(tmp_path)).collect()) == [
        (0, 11, 2, 3, 9, "apache,cc-by", "apache,apache-2.0,cc-by", 1.0),
        (1, 3, 1, 1, 1, "mit", "mit", 0.25),
        (2, 3, 0, None, None, "", "all-rights-reserved", 0.375),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
