"""Test the secret scan against a Python regex reference implementation. All credentials are fake."""

import hashlib
import random
import re

from storypulse.llm import queries
from storypulse.llm.secret_scan import DETECTORS, with_secrets
from tests.llm.corpora import to_sorted_tuples, documents, edge_case_rows, generate_text

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_STRING = "madeUp0" * 6
STRONG_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *[ACCESS_KEY, ACCESS_KEY[:17], RANDOM_STRING, "0123abcd"],
    *["ToKen = '", 'API_KEY":', "passwd=", "ſecret=", "user: ann"],
    *[
        "https://db.example.test/x",
        "host=db.example.test:5432",
        " ",
        " ",
        " 😀 ",
        "\n",
        "\n \r\n",
        f" {generate_text(0, 8)} ",
    ],
]


def make_random_rows():
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n % 40))) for n in range(300)]
    return [*rows, *edge_case_rows(), rows[39], (None, rows[38][1]), (37, rows[36][1])]


def brute_force_secret_scan(text, max_distance):
    paragraph_breaks = [match.end() for match in re.finditer(r"\n[ \t\r]*\n", text)]
    matches = [
        (
            match.start(),
            detector_index,
            match.end(),
            detector,
            sum(end <= match.start() for end in paragraph_breaks),
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]
    for start, _, end, detector, paragraph in sorted(matches):
        nearby = [
            other
            for a, _, b, other, other_paragraph in matches
            if other_paragraph == paragraph
            and a <= end + max_distance
            and start <= b + max_distance
        ]
        linked = any(
            (other.role == "secret") != (detector.role == "secret") for other in nearby
        )
        if linked or detector.strong:
            yield start, end, detector.kind, detector.role, linked


def test_spans_and_links_match_brute_force(spark):
    rows = make_random_rows()
    actual = with_secrets(
        documents(spark, rows, ["secrets", "start", "kind"]), reach=25
    ).collect()
    expected = [
        (doc_id, "extra", list(brute_force_secret_scan(text or "", 25)))
        for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.kind, list(map(tuple, row.secrets))) for row in actual
    ) == to_sorted_tuples(expected)
    assert {span.kind for row in actual for span in row.secrets} == {
        detector.kind for detector in DETECTORS
    }


def test_weak_matches_require_nearby_complementary_match(spark):
    expected = {
        f"{ACCESS_KEY} {RANDOM_STRING}": ["access", "random_string"],
        "user=ann\npassword=madeup\nhost=db.example.test": [
            "account",
            "short_assign",
            "host",
        ],
        f"{ACCESS_KEY}\n\n{RANDOM_STRING}": ["access"],
        f"{ACCESS_KEY} {generate_text(0, 100)} {RANDOM_STRING}": ["access"],
        f"{RANDOM_STRING} password=madeup": [],
        "user=ann https://example.test": [],
    }
    actual = with_secrets(documents(spark, enumerate(expected))).collect()
    assert {row.text: [span.kind for span in row.secrets] for row in actual} == expected


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(documents(spark, [])).count() == 0


def test_query_counts_and_hashes_strong_matches(spark, tmp_path):
    def summarize_matches(text):
        spans = [
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                STRONG_PATTERNS.items()
            )
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_length
        ]
        counts = [
            sum(span[1] == pattern_index for span in spans)
            for pattern_index in range(3)
        ]
        return (
            *counts,
            hashlib.sha256(
                ",".join(span[2] for span in sorted(spans)).encode()
            ).hexdigest(),
        )

    rows = make_random_rows()
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.secret_scan(spark, str(tmp_path)).drop("spans").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *summarize_matches(text or "")) for doc_id, text in rows
    )
