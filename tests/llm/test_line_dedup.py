"""Tests for line deduplication and bounded edit distance against brute-force references."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, levenshtein

from storypulse.llm.edit_distance import (
    PARITY_FLIPS_PER_EDIT,
    bigram_parity,
    bounded_edit_distance,
)
from storypulse.llm.line_dedup import dedup_lines
from storypulse.llm.segment_join import SegmentJoin
from tests.llm.corpora import (
    WORD_PATTERN,
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
)


def apply_random_edits(text, rng, n_edits, alphabet="abé😀 "):
    for _ in range(n_edits):
        position = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def within(left, right, edits):
    """Return whether the edit distance is at most ``edits``, by recursively trying each edit at the first mismatch."""
    if left == right or edits == 0 or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_length = next(
        (index for index, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )
    return any(
        within(left[prefix_length + a :], right[prefix_length + b :], edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(rows, max_edits, min_near_length):
    seen_lines, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        retained_lines = []
        for line in text.split("\n"):
            edit_limits = [
                max_edits * (min(len(line), len(seen_line)) >= min_near_length)
                for seen_line in seen_lines
            ]
            if not (
                WORD_PATTERN.search(line)
                and any(map(within, seen_lines, [line] * len(seen_lines), edit_limits))
            ):
                retained_lines.append(line)
            if WORD_PATTERN.search(line):
                seen_lines.append(line)
        results[doc_id, text] = "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )
    return [(row[0], *results.get(row, (row[1], 0))) for row in rows]


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_bit_parallel_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 5, 9, 40, 150])))
        for _ in range(3000)
    ]
    pairs_df = spark.createDataFrame(
        [
            (text, apply_random_edits(text, rng, rng.randint(0, 9)))
            for text in originals
        ],
        ["a", "b"],
    )
    distances = (
        pairs_df.select(
            bounded_edit_distance(pairs_df.a, pairs_df.b, limit), levenshtein("a", "b")
        )
        .distinct()
        .collect()
    )
    assert {bounded for bounded, _ in distances} == set(range(limit + 2))
    assert all(bounded == min(exact, limit + 1) for bounded, exact in distances)


@pytest.mark.parametrize(
    "max_edits, min_near_length, block_lines", [(2, 30, 1000), (3, 6, 2), (0, 30, 1000)]
)
def test_dedup_matches_brute_force(spark, max_edits, min_near_length, block_lines):
    rng = random.Random(0)
    originals = [
        generate_text(length, 40)[:length] for length in [*range(4, 64), 119, 120]
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng, rng.randint(0, 4))
        for _ in range(700)
    ]
    lines += ["a line that many documents share"] * 100 + ["", " \r"] * 20
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    rows += [*edge_case_rows(), (None, rows[0][1]), (8000, rows[0][1])]
    docs_df = documents(spark, rows, ["line", "kept", "n_lines", "text_key", "size"])
    actual = dedup_lines(docs_df, max_edits, min_near_length, block_lines).collect()
    expected = brute_force_line_dedup(rows, max_edits, min_near_length)
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_removed) for row in actual
    ) == to_sorted_tuples(expected)
    assert {(row.line, row.kept, row.text_key) for row in actual} == {("extra",) * 3}


def test_finds_near_duplicates_across_blocks_of_skewed_segment(spark):
    # All lines share a prefix. Each copy differs from its original in both other segments, so the prefix is the only matching join key.
    originals = [f"the same opening{generate_text(n, 20)[:32]}" for n in range(60)]
    near_duplicates = [f"{line[:20]}#{line[21:40]}#{line[41:]}" for line in originals]
    result_df = dedup_lines(
        documents(spark, list(enumerate(originals + near_duplicates))), block_lines=10
    )
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_removed").collect()
    ) == to_sorted_tuples((n, int(n >= 60)) for n in range(120))


def test_single_edit_flips_bounded_number_of_parity_bits(spark):
    rng = random.Random(0)
    originals = [
        "".join(rng.choices("abcé😀\r\u2028", k=rng.choice([0, 1, 2, 7, 40])))
        for _ in range(2000)
    ]
    pairs_df = spark.createDataFrame(
        [(text, apply_random_edits(text, rng, 1)) for text in originals], ["a", "b"]
    )
    n_flipped_bits = bit_count(
        bigram_parity(pairs_df.a).bitwiseXOR(bigram_parity(pairs_df.b))
    )
    assert pairs_df.agg(F.max(n_flipped_bits)).first()[0] == PARITY_FLIPS_PER_EDIT


def fill_template(template, rng, field_length, alphabet="0123456789abcdef"):
    return template.format(
        *[
            "".join(rng.choices(alphabet, k=field_length))
            for _ in range(template.count("{}"))
        ]
    )


def test_dedup_of_skewed_templated_lines_matches_brute_force(spark):
    rng = random.Random(1)
    field_length_by_template = {
        "an opening that all these lines share {}": 20,
        "{} and an ending thät they share 😀 too": 14,
        "{} with a fixed middle {}": 12,
        "=" * 30 + "{}": 9,
        "a long line that is numbered at its end {}": 2,
    }
    originals = [
        fill_template(template, rng, field_length)
        for template, field_length in field_length_by_template.items()
        for _ in range(120)
    ]
    lines = originals + [
        apply_random_edits(rng.choice(originals), rng, rng.randint(1, 3))
        for _ in range(400)
    ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    result_df = dedup_lines(documents(spark, rows), block_lines=12).select(
        "doc_id", "text", "n_removed"
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_line_dedup(rows, 2, 30)
    )


def test_templated_lines_are_partitioned_without_cross_block_probes(spark, monkeypatch):
    probe_counts = []
    original_probe = SegmentJoin._probe_other_blocks

    def probe_spy(join, entries_df):
        probe_counts.append(entries_df.filter("probing").count())
        return original_probe(join, entries_df)

    monkeypatch.setattr(SegmentJoin, "_probe_other_blocks", probe_spy)
    rng = random.Random(2)
    shared_text = generate_text("fixed", 30)
    lines = [
        fill_template(template, rng, 36)
        for template in (shared_text + "{}", "{}" + shared_text)
        for _ in range(3000)
    ]
    assert (
        dedup_lines(documents(spark, list(enumerate(lines))))
        .filter("n_removed > 0")
        .count()
        == 0
    )
    assert probe_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
