"""Test substring deduplication and its count-min sketch against brute-force references."""

import random
from collections import Counter

import pytest

from storypulse.llm import queries, queries_sql
from storypulse.llm.count_min import RepeatSketch
from storypulse.llm.substring_dedup import dedup_substrings
from storypulse.sources.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    WORD_PATTERN,
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
    replace_random_words,
)


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, WORD_PATTERN.findall(text or "")) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else []
        removed = {
            i + k
            for i in starts
            if first_doc_ids[tuple(words[i : i + window])] < doc_id
            for k in range(window)
        }
        yield doc_id, len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


def make_test_rows():
    passage = generate_text("passage", 80)
    story = generate_text("story", 400)
    at_threshold = generate_text("fifty", 50)
    below_threshold = generate_text("forty-nine", 49)
    texts = [
        f"{generate_text(n, 30)} {passage}\n{generate_text(-n, n)}"
        for n in range(1, 40)
    ]
    texts += [
        story,
        story,
        replace_random_words(story, 1, 3),
        story.replace(" ", "\t "),
        generate_text("alone", 60) * 3,
    ]
    texts += [
        f"{generate_text(f'a{n}', 9)}x {shared} {n}"
        for shared in (at_threshold, below_threshold)
        for n in range(2)
    ]
    texts += [at_threshold, below_threshold, f"{passage} between {at_threshold}"]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows(), (None, story)]


@pytest.mark.parametrize("window, keys_per_block", [(50, 16), (7, 10**6)])
def test_dedup_matches_brute_force_for_any_sketch_load(spark, window, keys_per_block):
    rows = make_test_rows()
    docs_df = documents(
        spark, rows, ["text_key", "spans", "n_removed", "start", "odd.name"]
    )
    result_rows = dedup_substrings(docs_df, window, keys_per_block).collect()
    actual = [
        (row.doc_id, row.n_removed, WORD_PATTERN.findall(row.text or ""))
        for row in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_substring_dedup(rows, window)
    )
    assert all(
        (row.doc_id, row.text) in rows for row in result_rows if not row.n_removed
    )
    assert {(row.text_key, row.spans, row["odd.name"]) for row in result_rows} == {
        ("extra",) * 3
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup_substrings(documents(spark, [])).count() == 0


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(0)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(20_000)]
    keys += keys[:500] + keys[:1] * 1000
    rng.shuffle(keys)
    keys_df = spark.createDataFrame(
        [(keys[i : i + 100],) for i in range(0, len(keys), 100)], "keys array<long>"
    )
    sketch = RepeatSketch.of(keys_df, materialize)
    candidates = {
        row.key
        for row in sketch.keep_repeated(
            keys_df.selectExpr("explode(keys) as key"), "key"
        ).collect()
    }
    duplicates = {key for key, count in Counter(keys).items() if count > 1}
    assert duplicates <= candidates and len(candidates - duplicates) < 0.02 * len(keys)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        queries_sql.WORDS_LEFT_AFTER_SUBSTRING_DEDUP,
        data_dir,
    )
