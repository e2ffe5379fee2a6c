"""Test quality metrics against a pure Python reference, and the ordering and short-circuiting of the rule cascade."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, raise_error

from storypulse.llm import queries, queries_sql
from storypulse.llm.corpus import read_table
from storypulse.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    Rule,
    CascadeStep,
    apply_rules,
    order_rules,
    with_verdict,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    WORD_PATTERN,
    to_sorted_tuples,
    documents,
    edge_case_rows,
    generate_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_cascade(rules):
    return [CascadeStep(rule, 1.0, 0.0) for rule in rules]


def test_metrics_match_python_reference_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "b\t", "#\n", "\r\n", "😀", " "], k=n)))
        for n in range(80)
    ] + edge_case_rows()
    result_df = apply_rules(
        documents(spark, rows, ["n_words", "KEPT", "n_lines"]), report=METRIC_COLUMNS
    )
    expected = [
        (doc_id, "extra", *reference_metrics(text or "")) for doc_id, text in rows
    ]
    assert to_sorted_tuples(
        result_df.select("doc_id", "n_lines", *METRIC_COLUMNS).collect()
    ) == to_sorted_tuples(expected)
    assert {row.doc_id for row in result_df.where("kept").collect()} == {
        9004,
        9005,
        9006,
        None,
    }


def test_each_rule_rejects_expected_text_regardless_of_order(spark):
    clean_text = generate_text(0, 120)
    text_by_rule = {
        None: clean_text,
        "too_short": generate_text(0, 49),
        "repetitive": " ".join([generate_text(0, 30)] * 4),
        "odd_word_length": clean_text.replace(" ", "longerwords "),
        "symbol_heavy": clean_text.replace(" ", "## "),
        "duplicate_lines": clean_text + "\nmenu" * 5,
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
        "teasers": f"{clean_text}...\n{generate_text(1, 20)}…",
    }
    docs_df = documents(spark, enumerate(text_by_rule.values()))
    for rules in (RULES, RULES[::-1]):
        assert {
            row.broken_rule: row.text
            for row in with_verdict(docs_df, make_cascade(rules)).collect()
        } == text_by_rule


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule("trap", lambda metric: raise_error(col("text")).isNull())
    assert (
        with_verdict(
            documents(spark, [(1, "short")]), make_cascade([TOO_SHORT, raising_rule])
        )
        .first()
        .kept
        is False
    )


def test_rules_are_ordered_by_conditional_rejection_rate_per_second():
    rules = [Rule(name, None) for name in ("dear", "cheap", "same as cheap", "rare")]
    outcome_counts = {
        (1, 1, 1, 0): 30,
        (1, 0, 0, 0): 20,
        (0, 0, 0, 1): 7,
        (0, 0, 0, 0): 43,
    }
    steps = order_rules(rules, [10, 1, 1.5, 1], outcome_counts)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "rare",
        "dear",
        "same as cheap",
    ]
    assert [step.rejection for step in steps] == [0.3, 0.1, 20 / 63, 0]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    result_df = queries.quality_rules(spark, data_dir)
    assert_matches_sql(result_df.drop("kept"), queries_sql.QUALITY_MEASURES, data_dir)
    labelled_pdf = result_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert not (labelled_pdf.kept & labelled_pdf.base_failed).any()
    pass_rates = labelled_pdf[~labelled_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
