"""Heuristic quality rules, applied as a short-circuit cascade of built-in Spark expressions.

A document is kept if it passes every rule, so rule order affects only performance.
:func:`plan_cascade` profiles each rule's runtime and rejections on a sample and orders the rules by
rejections per second. :func:`with_verdict` then stops at the first rule a document fails.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from storypulse.functions.arrays import bind_once, array_indices
from storypulse.llm.corpus import (
    has_word,
    lines,
    document_text,
    with_struct_fields,
    words,
)
from storypulse.sources.scratch import materialize

REPEAT_WINDOW = 3
SAMPLE_ROWS = 2_000

# Minimum rule cost. Keeps rejections per second finite when a rule is no slower than scanning the sample.
_MIN_COST_SECONDS = 1e-3


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once in the text.

    Sorting makes duplicate n-grams adjacent, which keeps the cost near linear for any text.
    """

    def sorted_ngrams(word_array: Column) -> Column:
        def ngram_at(start: Column) -> Column:
            digest = xxhash64(
                *[word_array[start + offset] for offset in range(REPEAT_WINDOW)]
            )
            return struct(digest.alias("digest"), start.alias("start"))

        starts = F.slice(
            array_indices(word_array),
            1,
            greatest(size(word_array) - REPEAT_WINDOW + 1, lit(0)),
        )
        return sort_array(transform(starts, ngram_at))

    def repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.digest.isin(
                get(ngrams, index - 1).digest, get(ngrams, index + 1).digest
            )

        return sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind_once(
        bind_once(bind_once(text_words, sorted_ngrams), repeated_starts),
        count_covered_words,
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(lines(text), has_word)


def _regex_count_measure(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda text, _: regexp_count(text, lit(pattern))


# Each measure takes the text column and its array of words.
MEASURES: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, text_words: size(text_words),
    "word_chars": lambda _, text_words: length(array_join(text_words, "")),
    "n_symbols": _regex_count_measure(r"[#*$%&|<>]"),
    "n_lines": lambda text, _: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: bind_once(
        _non_blank_lines(text), lambda arr: size(arr) - size(array_distinct(arr))
    ),
    "n_repeat_words": lambda _, text_words: _count_repeated_words(text_words),
    "n_capitals": _regex_count_measure(r"\p{Lu}"),
    "n_digits": _regex_count_measure("[0-9]"),
    "n_teaser_lines": _regex_count_measure(r"(?:\.\.\.|…)\r?(?:\n|\z)"),
}

MeasureLookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """A named rejection rule. ``broken`` builds the failure predicate from a lookup of ``MEASURES`` by name."""

    name: str
    broken: Callable[[MeasureLookup], Column]


TOO_SHORT = Rule("too_short", lambda measure: measure("n_words") < 50)
REPETITIVE = Rule(
    "repetitive",
    lambda measure: 100 * measure("n_repeat_words") > 50 * measure("n_words"),
)

# Modelled on the MassiveText filters (Rae et al. 2021), excluding the English-specific ones.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "odd_word_length",
        lambda measure: ~try_divide(measure("word_chars"), measure("n_words")).between(
            3, 12
        ),
    ),
    Rule(
        "symbol_heavy",
        lambda measure: 100 * measure("n_symbols") > 10 * measure("n_words"),
    ),
    Rule(
        "duplicate_lines",
        lambda measure: 100 * measure("n_dup_lines") > 50 * measure("n_lines"),
    ),
    Rule(
        "shouting",
        lambda measure: 100 * measure("n_capitals") > 40 * measure("word_chars"),
    ),
    Rule(
        "mostly_digits",
        lambda measure: 100 * measure("n_digits") > 30 * measure("word_chars"),
    ),
    Rule(
        "teasers",
        lambda measure: 100 * measure("n_teaser_lines") > 30 * measure("n_lines"),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its runtime on the sample and its rejection rate among documents that pass the earlier steps."""

    rule: Rule
    seconds: float
    rejection: float


def _make_measure_lookup(precomputed: Sequence[str]) -> MeasureLookup:
    """Return a lookup that reads precomputed measures from their columns and computes the others inline."""
    text = document_text()
    return lambda name: (
        col(name)
        if name in precomputed
        else MEASURES[name](text, words(text)).cast("long")
    )


def with_measures(docs: DataFrame, names: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """Add the named ``MEASURES`` of the full text as long columns. Null and empty texts yield 0."""

    def build_measures(text_words: Column) -> Column:
        return struct(
            *[
                MEASURES[name](document_text(), text_words).cast("long").alias(name)
                for name in names
            ]
        )

    return with_struct_fields(docs, bind_once(words(document_text()), build_measures))


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcome_counts: Mapping[tuple, int]
) -> list[CascadeStep]:
    """Order rules greedily by remaining documents rejected per second, breaking ties by lower cost.

    ``outcome_counts`` maps each tuple of per-rule failure flags to its number of sampled documents. Counting only
    the remaining documents avoids crediting a rule for those that an earlier rule has already rejected.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(n for failed, n in outcome_counts.items() if failed[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                n_rejected[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            failed: n for failed, n in outcome_counts.items() if not failed[best]
        }
        remaining.remove(best)
    return steps


def _time_expression(sample: DataFrame, expr: Column) -> float:
    """Return the faster of two runs in seconds, since the first run also compiles the expression."""
    timings = []
    for _ in range(2):
        start_time = time.perf_counter()
        sample.select(expr).write.format("noop").mode("overwrite").save()
        timings.append(time.perf_counter() - start_time)
    return min(timings)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, estimated on a random sample of about ``sample_rows`` documents.

    ``precomputed`` names the measures that will already exist as columns and so add no cost. Sampling and
    timings affect only the order, never which documents are kept. For an empty input, rules are ordered by cost.
    """
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = materialize(
        with_measures(docs.select("text").sample(fraction, seed=0), precomputed),
        "rule-sample",
    )
    predicates = [rule.broken(_make_measure_lookup(precomputed)) for rule in rules]
    outcome_counts = {
        tuple(failed): n
        for failed, n in sample.groupBy(array(*predicates).alias("broken"))
        .count()
        .collect()
    }
    scan_cost = _time_expression(sample, octet_length(document_text()))
    costs = [
        max(_time_expression(sample, predicate) - scan_cost, _MIN_COST_SECONDS)
        for predicate in predicates
    ]
    return order_rules(rules, costs, outcome_counts)


def with_verdict(
    docs: DataFrame, cascade: Sequence[CascadeStep], precomputed: Sequence[str] = ()
) -> DataFrame:
    """Add ``broken_rule``, the first rule in the cascade that a document fails, and ``kept``, true if none fails.

    Evaluation short-circuits at the first failure. Rows are evaluated independently on their full text, so
    duplicate rows and null ids need no special handling. Null and empty texts count as too short. A rule that
    evaluates to null passes.
    """
    measure = _make_measure_lookup(precomputed)
    reasons = [when(step.rule.broken(measure), step.rule.name) for step in cascade]
    first_failure = coalesce(*reasons, lit(None).cast("string"))
    return docs.withColumn("broken_rule", first_failure).withColumn(
        "kept", col("broken_rule").isNull()
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Plan and apply a cascade. The measures named in ``report`` are added as columns and reused by the rules."""
    return with_verdict(
        with_measures(docs, report), plan_cascade(docs, rules, report), report
    )
