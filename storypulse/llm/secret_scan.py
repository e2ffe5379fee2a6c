"""Credential detection in text, including credentials that are identifiable only from multiple components.

A credential has up to three components: an identifier, a secret and the endpoint they grant access to. Strong
patterns are reported wherever they match. Weak ones, such as a username, a URL or a random-looking string, produce
many false positives, so they are reported only if an interval join finds a complementary match nearby in the
same scope (paragraph). Only built-in Spark functions are used, and only offsets are shuffled, never text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from storypulse.functions.arrays import bind_once, literal_array
from storypulse.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_document_results,
)
from storypulse.sources.scratch import materialize

MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class Detector:
    """A regex detector for one credential ``role``: ``identifier``, ``secret`` or ``endpoint``.

    Matches are leftmost and non-overlapping. A match is dropped if its capture ``group`` is shorter than
    ``min_length``. The reported span is the full match.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    group: int = 0
    min_length: int = 0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "(?i)(password|passwd|secret|token|api_?key)"
_VALUE = "[A-Za-z0-9+/_.=-]"
_BASE64 = "[A-Za-z0-9+/]"

STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        f"{_SECRET_NAME}{_ASSIGNMENT}({_VALUE}+)",
        strong=True,
        group=2,
        min_length=12,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", "secret", "[0-9a-f]{16,}", strong=True),
)
WEAK_DETECTORS = (
    Detector(
        "short_assign",
        "secret",
        f"{_SECRET_NAME}{_ASSIGNMENT}{_VALUE}{{4,11}}(?!{_VALUE})",
    ),
    Detector(
        "random_string",
        "secret",
        f"(?<!{_BASE64})(?={_BASE64}{{32,88}}+(?!{_BASE64}))"
        f"(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z])(?={_BASE64}*[0-9]){_BASE64}+={{0,2}}",
    ),
    Detector(
        "account",
        "identifier",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT}[\w.@-]{{3,}}",
    ),
    Detector(
        "url",
        "endpoint",
        r"""(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)://[^\s"'<>]+""",
    ),
    Detector(
        "host",
        "endpoint",
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[\w-]++\.[\w.-]+(?::[0-9]+)?",
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_BREAK = Detector("blank_line", "break", r"\n[\x20\t\r]*+\n")


def _find_matches(text: Column, detector: Detector, detector_index: int) -> Column:
    """Return the detector's matches in text order, each with its length and the gap since the previous match."""

    def to_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(match: Column, index: Column) -> Column:
            value = (
                regexp_extract(match, detector.pattern, detector.group)
                if detector.group
                else match
            )
            return struct(
                lit(detector_index).alias("part"),
                index.alias("place"),
                length(gaps[index]).alias("gap"),
                length(match).alias("length"),
                (length(value) >= detector.min_length).alias("valid"),
            )

        return transform(matches, to_struct)

    def with_gaps(matches: Column) -> Column:
        return bind_once(
            when(size(matches) > 0, split(text, detector.pattern)),
            lambda gaps: to_structs(matches, gaps),
        )

    return bind_once(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps)


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every valid detector match with its code point offsets and scope index."""
    text = col("text")
    matches = bind_once(
        concat(
            *[
                _find_matches(text, detector, index)
                for index, detector in enumerate(detectors)
            ]
        ),
        lambda hits: when(
            size(hits) > 0,
            concat(hits, _find_matches(text, _SCOPE_BREAK, len(detectors))),
        ),
    )
    is_break = col("part") == len(detectors)
    detector_window = Window.partitionBy(*DOCUMENT_KEY, "part").orderBy("place")
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("end")
    return (
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY, inline(matches))
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumn("end", F.sum(col("gap") + col("length")).over(detector_window))
        .withColumn("scope", count_if(is_break).over(document_window))
        .filter(col("valid") & ~is_break)
        .select(
            *DOCUMENT_KEY,
            "scope",
            "part",
            (col("end") - col("length")).alias("start"),
            "end",
        )
        .withColumn(
            "kind", literal_array(detector.kind for detector in detectors)[col("part")]
        )
        .withColumn(
            "role", literal_array(detector.role for detector in detectors)[col("part")]
        )
    )


def _find_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the candidates that have a complementary match within ``reach`` characters in the same scope.

    A secret complements an identifier or an endpoint, and vice versa. The interval join uses bins about
    ``reach`` wide, so the number of rows per join key is bounded regardless of text length.
    """

    def explode_bins(margin: int) -> DataFrame:
        first_bin, last_bin = [
            floor(bound / (reach + 1))
            for bound in (col("start") - margin, col("end") + margin)
        ]
        return candidates.withColumn("cell", explode(sequence(first_bin, last_bin)))

    same_bin = [
        col(f"own.{key}").eqNullSafe(col(f"other.{key}"))
        for key in (*DOCUMENT_KEY, "scope", "cell")
    ]
    in_range = (col("other.start") <= col("own.end") + reach) & (
        col("own.start") <= col("other.end") + reach
    )
    complementary = (col("own.role") == "secret") != (col("other.role") == "secret")
    linked = (
        explode_bins(reach)
        .alias("own")
        .join(
            explode_bins(0).alias("other"),
            [*same_bin, in_range, complementary],
            "left_semi",
        )
    )
    return linked.drop("cell")


def find_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per reported span: document key, ``start``, ``end``, ``part``, ``kind``, ``role``, ``linked``.

    Offsets are zero-based code points and ``end`` is exclusive. ``part`` is an index into ``detectors``, and ``linked``
    is true if a complementary match is within ``reach`` characters. Spans from duplicate rows are reported once.
    """
    candidates = materialize(_find_candidates(docs, detectors), "credential-parts")
    strong = candidates.filter(
        col("kind").isin([detector.kind for detector in detectors if detector.strong])
    )
    linked = _find_linked_candidates(candidates, reach).withColumn("linked", lit(True))
    reported = strong.withColumn("linked", lit(False)).unionByName(linked)
    return reported.groupBy(*DOCUMENT_KEY, "start", "end", "part", "kind", "role").agg(
        F.max("linked").alias("linked")
    )


def with_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add ``secrets``, the :func:`find_secrets` spans for the full text, sorted by start and then detector index.

    Null texts, empty texts and texts with no findings get an empty array. Duplicate rows and rows with a null id
    are scanned like any other, and an empty input produces an empty output.
    """
    sorted_spans = sort_array(
        collect_list(struct("start", "part", "end", "kind", "role", "linked"))
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("part"))
    findings = materialize(
        find_secrets(docs, detectors, reach)
        .groupBy(*DOCUMENT_KEY)
        .agg(spans.alias("spans")),
        "secrets",
    )
    return join_document_results(
        docs,
        findings,
        lambda result: struct(coalesce(result.spans, array()).alias("secrets")),
    )
