"""Small edge-case tables. All texts and names are synthetic test data."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storypulse.domain import PROBABILITY_COLUMNS, SENTIMENTS, TIERS
from storypulse.sources import schemas

LEXICON = {
    "good": 1.9,
    "bad": -2.5,
    "sad": -1.9,
    "meh": -0.2,
    "flat": 0.0,
    "ok": 1.2,
    "so": 0.5,
    ":)": 1.8,
    "😢": -2.0,
}
MODIFIERS = {
    "very": "booster",
    "so": "booster",
    "barely": "dampener",
    "not": "negator",
    "wasn't": "negator",
}
GAZETTEER = {"Velm": "GPE", "Ost River": "GPE", "Tarn Fair": "EVENT", "Övri": "PERSON"}
STOPWORDS = [("the", "base"), ("and", "base"), ("the", "corpus"), ("said", "corpus")]
TOPIC_LABELS = ["Home", "Work", "Love", "Health", "Roots", "Loss", "Dreams", "War"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\u00a0\x1c\u3000",
    "null",
    '"',
    "...",
    "A. B! C? D. ",
    ' "Stop." She left.\r\n\r\n"Why me?" a, \\"b\\" \\',
    "GOOD BAD SAD",
    "good sad",
    "but good but bad!!!!! ????",
    "Dr. Vale met Mrs. Ost River at Tarn Fair, Velm and 𝐀𝐛 Bridge.",
    "𠮷 Vale saw 𐐨Orn Pell and 𐐨Dr. Tarn",
    "x" * 995 + " Longname Beyond the opening, in Velm",
    "Shouting Name " * 3000,
]
_WORDS = [
    *LEXICON,
    *MODIFIERS,
    *GAZETTEER,
    *"but BUT GOOD Bad (good) ok! OK :D I me, MY US We the and said garden kettle ladder".split(),
    *'Dr. Mr Mrs. Drs. Vale Bridge University River é ΟΔΟΙ мир 主 #Tag #a_1#b ²x "Go" “no” A 42 --'.split(),
]
_SEPARATORS = [" "] * 12 + [
    ". ",
    ". ",
    "! ",
    "? ",
    ", ",
    "  ",
    "\n",
    ".\r\n",
    "\u00a0",
    "\x1f",
    "\u2028",
    "\u200b",
    '." ',
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2019-02-30 10:15:00",
    "2020-06-01 24:00:00",
    "2020-06-01 23:59:60",
    "2020-6-1 10:00:00",
    " 2020-06-01 10:00:00",
    "2020-06-01 10:00:00\n",
    "2020-06-01T10:00:00",
    "0000-01-01 00:00:00",
    "2020-02-29 00:00:00",
    "2021-03-14 02:30:00",
]
_EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, -0.0, 7.5, -3.0]
_INVALID_TIERS = [None, "low", "", " Mid"]


def random_text(rng: random.Random) -> str:
    """Generate random text from words and separators that the text rules handle specially."""
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS)
        for _ in range(rng.randrange(1, 60))
    )


def _maybe_edge_case(rng, default, edge_cases, probability=0.03):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng):
    return datetime(2015, 1, 1) + timedelta(days=rng.uniform(0, 3650))


def _generate_posts(rng):
    rows = []
    for index, text in enumerate(
        [*EDGE_CASE_TEXTS, *(random_text(rng) for _ in range(240))]
    ):
        posted_at = _random_timestamp(rng)
        rows.append(
            {
                "post_id": index - 5 if index < 220 else rng.randrange(20, 40),
                "dt": (
                    _EDGE_CASE_TIMESTAMPS[index]
                    if index < len(_EDGE_CASE_TIMESTAMPS)
                    else f"{posted_at:%Y-%m-%d %H:%M:%S}"
                ),
                "text": text,
                "note_count": _maybe_edge_case(
                    rng, int(rng.lognormvariate(5, 1.5)), [None, -1, 0, 2**40], 0.08
                ),
                "blog_id": rng.choice([1, 1, 2, 3, rng.randrange(4, 30)]),
                "fetched_at": posted_at + timedelta(days=index),
            }
        )
    return rows + [rows[30]] * 25 + rows[:8]


def _generate_features(rng):
    non_nullable = {
        "entity_count",
        "dominant_topic",
        "topic_confidence",
        "vs_compound",
        "vs_pos",
        "vs_neg",
        "vs_neu",
    }

    def random_value(field):
        nulls = [] if field.name in non_nullable else [None, None]
        if field.dataType.simpleString() == "double":
            return _maybe_edge_case(
                rng, round(rng.random(), 2), _EDGE_CASE_DOUBLES + nulls, 0.02
            )
        return _maybe_edge_case(rng, rng.randrange(8), [-1, 400, *nulls], 0.02)

    return [
        {
            **{
                field.name: random_value(field)
                for field in schemas.FEATURES
                if field.name in schemas.NUMERIC_FEATURES
            },
            "post_id": post_id,
            "dt": _maybe_edge_case(rng, _random_timestamp(rng), [None]),
            "year": _maybe_edge_case(rng, rng.randrange(2015, 2025), [None]),
            "quote_count": 3,
            "note_count": _maybe_edge_case(rng, rng.randrange(1000), [None]),
            "sentiment_label": _maybe_edge_case(
                rng, rng.choice(SENTIMENTS), [None, "", "positive"], 0.1
            ),
            "topic_label": _maybe_edge_case(
                rng, rng.choice(TOPIC_LABELS), [' a, "b"\nc ', "😢", "～", "null"], 0.1
            ),
            "tier": _maybe_edge_case(
                rng, rng.choice(("Low", "Low", "Mid", "Viral")), _INVALID_TIERS, 0.1
            ),
        }
        for post_id in range(300)
    ]


def _generate_predictions(rng):
    rows = []
    for post_id in range(300):
        tier = _maybe_edge_case(
            rng, rng.choice(("Low", "Mid", "Viral")), _INVALID_TIERS, 0.1
        )
        pred_tier = _maybe_edge_case(rng, rng.choice(TIERS), ["Unknown"])
        rows.append(
            {
                "post_id": post_id,
                "dt": _maybe_edge_case(
                    rng,
                    _random_timestamp(rng),
                    [None, datetime(2021, 3, 14, 2, 30, 59, 999999)],
                    0.1,
                ),
                "note_count": _maybe_edge_case(rng, rng.randrange(50), [None], 0.1),
                "tier": tier,
                "log_notes": _maybe_edge_case(
                    rng, rng.gauss(7, 1), [None, *_EDGE_CASE_DOUBLES], 0.1
                ),
                "pred_tier": pred_tier,
                "pred_log_notes": _maybe_edge_case(
                    rng, rng.gauss(7, 1), _EDGE_CASE_DOUBLES, 0.1
                ),
                "pred_note_count_approx": _maybe_edge_case(
                    rng, rng.randrange(40) / 2, [1e19, *_EDGE_CASE_DOUBLES], 0.2
                ),
                **{
                    name: _maybe_edge_case(
                        rng, rng.randrange(31) / 30, _EDGE_CASE_DOUBLES
                    )
                    for name in PROBABILITY_COLUMNS
                },
                "correct_cls": tier == pred_tier,
            }
        )
    return rows


def _generate_classifier_outputs(rng):
    return [
        {
            "post_id": post_id,
            "model": model,
            "fold": rng.choice(
                [0, 1] if model == "folds only" else [None, None, 0, 1, 4]
            ),
            "pred_class": _maybe_edge_case(rng, rng.randrange(4), [-1, 4]),
            "class_probs": _maybe_edge_case(
                rng, [0.1, 0.2, 0.3, 0.4], [[], [1.0], [0.2] * 5, [None, math.nan]], 0.1
            ),
        }
        for post_id in range(310)
        for model in ("logistic", "forest", "folds only")
    ]


def _generate_regressor_outputs(rng):
    predictions = [
        _maybe_edge_case(rng, rng.gauss(7, 1), _EDGE_CASE_DOUBLES) for _ in range(310)
    ]
    tied_model_rows = [
        (post_id, model, value)
        for post_id, value in enumerate(predictions)
        for model in ("boosted", "another")
    ]
    return [*tied_model_rows, (1, "single", 3.0), (2, "unusable", math.nan)]


def _generate_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "text": text,
            "hour": _maybe_edge_case(rng, rng.randrange(1, 7), [None, 99], 0.3),
            "dayofweek": _maybe_edge_case(rng, rng.randrange(1, 7), [None, 99], 0.3),
            "month": _maybe_edge_case(rng, rng.randrange(1, 7), [None, 99], 0.3),
            "sentiment_label": rng.choice(
                [None, None, None, "Negative", "Mixed", "positive", ""]
            ),
            "topic_label": rng.choice([*TOPIC_LABELS, None, "work", " Love", "😢"]),
            "requested_at": _random_timestamp(rng),
        }
        for request_id, text in enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(rng) for _ in range(60))]
        )
    ]
    return rows + rows[:5] + [rows[20]] * 40


def write_rows(path, schema, rows):
    """Write tuples or dicts to a single Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_edge_case_tables(output_dir):
    """Write an edge-case version of every standard table to the output directory."""
    rng = random.Random(7)
    tables = {
        "posts": _generate_posts(rng),
        "post_features": _generate_features(rng),
        "post_predictions": _generate_predictions(rng),
        "classifier_outputs": _generate_classifier_outputs(rng),
        "regressor_outputs": _generate_regressor_outputs(rng),
        "scoring_requests": _generate_requests(rng),
        "lexicon": LEXICON.items(),
        "modifiers": MODIFIERS.items(),
        "gazetteer": GAZETTEER.items(),
        "stopwords": STOPWORDS,
        "topic_labels": enumerate(TOPIC_LABELS),
    }
    for name, rows in tables.items():
        write_rows(
            Path(output_dir, f"{name}.parquet"), schemas.SCHEMAS_BY_TABLE[name], rows
        )
