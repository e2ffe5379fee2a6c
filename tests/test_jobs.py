"""End-to-end tests for job outputs, failure handling and recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from storypulse.cli import JOBS, STREAMS, main, discover_queries
from storypulse.errors import MissingInputError
from storypulse.plans import jobs, text
from storypulse.plans.preparation import request_features
from storypulse.sources.schemas import FEATURES
from storypulse.sources.tables import write_table
from storypulse.sources.word_lists import WordLists
from tests.comparing import assert_same_rows

ALL_JOBS = ["build_features", "train_and_score", "publish_dashboard"]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def test_enrichment_requires_only_posts_table(spark, data_dir, tables, tmp_path):
    shutil.copy(tables.location("posts"), tmp_path)
    features = (
        jobs.enrich_posts_alone(spark, str(tmp_path)).toPandas().set_index("post_id")
    )
    assert (
        features.topic_label == "topic_" + features.dominant_topic.astype(str)
    ).all()
    full_lexicon_scores = (
        text.sentiment_scores(spark, data_dir)
        .toPandas()
        .groupby("post_id")
        .vs_compound.last()
    )
    assert features.vs_compound.corr(full_lexicon_scores) > 0.5


def test_custom_word_list_overrides_only_matching_built_in(spark, odd_tables, tmp_path):
    shutil.copy(odd_tables.location("lexicon"), tmp_path)
    word_lists = WordLists(spark, str(tmp_path))
    assert_same_rows(word_lists["lexicon"].collect(), odd_tables["lexicon"].collect())
    assert ("never", "negator") in word_lists["modifiers"].collect() and word_lists[
        "gazetteer"
    ].isEmpty()
    with pytest.raises(MissingInputError):
        WordLists(spark, str(tmp_path / "mistyped"))


def test_explorer_applies_cli_filters(spark, tables, tmp_path):
    filter_args = "--tiers Low Viral --years 2017 2018 --no-correct --order fewest-notes --size 5".split()
    source_args = ["--predictions-location", tables.location("post_predictions")]
    main(
        ["explore", *source_args, *filter_args, "--output-dir", str(tmp_path / "page")]
    )
    posts = pd.read_parquet(tables.location("post_predictions"))
    matching = posts[
        posts.tier.isin(["Low", "Viral"])
        & posts.dt.dt.year.between(2017, 2018)
        & ~posts.correct_cls
    ]
    page = pd.read_parquet(tmp_path / "page").sort_values("place")
    assert list(page.post_id) == list(
        matching.sort_values(["note_count", "post_id"]).post_id[:5]
    )


@pytest.mark.parametrize("table", ["features", "predictions"])
def test_csv_export_import_round_trip(spark, tables, tmp_path, table):
    source_path = tables.location(f"post_{table}")
    main(
        [
            f"export-{table}",
            f"--{table}-location",
            source_path,
            "--csv-dir",
            str(tmp_path / "csv"),
        ]
    )
    main(
        [
            f"import-{table}",
            "--csv-location",
            str(tmp_path / "csv"),
            "--output-dir",
            str(tmp_path),
        ]
    )
    actual, expected = [
        pd.read_parquet(path).set_index("post_id")
        for path in (tmp_path / f"post_{table}", source_path)
    ]
    pd.testing.assert_frame_equal(
        actual.sort_index(), expected.sort_index(), check_exact=True
    )


def test_cli_runs_jobs_streams_and_queries(spark, odd_dir, odd_tables, tmp_path):
    predictions_path = odd_tables.location("post_predictions")
    main(
        [
            "upsert",
            "--fetches-location",
            odd_tables.location("posts"),
            "--table-dir",
            str(tmp_path / "table"),
        ]
    )
    main(
        [
            "stream-accuracy",
            "--predictions-location",
            predictions_path,
            "--output-dir",
            str(tmp_path / "stream"),
        ]
    )
    main(
        [
            "query",
            "accuracy_by_tier",
            "--data-dir",
            odd_dir,
            "--output-dir",
            str(tmp_path / "query"),
        ]
    )
    assert all(
        list(Path(tmp_path, name).rglob("*.parquet"))
        for name in ("table", "stream", "query")
    )
    assert all(
        function.__doc__ for function in (discover_queries() | JOBS | STREAMS).values()
    )
