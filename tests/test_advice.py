"""Tests for tip effects (checked against dummy-variable OLS), rule trees, lexicon expansion and feature drift."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from storypulse.cli import main
from storypulse.jobs.advice import measure_tips
from storypulse.jobs.lexicon import adapt_lexicon
from storypulse.models.fixed_effects import FixedEffectsResult, fit_fixed_effects
from storypulse.models.rule_tree import fit_rule_tree
from storypulse.operators.drift import compute_feature_drift
from storypulse.operators.preparation import training_rows
from storypulse.operators.ranking import with_running_totals
from storypulse.operators.sentiment import build_sentiment_lookup, with_sentiment
from storypulse.plans.engagement_sql import CURRENT_POSTS
from storypulse.plans.preparation_sql import rule_tree_sql
from storypulse.plans.text_sql import text_features_sql
from storypulse.session import session_setting
from storypulse.sources.word_lists import WordLists
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

COVARIATES_SQL = f"""
SELECT ln(1 + word_count) AS log_words, dialogue_ratio, hour > 18 OR hour < 2 AS night, isodow(dt) >= 6 AS weekend,
       vs_compound > 0.05 AS positive, vs_compound <= -0.05 AS negative,
       ln(1 + note_count::DOUBLE) AS y, blog_id AS blog, year(dt) AS year
FROM (SELECT *, hour(dt) AS hour FROM {text_features_sql(CURRENT_POSTS)}) WHERE dt IS NOT NULL AND note_count >= 0
"""


def fit_dummy_variable_ols(pdf, covariates):
    """Return pooled coefficients, then coefficients with blog and year dummies and their blog-clustered standard errors."""
    x = pdf[covariates].to_numpy(float)
    y = pdf.y.to_numpy()
    design = np.hstack([x, pd.get_dummies(pdf.blog), pd.get_dummies(pdf.year)]).astype(
        float
    )
    pinv = np.linalg.pinv(design, rcond=1e-10)
    influence = (
        pd.DataFrame(pinv[: len(covariates)].T * (y - design @ (pinv @ y))[:, None])
        .groupby(pdf.blog)
        .sum()
    )
    pooled = np.linalg.lstsq(np.c_[x, np.ones(len(x))], y)[0][:-1]
    return np.array(
        [pooled, (pinv @ y)[: len(covariates)], np.sqrt((influence**2).sum())]
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_tip_effects_match_dummy_variable_ols(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    columns, rows = run_sql(COVARIATES_SQL, folder)
    rows = pd.DataFrame(rows, columns=list(dict(columns)))
    covariates = list(rows.columns[:6])
    actual = (
        measure_tips(spark, f"{folder}/posts.parquet", tmp_path, folder)
        .toPandas()
        .set_index("trait")
        .loc[covariates]
    )
    assert actual[
        ["pooled_effect", "effect", "std_error"]
    ].to_numpy().T == pytest.approx(fit_dummy_variable_ols(rows, covariates))
    assert set(zip(actual.posts, actual.blogs)) == {(len(rows), rows.blog.nunique())}
    excluded = pd.read_parquet(tmp_path / "left_out")
    assert (
        len(rows) + len(excluded)
        == pd.read_parquet(f"{folder}/posts.parquet").post_id.nunique()
    )
    assert excluded.reason.nunique() == 3


@pytest.fixture
def panel():
    """Return panel data for two groups of blogs with no years in common."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(200, 3)), columns=["a", "b", "y"]).assign(
        blog=rng.integers(0, 8, 200)
    )
    return pdf.assign(
        year=(2000 + 10 * (pdf.blog % 2) + rng.integers(0, 3, 200)).astype("int32")
    )


def fit_from_rows(spark, rows):
    df = spark.createDataFrame(
        rows, "a double, b double, y double, blog long, year int"
    )
    return fit_fixed_effects(df, ["a", "b"], "y", "blog", "year")


def test_fixed_effects_handle_disconnected_panel(spark, panel):
    fit = fit_from_rows(spark, panel)
    assert np.array([fit.pooled, fit.within, fit.errors]) == pytest.approx(
        fit_dummy_variable_ols(panel, ["a", "b"])
    )


def test_unidentifiable_estimates_are_none(spark, panel):
    absorbed = fit_from_rows(
        spark, panel.assign(b=0.1 * panel.blog + np.sqrt(panel.year))
    )
    assert (
        absorbed.pooled is not None
        and absorbed.within is None
        and absorbed.errors is None
    )
    assert (
        fit_from_rows(spark, panel.assign(b=0.3))
        == fit_from_rows(spark, panel.assign(b=1 - 3 * panel.a))
        == FixedEffectsResult(200, 8)
    )
    assert fit_from_rows(spark, panel[:0]) == FixedEffectsResult(0, 0)
    single_blog = fit_from_rows(spark, panel.assign(blog=1))
    assert single_blog.within is not None and single_blog.errors is None


def test_each_rule_selects_the_posts_in_its_leaf(spark, odd_dir, odd_tables, tmp_path):
    features_path = odd_tables.location("post_features")
    main(
        [
            "rules",
            "--features-location",
            features_path,
            "--output-dir",
            str(tmp_path),
            "--depth",
            "3",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "rule_nodes")), rule_tree_sql(3), odd_dir
    )
    posts = training_rows(odd_tables["post_features"]).toPandas()
    rules = pd.read_parquet(tmp_path / "rules").sort_values("place")
    assert (
        rules.posts.sum() == len(posts) and rules.mean_log_notes.is_monotonic_decreasing
    )
    for rule in rules.itertuples():
        assert list(
            posts.query(rule.rule).log_notes.agg(["size", "mean"])
        ) == pytest.approx(rule[-2:])


def test_rule_tree_finds_exact_split_on_high_cardinality_feature(spark):
    df = spark.range(30_000).selectExpr(
        "-id AS falling", "1 + id * 1e-13D AS a", "double(id > 12345) AS y"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        root, left, right = (
            fit_rule_tree(df, inputs=["a", "falling"], target="y")
            .node_table(spark)
            .collect()
        )
    assert (root.feature, left.posts, left.feature, right.mean_log_notes) == (
        "a",
        12_346,
        None,
        1,
    )
    assert 1 + 12_345e-13 < root.threshold < 1 + 12_346e-13


def test_rule_tree_handles_constant_and_empty_input(spark):
    df = spark.range(5).selectExpr("1 AS a", "double(id) AS y")
    assert fit_rule_tree(df, inputs="a", target="y").rule_table(spark).collect() == [
        (1, 1, "true", 5, 2.0)
    ]
    assert (
        fit_rule_tree(df.limit(0), inputs="a", target="y").node_table(spark).isEmpty()
    )


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS key", "id", "id % 5 AS n"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = (
            with_running_totals(df, ["key"], desc("id"), ["n"])
            .toPandas()
            .sort_values("id", ascending=False)
        )
    grouped = actual.groupby("key").n
    assert list(actual.n_so_far) == list(grouped.cumsum()) and list(
        actual.n_total
    ) == list(grouped.transform("sum"))
    assert actual[actual.key == 0]["slice"].nunique() > 2


def test_drift_is_null_without_drafts(spark):
    posts = spark.range(3).selectExpr("id AS b", "id AS a")
    drift = compute_feature_drift(posts, posts.limit(0), ["b", "a"]).collect()
    assert_same_rows(
        drift,
        [("a", 3, 0, 1.0, None, None, None, 1), ("b", 3, 0, 1.0, None, None, None, 2)],
    )


def test_lexicon_expansion_recovers_held_out_words(spark, tables, tmp_path):
    full_lexicon = pd.read_parquet(tables.location("lexicon"))
    seed_dir = tmp_path / "given"
    expanded_dir = tmp_path / "grown"
    seed_dir.mkdir()
    full_lexicon[::2].to_parquet(seed_dir / "lexicon.parquet", index=False)
    for name in "modifiers", "stopwords":
        shutil.copy(tables.location(name), seed_dir)
    added = (
        adapt_lexicon(spark, tables.location("posts"), expanded_dir, str(seed_dir))
        .where("status = 'added'")
        .toPandas()
    )
    recovered = added.merge(full_lexicon, on="token")
    assert (
        len(recovered) > 10
        and (recovered.valence_x * recovered.valence_y > 0).mean() > 0.9
    )

    word_lists = WordLists(spark, str(expanded_dir))
    assert_same_rows(
        word_lists["lexicon"].collect(),
        pd.concat([full_lexicon[::2], added[["token", "valence"]]]).to_numpy(),
    )
    text_df = spark.createDataFrame([(recovered.token[0],)], "text string")
    scored = with_sentiment(
        text_df, build_sentiment_lookup(word_lists["lexicon"], word_lists["modifiers"])
    ).first()
    assert math.copysign(1, recovered.valence_x[0]) * scored.vs_compound > 0
    with pytest.raises(ValueError, match="where an output"):
        adapt_lexicon(spark, tables.location("posts"), expanded_dir, str(expanded_dir))


def test_built_in_lexicon_expansion_uses_custom_thresholds(spark, odd_tables, tmp_path):
    path_args = [
        "--posts-location",
        odd_tables.location("posts"),
        "--output-dir",
        str(tmp_path),
    ]
    main(["grow-lexicon", *path_args, "--min-posts", "40", "--min-errors", "0"])
    polarities = pd.read_parquet(tmp_path / "word_tones")
    assert (
        set(polarities.status) == {"seed", "added"}
        and (polarities.positive_posts + polarities.negative_posts).min() >= 40
    )
    built_in_count = WordLists(spark)["lexicon"].count()
    assert (
        len(pd.read_parquet(tmp_path / "lexicon.parquet"))
        == built_in_count + (polarities.status == "added").sum()
    )
