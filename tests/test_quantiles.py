"""Check exact quantiles against NumPy, tiers against worked examples, and sketches against their error bounds."""

from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from storypulse.errors import TierEdgesError
from storypulse.operators.joins import with_group_summary
from storypulse.operators.quantiles import exact_quantiles
from storypulse.operators.terms import frequent_terms
from storypulse.operators.tiers import (
    TierEdges,
    fit_tier_edges,
    summarise_tiers,
    with_tier,
)
from storypulse.plans import engagement, evaluation, study
from tests.comparing import assert_same_rows

PERCENTS = {f"p{percent}": percent for percent in (0, 1, 25, 50, 85, 100)}


def make_counts_df(spark, counts):
    return spark.createDataFrame([(count,) for count in counts], "note_count bigint")


def assert_rank_within(values, estimate, quantile, relative_error, slack=1):
    values = np.asarray(values)
    assert (values < estimate).sum() <= (quantile + relative_error) * len(
        values
    ) + slack
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(
        values
    ) - slack


@pytest.mark.parametrize("kind", ["int64", "float64"])
def test_exact_quantiles_match_numpy(spark, kind):
    rng = np.random.default_rng(1)
    groups = {
        "hot": np.r_[np.full(4000, 7.0), rng.lognormal(5, 2, 8000)],
        "signed": rng.normal(0, 1000, 501),
        "crowded": 1e12 + rng.random(700) * 900,
        "tiny": np.r_[rng.random(50) * 1e-300, 0.0, -0.0],
        "single": np.array([3.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"group": name, "x": values.astype(kind)})
        for name, values in groups.items()
    )
    actual = exact_quantiles(
        spark.createDataFrame(pdf), "x", PERCENTS, ["group"]
    ).collect()
    assert len(actual) == len(groups)
    for name, n, *quantiles in actual:
        expected = np.percentile(groups[name].astype(kind), list(PERCENTS.values()))
        assert n == len(groups[name])
        assert list(map(float, quantiles)) == pytest.approx(expected, rel=1e-12, abs=0)


def test_tier_upper_edges_are_inclusive(spark, tmp_path):
    posts = make_counts_df(spark, [1, 2, 2, 2, 5, 6, 7, 8, 9, 100, None])
    edges = fit_tier_edges(posts)
    assert edges.values == (1, 2, Decimal("6.4"), Decimal("8.65"), 100)
    sizes = Counter(row.tier for row in with_tier(posts, edges).collect())
    assert sizes == {"Low": 4, "Mid": 2, "High": 2, "Viral": 2, None: 1}
    edges.save(spark, str(tmp_path / "edges.json"))
    assert TierEdges.load(spark, str(tmp_path / "edges.json")) == edges


def test_tiers_stay_exact_beyond_double_precision(spark):
    tiered = with_tier(
        make_counts_df(spark, [2**63 - offset for offset in range(6, 0, -1)])
    )
    assert [row.tier for row in tiered.collect()] == [
        "Low",
        "Low",
        "Mid",
        "Mid",
        "High",
        "Viral",
    ]


def test_duplicate_tier_edges_raise(spark):
    with pytest.raises(TierEdgesError, match="coincide"):
        fit_tier_edges(make_counts_df(spark, [1, 1, 1, 1, 2]))


def test_tiers_are_empty_when_all_counts_are_null(spark):
    summary = summarise_tiers(make_counts_df(spark, [None])).collect()
    assert [row[2:] for row in summary] == [(None, None, 0, None)] * 4


def test_summary_above_broadcast_threshold_matches_left_join(odd_tables):
    df = odd_tables["posts"].select("post_id", "note_count")
    summary = df.where("note_count > 0").groupBy("note_count").count()
    expected = df.join(summary, "note_count", "left").collect()
    assert_same_rows(
        with_group_summary(df, summary, ["note_count"], max_broadcast=5).collect(),
        expected,
    )


def test_approx_tier_edges_are_within_error_bound(spark, data_dir, tables):
    counts = pd.read_parquet(tables.location("posts")).note_count.dropna()
    edges = engagement.tier_edges_approx(spark, data_dir).collect()
    assert [row[:3] for row in edges] == [
        (25, "Low", len(counts)),
        (60, "Mid", len(counts)),
        (85, "High", len(counts)),
    ]
    for row in edges:
        assert_rank_within(counts, row.edge, row.percent / 100, 0.001)


def test_approx_blog_medians_are_within_error_bound(spark, data_dir, tables):
    posts = pd.read_parquet(tables.location("posts")).dropna(subset="note_count")
    year = pd.to_datetime(posts.dt, format="%Y-%m-%d %H:%M:%S", errors="coerce").dt.year
    groups = dict(list(posts.groupby(["blog_id", year]).note_count))
    estimates = engagement.blog_yearly_median_approx(spark, data_dir).collect()
    assert {row[:2]: row.n for row in estimates} == {
        key: len(counts) for key, counts in groups.items()
    }
    for row in estimates:
        assert_rank_within(groups[row[:2]], row.median_notes, 0.5, 0.01, slack=0)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_quartiles_are_within_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    features = pd.read_parquet(f"{folder}/post_features.parquet")
    estimates = study.feature_quartiles_approx(spark, folder).collect()
    assert len(estimates) == 40
    for row in estimates:
        values = features.loc[
            (features.tier == row.tier) & np.isfinite(features[row.feature]),
            row.feature,
        ]
        assert row.n == len(values) and (row.q2 is None) == values.empty
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[3:] if row.n else ()):
            assert_rank_within(values, estimate, quantile, 0.005)


def test_frequent_terms_are_retained_when_vocabulary_exceeds_sketch_capacity(spark):
    words = np.random.default_rng(4).zipf(1.3, (45_000, 4)).astype(str)
    documents = spark.createDataFrame(
        pd.DataFrame({"terms": words.tolist()})
    ).repartition(2)
    exact_counts = Counter(words.ravel())
    approx_counts = {
        row.term: row.occurrences
        for row in frequent_terms(documents, 0.01, 0.005).collect()
    }
    assert set(approx_counts) >= {
        term for term, count in exact_counts.items() if count >= 0.01 * words.size
    }
    assert all(
        0 < exact_counts[term] - count <= 0.005 * words.size
        for term, count in approx_counts.items()
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_binned_density_approximates_exact_density(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact, binned = [
        query(spark, folder)
        .toPandas()
        .set_index(["model", "tier", "grid_no"])
        .sort_index()
        for query in (evaluation.residual_density, evaluation.residual_density_approx)
    ]
    pd.testing.assert_frame_equal(
        exact[["x", "bandwidth"]], binned[["x", "bandwidth"]], rtol=1e-12
    )
    peak = exact.density.groupby(["model", "tier"]).transform("max")
    assert ((exact.density - binned.density).abs() <= 0.001 * peak).all()
