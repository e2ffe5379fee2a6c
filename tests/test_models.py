"""Tests for the six estimators against brute-force reference solutions, and for model persistence."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD

from storypulse.domain import MODEL_INPUTS, PROBABILITY_COLUMNS, TIERS
from storypulse.models import stored_forest, training_set
from storypulse.models.histograms import (
    BINS,
    find_best_splits,
    histogram,
    merge,
    to_fixed_point,
)
from storypulse.models.linear import LogisticClassifier
from storypulse.models.training_set import TrainingPool
from storypulse.models.trees import uniform
from storypulse.operators.preparation import fit_label_codings, training_rows
from storypulse.plans import preparation

TOY_INPUTS = ["a", "b", "c"]
parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["data_dir", "odd_dir"], indirect=True
)


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def toy():
    """Return a dataset whose target depends on the interaction of two features; the third is noise."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 12, (900, 3)), columns=TOY_INPUTS)
    target = (
        2.0 * ((pdf.a > 5) ^ (pdf.b > 3)) + 0.2 * pdf.a + rng.normal(0, 0.1, len(pdf))
    )
    return pdf.assign(
        post_id=range(len(pdf)),
        log_notes=target,
        tier=pd.qcut(target, 4, TIERS).astype(str),
    )


@pytest.fixture(scope="module")
def toy_set(spark, toy):
    with TrainingPool(spark.createDataFrame(toy), TOY_INPUTS) as pool:
        pool.dealt()
        yield pool.training_set()


@pytest.fixture(scope="module")
def odd_rows(odd_tables):
    return training_rows(odd_tables["post_features"])


def design_matrix(pdf, train_pdf):
    """Return the standardised design matrix (intercept first) and a penalty matrix that excludes the intercept."""
    features = pdf[list(MODEL_INPUTS)]
    train_features = train_pdf[list(MODEL_INPUTS)]
    scaled = (features - train_features.mean()) / train_features.std(ddof=0).where(
        train_features.nunique() > 1, np.inf
    )
    return np.c_[np.ones(len(pdf)), scaled], np.diag([0.0] + [1.0] * len(MODEL_INPUTS))


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def ridge_solution(pdf, target):
    design, penalty = design_matrix(pdf, pdf)
    return np.linalg.solve(design.T @ design + penalty, design.T @ target)


def logistic_solution(pdf):
    """Minimise the class-balanced, L2-regularised log loss with Newton's method."""
    design, penalty = design_matrix(pdf, pdf)
    one_hot = pd.get_dummies(pdf.tier_enc).to_numpy(float)
    num_classes = one_hot.shape[1]
    weights = one_hot @ (len(pdf) / (num_classes * one_hot.sum(axis=0)))
    coefficients = np.zeros((design.shape[1], num_classes))
    for _ in range(15):
        probs = softmax(design @ coefficients)
        gradient = (
            design.T @ (weights[:, None] * (probs - one_hot)) + penalty @ coefficients
        )
        logit_hessians = (
            weights[:, None, None]
            * probs[:, :, None]
            * (np.eye(num_classes) - probs[:, None, :])
        )
        hessian = np.einsum("ni,nab,nj->iajb", design, logit_hessians, design).reshape(
            gradient.size, -1
        )
        step = np.linalg.lstsq(
            hessian + np.kron(penalty, np.eye(num_classes)),
            gradient.ravel(),
            rcond=1e-12,
        )[0]
        coefficients -= step.reshape(coefficients.shape)
    return coefficients


def predictions(spark, model, pdf):
    """Return class probabilities or regression predictions for a pandas DataFrame as a matrix in input row order."""
    scored = (
        model.predict(spark.createDataFrame(pdf.assign(at=range(len(pdf)))))
        .toPandas()
        .sort_values("at")
    )
    return scored.filter([*PROBABILITY_COLUMNS, "pred_log_notes"]).to_numpy()


def leaves_per_tree(model):
    parts = [
        stored_forest.unpack_part(row.trees) for row in model.estimator.parts.collect()
    ]
    leaf_masks = [
        (part.left == np.arange(len(part.left))) & part.value.any(axis=1)
        for part in parts
    ]
    return np.concatenate(leaf_masks).sum() / model.estimator.voters


def join_model_inputs(spark, data_dir, result_df):
    features = (
        preparation.assemble_features(spark, data_dir).drop("log_notes").toPandas()
    )
    return result_df.toPandas().merge(
        features, on="post_id", how="outer", validate="1:1"
    )


def brute_force_split(features, stats, min_weight, ridge):
    """Return the best split's gain and left-child row mask by trying every value of every feature."""

    def score(mask):
        weight, *sums = stats[:, mask].sum(axis=1)
        return (
            np.square(sums).sum() / (weight + ridge)
            if weight >= min_weight
            else -np.inf
        )

    candidate_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    left_mask = max(candidate_masks, key=lambda mask: score(mask) + score(~mask))
    return score(left_mask) + score(~left_mask) - score(slice(None)), left_mask


def brute_force_leaves(features, stats, depth):
    """Return each row's leaf value in a tree of the given depth."""
    gain, left_mask = brute_force_split(features, stats, min_weight=1, ridge=1)
    values = np.full(len(features), stats[1].sum() / (stats[0].sum() + 1))
    for mask in (left_mask, ~left_mask) if depth and gain > 0 else ():
        values[mask] = brute_force_leaves(features[mask], stats[:, mask], depth - 1)
    return values


def test_logistic_fit_converges_quickly_with_collinear_features(spark, data_dir):
    pdf = preparation.assemble_features(spark, data_dir).toPandas()
    pdf = pdf.assign(
        quote_count=2 * pdf.question_count, vs_neu=pdf.vs_pos + 0.01 * pdf.vs_neu
    )
    pdf["tier"] = [TIERS[index] for index in pdf.tier_enc]
    with TrainingPool(spark.createDataFrame(pdf)) as pool:
        (model,) = LogisticClassifier(max_iterations=60).fit([pool.training_set()])
    assert model.estimator.coefficients.T == pytest.approx(
        logistic_solution(pdf)[1:], abs=0.003
    )


@pytest.mark.parametrize("rows", [40, 2000])
def test_merged_histogram_splits_match_brute_force(rows):
    rng = np.random.default_rng(rows)
    nodes = rng.choice([0, 2, 3], rows)
    bins = rng.integers(0, BINS, (rows, 5)).astype(np.uint8)
    stats = to_fixed_point(
        np.vstack([rng.uniform(0.5, 2, rows), rng.normal(size=(3, rows))])
    )
    partial_histograms = [
        histogram(nodes[part], bins[part], stats[:, part])
        for part in np.array_split(np.arange(rows), 2)
    ]
    splits = find_best_splits(
        merge(*partial_histograms), slots=5, min_weight=3, ridge=1
    )
    assert list(splits.node) == [0, 2, 3]
    for node, _, gain, slot, split_bin, next_bin, left_sums in zip(*splits):
        node_mask = nodes == node
        expected_gain, left_mask = brute_force_split(
            bins[node_mask], stats[:, node_mask], min_weight=3, ridge=1
        )
        assert gain == pytest.approx(expected_gain)
        assert (
            list(bins[node_mask, slot] <= split_bin) == list(left_mask)
            and next_bin == bins[node_mask, slot][~left_mask].min()
        )
        assert list(left_sums) == list(stats[:, node_mask][:, left_mask].sum(axis=1))


def reference_tree_predictions(x_train, stats, x_test, depth, root_edges=None):
    """Predict leaf means for x_test with a tree that tries every midpoint (at the root, only root_edges if given)."""

    def score(mask):
        weight, *sums = stats[:, mask].sum(axis=1)
        return np.square(sums).sum() / weight

    distinct_values = map(np.unique, x_train.T)
    thresholds = (
        [(values[1:] + values[:-1]) / 2 for values in distinct_values]
        if root_edges is None
        else root_edges
    )
    left_masks = (
        {
            (i, threshold): x_train[:, i] <= threshold
            for i, edges in enumerate(thresholds)
            for threshold in edges
        }
        if depth
        else {}
    )
    gains = {
        key: score(mask) + score(~mask) - score(slice(None))
        for key, mask in left_masks.items()
        if 0 < mask.mean() < 1
    }
    means = np.tile(stats[1:].sum(axis=1) / stats[0].sum(), (len(x_test), 1))
    if max(gains.values(), default=0) > 1e-9:
        i, threshold = max(gains, key=gains.get)
        for train_mask, test_mask in (
            (left_masks[i, threshold], x_test[:, i] <= threshold),
            (~left_masks[i, threshold], x_test[:, i] > threshold),
        ):
            means[test_mask] = reference_tree_predictions(
                x_train[train_mask], stats[:, train_mask], x_test[test_mask], depth - 1
            )
    return means


@pytest.fixture
def shuffled(monkeypatch):
    """Record the input values of each RDD shuffle, as one list per shuffle."""
    shuffle_inputs = []
    original_partition_by = RDD.partitionBy

    def spy_partition_by(rdd, *args):
        shuffle_inputs.append(rdd.values().collect())
        return original_partition_by(rdd, *args)

    monkeypatch.setattr(RDD, "partitionBy", spy_partition_by)
    return shuffle_inputs


def test_per_fold_quantiles_reuse_one_value_count(spark, toy, monkeypatch):
    pdf = toy.assign(fold=toy.post_id % 5, a=toy.a + toy.post_id / len(toy))
    materialize_calls = []
    original_materialize = training_set.materialize
    monkeypatch.setattr(
        training_set,
        "materialize",
        lambda *args: materialize_calls.append(args) or original_materialize(*args),
    )
    with TrainingPool(spark.createDataFrame(pdf), TOY_INPUTS) as pool:
        training_sets = [pool.training_set(fold) for fold in (None, *range(5))]
        binnings = [
            *pool.binnings(training_sets[:1], 8),
            *pool.binnings(training_sets, 8),
        ]
    assert len(materialize_calls) == 1
    for binning in binnings:
        sorted_values = np.sort(
            pdf.loc[pdf.fold != binning.held_out, TOY_INPUTS], axis=0
        )
        expected = sorted_values[(len(sorted_values) - 1) * np.arange(1, 8) // 8].T
        assert [list(edges[np.isfinite(edges)]) for edges in binning.edges] == [
            list(np.unique(edges)) for edges in expected
        ]
