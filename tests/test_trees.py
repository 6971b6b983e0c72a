"""Test tree training against a recursive reference and at sizes that would expose approximations."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import to_pandas
from tillworks.errors import SummaryTooLargeError
from tillworks.ml import tree_growth
from tillworks.ml.base import Examples
from tillworks.ml.layout import Layout
from tillworks.ml.tree_nodes import MAX_BINS, Cells
from tillworks.ml.trees import (
    GradientBoostingLearner,
    DecisionTreeLearner,
    Forest,
    GradientBoostingRegressionLearner,
    RandomForestRegressionLearner,
    fit_tree_learners,
)


def create_examples(spark, layout: Layout, **columns: np.ndarray) -> Examples:
    table = pa.table({"id": np.arange(len(columns["label"])), **columns})
    return Examples.of(spark.createDataFrame(table), layout, "id")


def collect_scores(model, examples: Examples) -> np.ndarray:
    return (
        to_pandas(model.score(examples.rows, "score"))
        .sort_values("id")
        .score.to_numpy()
    )


@pytest.fixture(scope="module")
def noisy() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 40, (2, 3000)).astype(float)
    return {
        "x": x,
        "y": y,
        "label": (x * y + rng.normal(0, 150, 3000) > 400).astype(float),
    }


@pytest.fixture(scope="module")
def examples(spark, noisy) -> Examples:
    return create_examples(spark, Layout(["x", "y"]), **noisy)


def reference_tree_predictions(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_rows: int
) -> np.ndarray:
    """Return per-row predictions from a tree built by exhaustive split search at each node."""
    left_masks = [
        column <= threshold for column in features.T for threshold in np.unique(column)
    ]
    left_masks = [
        left
        for left in left_masks
        if min_leaf_rows <= left.sum() <= len(left) - min_leaf_rows
    ]
    predictions = np.full(len(labels), labels.mean())
    if max_depth and left_masks and labels.var():
        best_mask = min(
            left_masks,
            key=lambda left: sum(labels[s].var() * s.sum() for s in (left, ~left)),
        )
        for mask in (best_mask, ~best_mask):
            predictions[mask] = reference_tree_predictions(
                features[mask], labels[mask], max_depth - 1, min_leaf_rows
            )
    return predictions


def test_decision_tree_matches_exhaustive_split_search(examples, noisy):
    expected = reference_tree_predictions(
        np.column_stack([noisy["x"], noisy["y"]]), noisy["label"], 4, 60
    )
    tree = DecisionTreeLearner(depth=4, leaf_rows=60).fit(examples)
    assert collect_scores(tree, examples) == pytest.approx(expected, abs=1e-6)


def test_models_are_independent_of_partitioning(examples, monkeypatch):
    learners = [
        Forest(trees=5, depth=7),
        GradientBoostingLearner(trees=6, depth=3, row_share=0.7),
    ]
    baseline_models = fit_tree_learners(learners, [examples])
    monkeypatch.setattr(tree_growth, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(tree_growth, "_CELLS_WORTH_A_PASS", 0)
    partitioned_models = fit_tree_learners(learners, [examples])
    for learner in learners:
        expected = collect_scores(baseline_models[learner][0], examples)
        assert collect_scores(
            partitioned_models[learner][0], examples
        ) == pytest.approx(expected, abs=1e-5)


def test_pruned_large_model_matches_directly_trained_small_model(examples):
    small_learners = [
        Forest(trees=3, depth=5, split_rows=200, leaf_rows=4),
        GradientBoostingLearner(trees=3, depth=4),
    ]
    models = fit_tree_learners(
        [*small_learners, *(learner.covering(8) for learner in small_learners)],
        [examples],
    )
    for learner in small_learners:
        pruned_model = learner.within(models[learner.covering(8)][0])
        assert collect_scores(pruned_model, examples) == pytest.approx(
            collect_scores(models[learner][0], examples), abs=1e-6
        )


def test_min_split_and_leaf_sizes_apply_on_large_dataset(spark):
    rng = np.random.default_rng(2)
    x, y, z = rng.normal(size=(3, 30_000))
    examples = create_examples(
        spark, Layout(["x", "y"]), x=x, y=y, label=(x + z > 0).astype(int)
    )
    learners = [
        Forest(trees=2, depth=12, split_rows=min_split, leaf_rows=min_leaf)
        for min_split, min_leaf in ((2, 1), (10, 4))
    ]
    fine_model, coarse_model = (
        models[0] for models in fit_tree_learners(learners, [examples]).values()
    )
    # Splitting a node with fewer than four rows always produces a single-row leaf.
    assert fine_model.nodes["rows"][fine_model.nodes["gain"] > 0].min() < 4
    assert coarse_model.nodes["rows"][coarse_model.nodes["gain"] > 0].min() == 10


def test_bin_edges_use_all_rows_of_large_table(spark):
    rng, row_count = np.random.default_rng(4), 150_000
    smooth = rng.normal(size=row_count)
    rare = np.zeros(row_count)
    rare[:40] = np.arange(1, 41)
    features = {
        "rare": rare,
        "smooth": smooth,
        "capped": smooth.clip(-1, 1),
        "flat": np.ones(row_count),
    }
    examples = create_examples(
        spark, Layout(list(features)), **features, label=(smooth > 0).astype(int)
    )
    edges = Cells.fit(examples).edges
    assert edges["rare"] == [n + 0.5 for n in range(40)] and edges["flat"] == []
    for name in ("smooth", "capped"):
        distinct = np.unique(features[name])
        quantiles = np.quantile(
            features[name], np.arange(1, MAX_BINS) / MAX_BINS, method="lower"
        )
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        assert (
            edges[name]
            == ((distinct[lower_idx] + distinct[lower_idx + 1]) / 2).tolist()
        )


@pytest.mark.parametrize(
    "learner",
    [
        RandomForestRegressionLearner(trees=10),
        GradientBoostingRegressionLearner(trees=25, rate=0.3),
    ],
)
def test_regression_trees_fit_nonlinear_target(spark, noisy, learner):
    label = 1e6 + noisy["x"] ** 2 - 20 * noisy["y"]
    examples = create_examples(spark, Layout(["x", "y"]), **noisy | {"label": label})
    assert (
        collect_scores(learner.fit(examples), examples) - label
    ).std() < 0.1 * label.std()


def test_exceeding_node_limit_raises_instead_of_truncating_model(examples, monkeypatch):
    monkeypatch.setattr(tree_growth, "MAX_NODES", 50)
    with pytest.raises(SummaryTooLargeError, match="limit their depth"):
        Forest(trees=5).fit(examples)
