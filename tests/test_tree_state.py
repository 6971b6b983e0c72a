"""Tests for the per-row state kept during tree training."""

import pickle
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from tests.test_trees import create_examples, reference_tree_predictions, collect_scores
from tillworks.ml import tree_growth
from tillworks.ml.layout import Layout
from tillworks.ml.tree_nodes import Cells
from tillworks.ml.trees import DecisionTreeLearner, Forest


def test_state_size_does_not_grow_with_tree_count(spark, monkeypatch):
    x, y, z = np.random.default_rng(1).normal(size=(3, 2000))
    examples = create_examples(
        spark, Layout(["x", "y"]), x=x, y=y, label=(x + z > 0).astype(int)
    )
    state_sizes = []
    original_release = tree_growth._release

    def record_size_and_release(session, blocks):
        state_sizes.append(len(pickle.dumps(blocks.collect())))
        original_release(session, blocks)

    monkeypatch.setattr(tree_growth, "_release", record_size_and_release)
    assert Forest(trees=200, depth=6).fit(examples).trees == 200
    assert max(state_sizes) < 50 * examples.count


def test_duplicate_examples_collapse_into_one_weighted_row(spark):
    rng = np.random.default_rng(2)
    x, y = rng.integers(0, 6, (2, 5000)).astype(float)
    label = (x * y + rng.normal(0, 5, 5000) > 8).astype(float)
    examples = create_examples(spark, Layout(["x", "y"]), x=x, y=y, label=label)
    learner = DecisionTreeLearner(depth=3, leaf_rows=300)
    config = learner.recipe(examples, 0, Cells.fit(examples))
    (packed_row,) = tree_growth.pack_blocks(examples, 0, [config]).collect()
    block = pickle.loads(packed_row.block)
    assert len(block.ids) == 5000 and len(block.labels) <= 6 * 6 * 2
    expected = reference_tree_predictions(np.column_stack([x, y]), label, 3, 300)
    assert collect_scores(learner.fit(examples), examples) == pytest.approx(
        expected, abs=1e-6
    )


def test_histogram_workers_do_not_import_spark_ml_or_pandas():
    command = [
        sys.executable,
        "-c",
        f"import sys, {tree_growth.__name__}; print(*sys.modules)",
    ]
    loaded_modules = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True
    ).split()
    assert tree_growth.__name__ in loaded_modules and not {
        "pyspark.ml",
        "pandas",
    } & set(loaded_modules)
