"""Tests for the query planning and collect overhead of the outlook report and its steps."""

import threading
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import to_pandas
from tests.test_trees import create_examples, collect_scores
from tillworks.ml import tree_growth
from tillworks.ml.layout import Layout
from tillworks.ml.tree_nodes import Cells
from tillworks.ml.trees import GradientBoostingRegressionLearner, TreeModel


def test_small_aggregations_skip_shuffle_stage_and_yield_same_trees(spark, monkeypatch):
    x, y, z = np.random.default_rng(1).normal(size=(3, 2000))
    examples = create_examples(spark, Layout(["x", "y"]), x=x, y=y, label=x * y + z)
    config = GradientBoostingRegressionLearner(trees=4, depth=3).recipe(
        examples, 0, Cells.fit(examples)
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    monkeypatch.setattr(tree_growth, "ROWS_PER_BLOCK", 700)

    def fit_and_count_stages(job_group: str) -> tuple[int, np.ndarray]:
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            (fit_result,) = tree_growth.grow([examples], [config])
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        scores = collect_scores(TreeModel.of(examples, fit_result), examples)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        return sum(len(job.stageIds) for job in jobs), scores

    collect_stage_count, actual_scores = fit_and_count_stages("returned sums")
    monkeypatch.setattr(tree_growth, "_MOST_COLLECTED_CELLS", 100, raising=False)
    shuffle_stage_count, expected_scores = fit_and_count_stages("shuffled sums")
    assert shuffle_stage_count - collect_stage_count == config.trees + config.depth - 1
    assert actual_scores == pytest.approx(expected_scores, abs=1e-7)
