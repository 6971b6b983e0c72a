"""Compare forests too large for one machine with the same forests trained level by level."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_trees import create_examples, collect_scores
from tillworks.ml import tree_branches, tree_growth, trees
from tillworks.ml.base import Examples
from tillworks.ml.layout import Layout
from tillworks.ml.tree_nodes import Cells
from tillworks.ml.trees import Forest, TreeModel

FOREST = Forest(trees=8)


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    rng = np.random.default_rng(1)
    x, y, z = rng.integers(0, 12, (3, 3000)).astype(float)
    shop = rng.integers(3, 8, 3000)
    label = (x * y + 9 * shop + rng.normal(0, 20, 3000) > 80).astype(float)
    layout = Layout(["x", "y", "z"], {"shop": range(3, 8)})
    return create_examples(spark, layout, x=x, y=y, z=z, shop=shop, label=label)


@pytest.fixture(scope="module")
def plain(examples) -> TreeModel:
    config = replace(FOREST.recipe(examples, 0, Cells.fit(examples)), bud_rows=0)
    return TreeModel.of(examples, *tree_growth.grow([examples], [config]))


@pytest.fixture(scope="module")
def stored(examples) -> TreeModel:
    """Train a distributed forest by limiting the driver to collecting 300 nodes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tree_growth, "MAX_NODES", 300)
        patch.setattr(tree_growth, "ROWS_PER_BLOCK", 700)
        patch.setattr(trees, "MAX_BROADCAST_NODES", 300)
        patch.setattr(trees, "ROWS_PER_BRANCH", 600)
        return FOREST.fit(examples)


def test_forest_is_fully_grown_when_nodes_exceed_collect_limit(examples, plain, stored):
    assert len(stored.trunk) <= 300 and len(plain.nodes) > 3000
    assert (stored.nodes["gain"] > 0).sum() == (plain.nodes["gain"] > 0).sum()
    assert collect_scores(stored, examples) == pytest.approx(
        collect_scores(plain, examples), abs=1e-7
    )


def test_small_forest_is_merged_into_local_model(examples, plain):
    model = FOREST.fit(examples)
    assert model.branches is None
    assert collect_scores(model, examples) == pytest.approx(
        collect_scores(plain, examples), abs=1e-7
    )


def test_routing_rows_to_subtrees_uses_one_python_worker_per_task(
    examples, monkeypatch, capsys
):
    materialize = tree_branches.materialize

    def explain_and_materialize(subtrees_df):
        subtrees_df.explain()
        return materialize(subtrees_df)

    monkeypatch.setattr(tree_branches, "materialize", explain_and_materialize)
    assert FOREST.fit(examples).trees == FOREST.trees
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_feature_importances_include_distributed_subtrees(plain, stored):
    assert stored.slot_importances() == pytest.approx(plain.slot_importances())
    expected = plain.cut_back(3, 6, 20).slot_importances()
    assert stored.cut_back(3, 6, 20).slot_importances() == pytest.approx(expected)


def test_distributed_forest_saves_and_loads_without_collecting(
    spark, examples, plain, stored, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_NODES", 300)
    stored.save(spark, str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    assert collect_scores(loaded, examples) == pytest.approx(
        collect_scores(plain, examples), abs=1e-7
    )


def test_distributed_forest_scores_large_and_empty_inputs(
    examples, plain, stored, monkeypatch
):
    monkeypatch.setattr("tillworks.ml.tree_branches._VISITS_PER_COPY", 300)
    doubled = replace(examples, rows=examples.rows.union(examples.rows))
    assert collect_scores(stored, doubled) == pytest.approx(
        collect_scores(plain, doubled), abs=1e-7
    )
    empty_df = stored.score(examples.rows.where("id < 0"), "score")
    assert (
        empty_df.columns == [*examples.rows.columns, "score"] and not empty_df.collect()
    )


def test_distributed_forest_scoring_avoids_broadcast_join(examples, stored, capsys):
    scored_df = stored.score(examples.rows, "score")
    assert len(scored_df.collect()) == examples.count
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_scoring_evaluates_expensive_input_once(spark, examples, stored):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    scored_df = stored.score(
        examples.rows.mapInArrow(count_rows, examples.rows.schema), "score"
    )
    assert len(scored_df.toArrow()) == row_counter.value == examples.count
