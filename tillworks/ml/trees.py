"""Decision trees, random forests and gradient-boosted trees.

These models consider every indicator feature, however rare, and support unlimited depth. See
``tree_growth`` and ``tree_branches`` for the training algorithms.
"""

import io
import math
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import SummaryTooLargeError
from tillworks.ml.base import ClassWeight, Examples, Learner, Predictor
from tillworks.ml.tree_branches import DistributedSubtrees
from tillworks.ml.tree_growth import (
    MAX_NODES,
    ROWS_PER_BLOCK,
    EnsembleState,
    EnsembleSpec,
    grow,
)
from tillworks.ml.tree_nodes import (
    DEFERRED_SPLIT,
    Cells,
    RoutingTable,
    prune_nodes,
    get_nonempty_roots,
    iter_tree_batches,
)
from tillworks.operators.splitting import SEED
from tillworks.runtime import map_concurrently, distribute_library
from tillworks.sources import files

MAX_BROADCAST_NODES = 1_000_000
ROWS_PER_BRANCH = 200_000

_NODES_PER_FILE = 250_000
_MAX_CONCURRENT_FORESTS = 3


@dataclass(frozen=True, eq=False)
class TreeModel(Predictor):
    """A tree ensemble whose outputs are averaged or, when boosted, summed and added to ``start``.

    ``trunk`` holds all nodes unless the ensemble is too large to broadcast, in which case it holds
    the top levels and points to the distributed subtrees in ``branches``.
    """

    cells: Cells
    trunk: np.ndarray
    is_boosted: bool
    is_classifier: bool
    start: float
    label_range: Sequence[float]
    branches: DistributedSubtrees | None = None

    @classmethod
    def of(cls, examples: Examples, state: EnsembleState) -> Self:
        spec, (top_nodes, subtrees) = state.recipe, DistributedSubtrees.grow(
            examples, state
        )
        if subtrees and subtrees.has_at_most(MAX_BROADCAST_NODES):
            top_nodes = subtrees.grafted(top_nodes)
            subtrees = None
        model_params = (
            bool(spec.rate),
            spec.is_classifier,
            spec.start,
            examples.label_range,
        )
        return cls(spec.cells, top_nodes, *model_params, subtrees)

    @property
    def trees(self) -> int:
        return int((self.trunk["depth"] == 0).sum())

    @property
    def nodes(self) -> np.ndarray:
        """All nodes in one array. Raises if this would collect more than ``MAX_NODES``."""
        if not self.branches:
            return self.trunk
        if not self.branches.has_at_most(MAX_NODES):
            raise SummaryTooLargeError(
                f"the trees exceed {MAX_NODES} nodes; limit their depth"
            )
        return _take_first_trees(self.branches.grafted(self.trunk), self.trees)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        if self.branches and not df.isStreaming:
            return self.score_parts(df, [self], output_col).withColumn(
                output_col, F.col(output_col)[0]
            )
        distribute_library(df.sparkSession)
        local_model = replace(self, trunk=self.nodes, branches=None)
        broadcast_model = df.sparkSession.sparkContext.broadcast(local_model)

        @F.arrow_udf("double")
        def tree_score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.predict(broadcast_model.value.cells.of(columns))
            )

        return df.withColumn(output_col, tree_score(*self.cells.columns))

    def score_parts(
        self, df: DataFrame, submodels: Sequence[Self], output_col: str
    ) -> DataFrame:
        """Add an array of scores, one per pruned submodel. Requires distributed subtrees."""
        distribute_library(df.sparkSession)
        local_models = [replace(submodel, branches=None) for submodel in submodels]

        def finalize_scores(
            cells: np.ndarray, subtree_totals: np.ndarray
        ) -> np.ndarray:
            pairs = zip(local_models, subtree_totals, strict=True)
            return np.array([model.predict(cells, total) for model, total in pairs])

        views = [(submodel.trunk, submodel.branches.limits) for submodel in submodels]
        return self.branches.with_scores(
            df, output_col, self.cells, self.trunk, views, finalize_scores
        )

    def predict(
        self, cells: np.ndarray, subtree_totals: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Score rows from their binned features and their totals from distributed subtrees."""
        routes = RoutingTable.of(self.trunk)
        roots = get_nonempty_roots(self.trunk)
        num_rows = cells.shape[1]
        values = routes.value * (routes.next > DEFERRED_SPLIT)
        totals = np.zeros(num_rows) + subtree_totals
        for batch in iter_tree_batches(len(roots), num_rows):
            node_ids = np.repeat(roots[batch], num_rows)
            row_ids = np.tile(np.arange(num_rows), len(batch))
            totals += np.bincount(
                row_ids, values.take(routes.exits(node_ids, cells, row_ids)), num_rows
            )
        if self.is_boosted:
            margins = self.start + totals
            return 0.5 + 0.5 * np.tanh(margins / 2) if self.is_classifier else margins
        means = np.clip(totals / max(len(roots), 1), *self.label_range)
        return means.round(7) if self.is_classifier else means

    def cut_back(
        self, trees: int, depth: int | None = None, split_rows: int = 0
    ) -> Self:
        """Return the first ``trees`` trees, pruned to a maximum depth and a minimum split size."""
        top_nodes = prune_nodes(_take_first_trees(self.trunk, trees), depth, split_rows)
        subtrees = self.branches
        if subtrees:
            subtrees = replace(subtrees, limits=[*subtrees.limits, (depth, split_rows)])
        return replace(self, trunk=top_nodes, branches=subtrees)

    def slot_importances(self) -> dict[int, float]:
        """Return each feature slot's share of the impurity decrease; all 0 if no tree splits."""
        splits = self.trunk[self.trunk["gain"] > 0]
        slots = self.cells.slot_of
        gains = np.bincount(slots[splits["high"]], splits["gain"], slots.max() + 1)
        if self.branches:
            distribute_library(self.branches.table.sparkSession)
            bin_gains = self.branches.gains(self.trees, len(slots))
            gains = gains + np.bincount(slots[slots >= 0], bin_gains[slots >= 0])
        return dict(enumerate((gains / (gains.sum() or 1)).tolist()))

    def save(self, spark: SparkSession, folder: str) -> None:
        for file_index, start in enumerate(range(0, len(self.trunk), _NODES_PER_FILE)):
            np.save(buffer := io.BytesIO(), self.trunk[start : start + _NODES_PER_FILE])
            files.write_bytes(
                spark, f"{folder}/nodes-{file_index:05d}.npy", buffer.getvalue()
            )
        json_fields = ("is_boosted", "is_classifier", "start", "label_range")
        parameters = {name: getattr(self, name) for name in json_fields}
        if subtrees := self.branches:
            subtrees.table.write.parquet(f"{folder}/branches.parquet")
            parameters["branches"] = {
                "firsts": subtrees.firsts,
                "limits": subtrees.limits,
            }
        files.write_json(
            spark, f"{folder}/parameters.json", parameters | asdict(self.cells)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        parameters = files.read_json(spark, f"{folder}/parameters.json")
        chunks = (
            files.read_bytes(spark, path)
            for path in files.glob(spark, folder, "nodes-*.npy")
        )
        nodes = np.concatenate([np.load(io.BytesIO(chunk)) for chunk in chunks])
        if "branches" in parameters:
            subtrees_df = spark.read.parquet(f"{folder}/branches.parquet")
            parameters["branches"] = DistributedSubtrees(
                subtrees_df, **parameters["branches"]
            )
        return cls(
            Cells(parameters.pop("edges"), parameters.pop("slots")), nodes, **parameters
        )


def _take_first_trees(nodes: np.ndarray, trees: int) -> np.ndarray:
    keep_mask = nodes["tree"] < trees
    nodes = nodes[keep_mask]
    new_indices = keep_mask.cumsum() - 1
    has_children = nodes["next"] >= 0
    nodes["next"][has_children] = new_indices[nodes["next"][has_children]]
    return nodes


@dataclass(frozen=True, kw_only=True)
class TreeLearner(Learner):
    """Hyperparameters shared by all tree models. A ``depth`` of None or 0 is unlimited.

    ``leaf_rows`` is the minimum number of distinct rows per leaf.
    """

    trees: int = 100
    depth: int | None = None
    leaf_rows: int = 1
    class_weight: ClassWeight = "none"
    seed: int = SEED

    is_classifier: ClassVar[bool] = True

    def _fit(self, examples: Examples) -> Predictor:
        return self.fit_each([examples])[0]

    def fit_each(self, data: Sequence[Examples]) -> list[Predictor]:
        return fit_tree_learners([self], data)[self]

    def covering(self, trees: int) -> Self:
        """Return a learner with ``trees`` trees whose model ``within`` can prune to this one's."""
        return replace(self, trees=trees)

    def within(self, full_model: TreeModel) -> TreeModel:
        return full_model.cut_back(self.trees)

    def recipe(self, examples: Examples, data: int, cells: Cells) -> EnsembleSpec:
        size_params = {
            "trees": self.trees,
            "depth": self.depth,
            "leaf_rows": self.leaf_rows,
        }
        return EnsembleSpec(
            data=data,
            cells=cells,
            seed=self.seed,
            is_classifier=self.is_classifier,
            class_weights=examples.class_weights(self.class_weight),
            **size_params | self._method(examples),
        )

    @abstractmethod
    def _method(self, examples: Examples) -> dict:
        """Return the ``EnsembleSpec`` arguments specific to this algorithm."""


@dataclass(frozen=True, kw_only=True)
class Forest(TreeLearner):
    """A random forest that splits only nodes with at least ``split_rows`` distinct rows.

    With ``bootstrap`` disabled, it approximates extremely randomised trees.
    """

    split_rows: int = 2
    bootstrap: bool = True
    draws_features: bool = True

    def covering(self, trees: int) -> Self:
        return replace(self, trees=trees, depth=None, split_rows=2)

    def within(self, full_model: TreeModel) -> TreeModel:
        return full_model.cut_back(self.trees, self.depth, self.split_rows)

    def _method(self, examples: Examples) -> dict:
        is_shallow = self.depth and self.trees * 2**self.depth <= MAX_BROADCAST_NODES
        is_small = is_shallow or self.trees * examples.count <= ROWS_PER_BLOCK
        forest_params = {
            name: getattr(self, name)
            for name in ("split_rows", "bootstrap", "draws_features")
        }
        return forest_params | {"bud_rows": 0 if is_small else ROWS_PER_BRANCH}


@dataclass(frozen=True, kw_only=True)
class DecisionTreeLearner(Forest):
    """A single decision tree trained on all rows and features, using Gini impurity."""

    trees: int = 1
    bootstrap: bool = False
    draws_features: bool = False


@dataclass(frozen=True, kw_only=True)
class RandomForestRegressionLearner(Forest):
    """Bagged regression trees without feature subsampling."""

    draws_features: bool = False

    is_classifier: ClassVar[bool] = False


@dataclass(frozen=True, kw_only=True)
class GradientBoostingLearner(TreeLearner):
    """Newton-boosted trees with log loss, each trained on a ``row_share`` fraction of the rows."""

    depth: int = 3
    rate: float = 0.1
    row_share: float = 1.0

    def __post_init__(self):
        if not (self.depth and self.rate > 0):
            raise ValueError("boosted trees need a depth and a positive rate")

    def _method(self, examples: Examples) -> dict:
        return {
            "rate": self.rate,
            "row_share": self.row_share,
            "start": self._start(examples),
        }

    def _start(self, examples: Examples) -> float:
        weights = examples.class_weights(self.class_weight)
        class_counts = examples.class_sizes
        return math.log(weights[1] * class_counts[1] / (weights[0] * class_counts[0]))


@dataclass(frozen=True, kw_only=True)
class GradientBoostingRegressionLearner(GradientBoostingLearner):
    """Gradient-boosted trees with squared error loss."""

    is_classifier: ClassVar[bool] = False

    def _start(self, examples: Examples) -> float:
        weighted_mean = F.sum(F.col("weight") * F.col("label")) / F.sum("weight")
        return examples.rows.agg(weighted_mean).first()[0]


def fit_tree_learners(
    learners: Sequence[TreeLearner], data: Sequence[Examples]
) -> dict[TreeLearner, list[Predictor]]:
    """Fit every learner on every dataset, sharing the passes over the data."""
    trainable_indices = [
        index for index, examples in enumerate(data) if not examples.constant
    ]
    bin_indexes = map_concurrently(
        data[0].spark, lambda index: Cells.fit(data[index]), trainable_indices
    )
    learner_specs = [
        (learner, learner.recipe(data[index], index, bin_index))
        for learner in learners
        for index, bin_index in zip(trainable_indices, bin_indexes, strict=True)
    ]
    states = grow(data, [spec for _, spec in learner_specs]) if learner_specs else []
    fitted_models = map_concurrently(
        data[0].spark,
        lambda state: TreeModel.of(data[state.recipe.data], state),
        states,
        _MAX_CONCURRENT_FORESTS,
    )
    models = {learner: [examples.constant for examples in data] for learner in learners}
    for (learner, spec), model in zip(learner_specs, fitted_models, strict=True):
        models[learner][spec.data] = model
    return models
