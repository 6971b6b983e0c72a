"""Train many tree ensembles together, with one grouped aggregation over the rows per level.

In each pass, tasks build histograms by ensemble, open node and bin. A node's histograms are merged
on the executors, and only its best split is returned to the driver. All trees of a forest grow at
once. Boosted trees are pipelined: a new one starts in every pass, each level is split on the latest
residuals, and the one tree that finishes takes its leaf values from them. So 300 boosted trees of
depth 6 take 305 passes rather than 1,800, and any number of folds and hyperparameter settings share
those passes. When the histograms of a pass are very small across all tasks, they are merged on the
driver instead, which saves a shuffle and a stage.

Each row's node assignments and margins are kept between passes. That per-partition state is why
this uses an RDD: it is updated and checkpointed every few passes, and in between, tasks replay the
levels added since the last checkpoint. While a forest has many open nodes per row, its assignments
are not stored but recomputed from the roots, in small batches of trees. Rows that no split can
distinguish are collapsed into one.

A deep forest's node count is proportional to its row count, so only its large nodes are split here.
The others are deferred to ``tree_branches``, which grows their subtrees and keeps them on the
executors.
"""

import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import TYPE_CHECKING, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.errors import SummaryTooLargeError
from tillworks.ml.tree_nodes import (
    DEFERRED_SPLIT,
    CURVATURE,
    NODE_DTYPE,
    ROWS,
    SLOPE,
    Cells,
    FeatureSampler,
    Histogram,
    RoutingTable,
    Splits,
    find_best_splits,
    narrowed,
    iter_tree_batches,
)
from tillworks.runtime import get_shared_dir, distribute_library
from tillworks.sources import files

# Tasks import this module, and loading Spark ML (and with it pandas) would double worker memory.
if TYPE_CHECKING:
    from tillworks.ml.base import Examples

MAX_NODES = 40_000_000
ROWS_PER_BLOCK = 20_000

_PASSES_PER_CHECKPOINT = 5
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_TRACKED_NODES_PER_ROW = 8
_BLOCKS_PER_SORT = 10
_NUM_FEATURE_PERMUTATIONS = 32
_CELLS_WORTH_A_PASS = 4_000_000
# This many histogram entries take 1.6 MB, less than the buffer Spark needs to ship another stage.
_MOST_COLLECTED_CELLS = 50_000
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


@dataclass(frozen=True, kw_only=True)
class EnsembleSpec:
    """Configuration of one ensemble, trained on the dataset at index ``data``.

    Setting the learning ``rate`` selects boosting. Non-root nodes with at most ``bud_rows`` rows
    are deferred instead of being split here.
    """

    data: int
    cells: Cells
    trees: int
    depth: int | None
    leaf_rows: int
    seed: int
    is_classifier: bool
    class_weights: tuple[float, float] = (1.0, 1.0)
    split_rows: int = 2
    bootstrap: bool = False
    draws_features: bool = False
    rate: float | None = None
    row_share: float = 1.0
    start: float = 0.0
    bud_rows: int = 0

    @property
    def ridge(self) -> float:
        """L2 penalty that keeps a leaf's Newton step finite when its probabilities saturate."""
        return 1.0 if self.rate and self.is_classifier else 0.0

    def trees_starting(self, step: int) -> range:
        if self.rate:
            return range(step, min(step + 1, self.trees))
        return range(self.trees if step == 0 else 0)

    def root_lots(self, trees: range) -> np.ndarray:
        return _splitmix64(
            np.array(trees, np.uint64)
            + _splitmix64(np.array([self.seed % 2**64], np.uint64))
        )

    def draws(self, ids: np.ndarray, tree: int) -> np.ndarray:
        """Return how often the tree samples each row. Hash-based, so retries are deterministic."""
        if not self.bootstrap and self.row_share >= 1:
            return np.ones(len(ids), np.uint8)
        uniforms = _splitmix64(ids + self.root_lots(range(tree, tree + 1))) / 2.0**64
        if self.bootstrap:
            return sum(
                (uniforms > threshold).view(np.uint8) for threshold in _POISSON_CDF
            )
        return (uniforms <= self.row_share).astype(np.uint8)

    def feature_draw(self, seeds: np.ndarray) -> FeatureSampler | None:
        if not self.draws_features:
            return None
        perms = self._feature_orders
        return FeatureSampler(
            math.isqrt(perms.shape[1]), perms, (seeds >> 2).astype(np.int64)
        )

    def gradients(
        self, labels: np.ndarray, weights: np.ndarray, margins: np.ndarray | float = 0.0
    ) -> list[np.ndarray]:
        """Return the weighted negative gradient and Hessian of the loss for each row."""
        labels = labels.astype(float)
        residual, hessian = labels - margins, 1.0
        if self.rate and self.is_classifier:
            probability = 0.5 + 0.5 * np.tanh(margins / 2)
            residual = labels - probability
            hessian = probability * (1 - probability)
        weights = weights * np.where(labels == 1, *reversed(self.class_weights))
        return [weights * residual, weights * hessian]

    @cached_property
    def _feature_orders(self) -> np.ndarray:
        slots = np.tile(
            np.arange(self.cells.slot_of.max() + 1), (_NUM_FEATURE_PERMUTATIONS, 1)
        )
        return np.random.default_rng(self.seed % 2**64).permuted(slots, axis=1)


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each element."""
    bits = bits + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> 31


class _NodeAssignments(NamedTuple):
    """Assignments of rows to open nodes.

    ``counts`` is how many of a row's examples the tree sampled, and ``draws`` is how many times
    they were sampled in total.
    """

    rows: np.ndarray
    nodes: np.ndarray
    counts: np.ndarray
    draws: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def where(self, mask: np.ndarray) -> Self:
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return self._make(array.take(indices) for array in self)


class _BlockFitState(NamedTuple):
    """A block's node assignments and per-row margins for one ensemble."""

    visits: _NodeAssignments
    margins: np.ndarray | float


class _LevelUpdate(NamedTuple):
    """The ``nodes`` split in a pass. Roots of new ``trees`` are numbered after their children."""

    nodes: np.ndarray
    trees: range
    open_nodes: int


class _Frontier(NamedTuple):
    """Open nodes' seeds (``lots``) and whether their histograms cover all features (``are_full``).

    A node's seed is a hash of its path, so its sampled features do not depend on which other nodes
    exist. Many nodes build histograms for their sampled features only. The few that find no split
    that way are retried: all their rows go to a copy of the node that uses every feature.
    """

    lots: np.ndarray
    are_full: np.ndarray


@dataclass(frozen=True)
class TrainingBlock:
    """A block of rows from one dataset, with the state (``progress``) of each ensemble using it.

    Each row represents a group of examples with identical label, weight and bins. ``firsts`` holds
    the offset of each group in ``ids``.
    """

    ids: np.ndarray
    firsts: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    packed_cells: np.ndarray
    progress: dict[int, _BlockFitState]

    def at_roots(
        self, spec: EnsembleSpec, trees: range, offset: int = 0
    ) -> _NodeAssignments:
        """Assign rows to the roots of ``trees``. A root's index is its tree's plus ``offset``."""
        rows, parts = np.arange(len(self.firsts)), []
        for tree in trees:
            draws = spec.draws(self.ids, tree)
            counts = (draws > 0).view(np.uint8), draws
            if len(rows) < len(self.ids):
                counts = (
                    np.add.reduceat(array, self.firsts, dtype=np.int32)
                    for array in counts
                )
            parts.append(
                _NodeAssignments(rows, np.full(len(rows), tree + offset), *counts)
            )
        assignments = _NodeAssignments.joined(parts)
        # Keep unsampled rows when boosting, because the tree still updates their margins.
        return assignments if spec.rate else assignments.where(assignments.draws > 0)

    def advanced(
        self,
        fit_id: int,
        spec: EnsembleSpec,
        levels: Sequence[_LevelUpdate],
        cells: np.ndarray,
    ) -> Iterator[_BlockFitState]:
        """Yield the state after replaying ``levels``, in tree batches if they start a forest."""
        routes = [RoutingTable.of(level.nodes) for level in levels]
        starts_forest = not spec.rate and any(level.trees for level in levels)
        for batch in (
            iter_tree_batches(spec.trees, len(self.firsts)) if starts_forest else [None]
        ):
            (rows, nodes, *counts), margins = self.progress[fit_id]
            assignments = _NodeAssignments(
                rows.astype(np.intp), nodes.astype(np.intp), *counts
            )
            for level, route in zip(levels, routes, strict=True):
                sides = route.sides(assignments.nodes, cells, assignments.rows)
                assignments = assignments._replace(nodes=route.next.take(sides))
                at_leaf = assignments.nodes < 0
                if spec.rate:
                    values = route.value.take(sides[at_leaf])
                    margins = margins + np.bincount(
                        assignments.rows[at_leaf], values, len(self.firsts)
                    )
                assignments = assignments.where(~at_leaf)
                if level.trees:
                    offset = level.open_nodes - level.trees.stop
                    root_assignments = self.at_roots(spec, batch or level.trees, offset)
                    assignments = _NodeAssignments.joined(
                        [assignments, root_assignments]
                    )
            yield _BlockFitState(assignments, margins)


def build_histogram(
    spec: EnsembleSpec,
    frontier: _Frontier,
    cells: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    values: Sequence[np.ndarray],
) -> Histogram:
    """Sum ``values`` by node and bin, given a non-empty assignment of ``rows`` to ``nodes``."""
    min_node = nodes.min()
    bounds = spec.cells.bounds.tolist()
    keys = []
    sums = []
    seeds, all_features = (array[min_node : nodes.max() + 1] for array in frontier)
    nodes, sampler = nodes - min_node, (
        None if all_features.all() else spec.feature_draw(seeds)
    )
    for column, (start, end) in enumerate(itertools.pairwise(bounds)):
        column_bins, width, selected = cells[column], end - start, slice(None)
        if sampler and column < len(spec.cells.edges):
            is_sampled = sampler.turns(slice(None), column) == 0
            selected = np.flatnonzero((is_sampled | all_features).take(nodes))
        elif sampler and column < len(spec.cells.columns):
            is_sampled = (
                sampler.turns(nodes, spec.cells.slot_of.take(column_bins.take(rows)))
                == 0
            )
            selected = np.flatnonzero(is_sampled | all_features.take(nodes))
        histogram = Histogram.of(
            nodes[selected] * width + (column_bins.take(rows[selected]) - start),
            [stat[selected] for stat in values],
            len(seeds) * width,
        )
        keys.append(
            histogram.keys + start + histogram.keys // width * (bounds[-1] - width)
        )
        sums.append(histogram.sums)
    order = np.argsort(keys := np.concatenate(keys), kind="stable")
    return Histogram(
        keys[order] + min_node * bounds[-1], np.hstack(sums).take(order, axis=1)
    )


@dataclass
class EnsembleState:
    """An ensemble in training: its finished ``levels``, and each ``open`` node's tree and depth.

    ``buds`` holds the seeds and row counts of each level's deferred nodes.
    """

    recipe: EnsembleSpec
    levels: list[_LevelUpdate] = field(default_factory=list)
    open: np.ndarray = field(default_factory=lambda: np.zeros(0, NODE_DTYPE))
    frontier: _Frontier = field(
        default_factory=lambda: _Frontier(np.zeros(0, np.uint64), np.zeros(0, bool))
    )
    buds: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    open_rows: float = math.inf

    @classmethod
    def of_buds(cls, spec: EnsembleSpec, nodes: np.ndarray, seeds: np.ndarray) -> Self:
        """Create a state that grows deferred ``nodes`` to completion and starts no new trees."""
        frontier = _Frontier(seeds, np.ones(len(seeds), bool))
        return cls(
            replace(spec, trees=0, bud_rows=0), open=nodes.copy(), frontier=frontier
        )

    def split(self, best_splits: Iterable[Splits]) -> None:
        """Finalize the open nodes, then open their children and the roots of the next trees."""
        spec, nodes = self.recipe, self.open
        split_bin = np.full(len(nodes), -1)
        sums = np.zeros((3, len(nodes), 2))
        for splits in best_splits:
            split_bin[splits.nodes], sums[:, splits.nodes] = splits.cells, splits.sums
            nodes["gain"][splits.nodes] = splits.gains
        is_split = split_bin >= 0
        column = spec.cells.column_of[split_bin]
        nodes["column"], nodes["rows"] = column, sums[ROWS].sum(axis=1)
        nodes["low"] = np.where(column < len(spec.cells.edges), -1, split_bin)
        nodes["high"] = np.where(is_split, split_bin, spec.cells.bounds[-1])
        nodes["value"], nodes["own"] = self._values(sums), self._values(
            sums.sum(axis=2)
        )

        expand = (sums[ROWS] > 0) & (nodes["depth"] + 1 < (spec.depth or math.inf))[
            :, None
        ]
        if not spec.rate:
            is_pure = spec.is_classifier & (np.abs(nodes["value"] - 0.5) > 0.5 - 1e-7)
            has_min_rows = sums[ROWS] >= max(spec.split_rows, 2 * spec.leaf_rows)
            expand &= is_split[:, None] & has_min_rows & ~is_pure
        is_deferred = expand & (sums[ROWS] <= spec.bud_rows)
        expand &= ~is_deferred
        child_seeds = _splitmix64(
            self.frontier.lots[:, None] + np.arange(2, dtype=np.uint64)
        )
        self.buds.append((child_seeds[is_deferred], sums[ROWS][is_deferred]))
        needs_retry = ~(is_split | self.frontier.are_full) & (nodes["rows"] > 0)
        expand[needs_retry, 0] = True
        nodes["next"] = np.where(expand, expand.cumsum().reshape(-1, 2) - 1, -1)
        nodes["next"][is_deferred] = DEFERRED_SPLIT
        (parents, sides), trees = np.nonzero(expand), spec.trees_starting(
            len(self.levels)
        )
        self.open = np.zeros(len(parents) + len(trees), NODE_DTYPE)
        self.open["tree"] = np.append(nodes["tree"][parents], trees)
        self.open["depth"][: len(parents)] = (nodes["depth"] + ~needs_retry)[parents]
        seeds = self.frontier.lots[parents]
        all_features = np.ones(len(self.open), bool)
        seeds = np.where(needs_retry[parents], seeds, child_seeds[parents, sides])
        is_wide = len(parents) * spec.cells.bounds[-1] > _CELLS_WORTH_A_PASS
        # Deferred subtrees grow within a single task, where retrying a node costs no extra pass.
        if spec.draws_features and (is_wide or not spec.trees):
            all_features = needs_retry[parents]
        self.open_rows = math.inf if trees else sums[ROWS][expand].sum()
        self.frontier = _Frontier(
            np.concatenate([seeds, spec.root_lots(trees)]), all_features
        )
        self.levels.append(_LevelUpdate(nodes, trees, len(self.open)))

    def _values(self, sums: np.ndarray) -> np.ndarray:
        newton_step = sums[SLOPE] / np.maximum(
            sums[CURVATURE] + self.recipe.ridge, 1e-12
        )
        return newton_step * (self.recipe.rate or 1.0)

    def nodes(self) -> np.ndarray:
        """Concatenate all levels into one array, converting ``next`` to absolute indices."""
        nodes = np.concatenate([level.nodes for level in self.levels])
        sizes = [len(level.nodes) for level in self.levels]
        nodes["next"] += (nodes["next"] >= 0) * np.repeat(np.cumsum(sizes), sizes)[
            :, None
        ]
        return nodes


@dataclass(frozen=True)
class _TrainingPass:
    """Task inputs for one pass: the specs, frontiers and pending levels of unfinished ensembles."""

    recipes: dict[int, EnsembleSpec]
    levels: dict[int, list[_LevelUpdate]]
    frontiers: dict[int, _Frontier]
    reducers: int

    @property
    def open_cells(self) -> int:
        """Upper bound on the number of histogram entries per task, regardless of its row count."""
        return sum(
            len(frontier.lots) * int(self.recipes[fit_id].cells.bounds[-1])
            for fit_id, frontier in self.frontiers.items()
        )

    def caught_up(self, block: TrainingBlock) -> TrainingBlock:
        progress = {}
        for fit_id, _, states in self._advance(block):
            assignments, margins = zip(*states, strict=True)
            progress[fit_id] = _BlockFitState(
                _NodeAssignments(*map(narrowed, _NodeAssignments.joined(assignments))),
                margins[0],
            )
        return replace(block, progress=progress)

    def histograms(
        self, block: TrainingBlock
    ) -> Iterator[tuple[tuple[int, int], Histogram]]:
        """Yield a block's histograms, keyed by ensemble and node range."""
        for fit_id, bins, states in self._advance(block):
            spec = self.recipes[fit_id]
            frontier = self.frontiers[fit_id]
            partials = [Histogram(np.zeros(0, np.int64), np.zeros((3, 0)))]
            for assignments, margins in states:
                rows, nodes, counts, draws = assignments.where(assignments.draws > 0)
                if len(rows):
                    gradients = spec.gradients(block.labels, block.weights, margins)
                    stats = [
                        counts.astype(float),
                        *(grad.take(rows) * draws for grad in gradients),
                    ]
                    partials.append(
                        build_histogram(spec, frontier, bins, rows, nodes, stats)
                    )
            keys, sums = map(np.hstack, zip(*partials, strict=True))
            node_bounds = (
                np.arange(self.reducers + 1) * len(frontier.lots) // self.reducers
            )
            offsets = np.searchsorted(keys, node_bounds * spec.cells.bounds[-1])
            for shard in np.flatnonzero(np.diff(offsets)).tolist():
                shard_slice = slice(offsets[shard], offsets[shard + 1])
                yield (fit_id, shard), Histogram(
                    keys[shard_slice], sums[:, shard_slice]
                )

    def splits(
        self, keyed_histogram: tuple[tuple[int, int], Histogram]
    ) -> tuple[int, Splits]:
        (fit_id, _), histogram = keyed_histogram
        spec = self.recipes[fit_id]
        sampler = spec.feature_draw(self.frontiers[fit_id].lots)
        return fit_id, find_best_splits(
            histogram, spec.cells, spec.leaf_rows, spec.ridge, sampler
        )

    def _advance(
        self, block: TrainingBlock
    ) -> Iterator[tuple[int, np.ndarray, Iterator[_BlockFitState]]]:
        for fit_id in block.progress.keys() & self.recipes.keys():
            spec = self.recipes[fit_id]
            bins = spec.cells.unpacked(block.packed_cells)
            yield fit_id, bins, block.advanced(
                fit_id, spec, self.levels.get(fit_id, ()), bins
            )


def grow(
    data: Sequence["Examples"], specs: Sequence[EnsembleSpec]
) -> list[EnsembleState]:
    """Grow the trees of each spec down to their leaves or deferred nodes.

    Raises ``SummaryTooLargeError`` if the total number of nodes exceeds ``MAX_NODES``.
    """
    spark = data[0].spark
    get_shared_dir(spark)
    distribute_library(spark)
    dataset_ids = sorted({spec.data for spec in specs})
    rdds = [
        pack_blocks(data[dataset_id], dataset_id, specs).rdd
        for dataset_id in dataset_ids
    ]
    num_reducers = max(rdd.getNumPartitions() for rdd in rdds)
    is_multi_block = any(
        data[dataset_id].count > ROWS_PER_BLOCK for dataset_id in dataset_ids
    )
    states = [EnsembleState(spec) for spec in specs]
    for state in states:
        state.split([])
    # Deserialize after the union so that it shares a Python worker with the next step.
    blocks = spark.sparkContext.union(rdds).map(lambda row: pickle.loads(row.block))
    checkpoints = []
    replay_from = [0] * len(states)
    num_nodes = 0
    try:
        for step in itertools.count():
            active = {
                fit_id: state for fit_id, state in enumerate(states) if len(state.open)
            }
            if not active:
                return states
            if (
                num_nodes := num_nodes + sum(len(state.open) for state in states)
            ) > MAX_NODES:
                raise SummaryTooLargeError(
                    f"the trees exceed {MAX_NODES} nodes; limit their depth"
                )
            training_pass = _TrainingPass(
                {fit_id: state.recipe for fit_id, state in active.items()},
                {
                    fit_id: state.levels[replay_from[fit_id] :]
                    for fit_id, state in active.items()
                },
                {fit_id: state.frontier for fit_id, state in active.items()},
                num_reducers,
            )
            updates = {}
            if step % _PASSES_PER_CHECKPOINT == 0:
                for fit_id, state in active.items():
                    nodes_per_row = state.open_rows / data[state.recipe.data].count
                    if state.recipe.rate or nodes_per_row <= _MAX_TRACKED_NODES_PER_ROW:
                        updates[fit_id], replay_from[fit_id] = (
                            training_pass.levels.pop(fit_id),
                            step + 1,
                        )
            if updates or not checkpoints:
                blocks = blocks.map(
                    replace(training_pass, levels=updates, frontiers={}).caught_up
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
                checkpoints.append(blocks)
            histograms = blocks.flatMap(training_pass.histograms)
            splits_by_fit = {fit_id: [] for fit_id in active}
            for fit_id, splits in _select_best_splits(
                training_pass, histograms, is_multi_block
            ):
                splits_by_fit[fit_id].append(splits)
            for fit_id, state in active.items():
                state.split(splits_by_fit[fit_id])
            while len(checkpoints) > 1:
                _release(spark, checkpoints.pop(0))
    finally:
        for checkpoint in checkpoints:
            _release(spark, checkpoint)


def _select_best_splits(
    training_pass: _TrainingPass, histograms: RDD, is_multi_block: bool
) -> list[tuple[int, Splits]]:
    """Return each ensemble's best splits, first merging histograms if there are multiple blocks."""
    if is_multi_block:
        num_partitions = histograms.getNumPartitions()
        if num_partitions * training_pass.open_cells <= _MOST_COLLECTED_CELLS:
            return list(
                map(
                    training_pass.splits,
                    histograms.reduceByKeyLocally(Histogram.plus).items(),
                )
            )
        histograms = histograms.reduceByKey(Histogram.plus, num_partitions)
    splits_rdd = histograms.map(training_pass.splits)
    best_splits = splits_rdd.collect()
    splits_rdd.cleanShuffleDependencies()
    return best_splits


def _release(spark: SparkSession, blocks: RDD) -> None:
    blocks.unpersist()
    if checkpoint_dir := blocks.getCheckpointFile():
        files.remove_directory(spark, checkpoint_dir)


def rebatch_to_tables(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``size`` rows. The last table may be smaller."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        while len(table) > size:
            yield table[:size]
            table = table[size:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def find_equal_key_runs(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by ``keys`` and the start of each run of equal keys."""
    order = np.lexsort(keys[::-1])
    is_run_start = np.arange(len(keys[0])) == 0
    for key in (key.take(order) for key in keys):
        is_run_start[1:] |= key[1:] != key[:-1]
    return order, np.flatnonzero(is_run_start)


def pack_blocks(
    examples: "Examples", data: int, specs: Sequence[EnsembleSpec]
) -> DataFrame:
    """Pack examples into bounded-size blocks, using Arrow to avoid row-by-row serialization."""

    def serialize(block: TrainingBlock) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"block": [pickle.dumps(block)]})

    return map_blocks(examples, data, specs, serialize, "block binary")


def map_blocks(
    examples: "Examples",
    data: int,
    specs: Sequence[EnsembleSpec],
    block_fn: Callable[[TrainingBlock], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``block_fn`` to each block as it is packed, so a task needs only one Python worker."""
    empty = _NodeAssignments(*np.zeros((4, 0), np.uint8))
    progress = {
        i: _BlockFitState(empty, spec.start)
        for i, spec in enumerate(specs)
        if spec.data == data
    }
    bin_index = specs[min(progress)].cells
    block_rows = ROWS_PER_BLOCK

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_to_tables(batches, _BLOCKS_PER_SORT * block_rows):
            labels, weights = (
                narrowed(table[name].to_numpy()) for name in ("label", "weight")
            )
            packed = bin_index.packed(bin_index.of(table.columns[3:]))
            order, run_starts = find_equal_key_runs([*packed, labels, weights])
            ids = table["id"].to_numpy().view(np.uint64)[order]
            chunks = np.array_split(run_starts, math.ceil(len(run_starts) / block_rows))
            for starts, end in zip(
                chunks, [*(chunk[0] for chunk in chunks[1:]), None], strict=True
            ):
                arrays = (
                    array.take(order[starts], axis=-1)
                    for array in (labels, weights, packed)
                )
                block = TrainingBlock(
                    ids[starts[0] : end],
                    narrowed(starts - starts[0]),
                    *arrays,
                    progress,
                )
                yield from block_fn(block)

    parallelism = examples.spark.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(examples.count / block_rows),
        max(parallelism, examples.count // _MAX_ROWS_PER_TASK),
    )
    df = examples.rows.select(
        F.xxhash64("id").alias("id"), "label", "weight", *bin_index.columns
    )
    if num_partitions > 1:
        # Colocate duplicate examples; the id spreads very common ones across tasks to avoid skew.
        df = df.repartitionByRange(num_partitions, *bin_index.columns, "id")
        df = df.sortWithinPartitions(*bin_index.columns)
    return df.coalesce(num_partitions).mapInArrow(pack, schema)
