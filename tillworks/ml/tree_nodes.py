"""Feature binning, array-based tree nodes and histogram-based split finding."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TYPE_CHECKING, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import array_literal, lookup_by_group
from tillworks.operators.quantiles import unpivot_measures, compute_order_statistics
from tillworks.runtime import collect_summary

# Tasks import this module, and loading Spark ML (and with it pandas) would double worker memory.
if TYPE_CHECKING:
    from tillworks.ml.base import Examples

MAX_BINS = 64

# A row goes to side 0 if its bin in ``column`` is between ``low`` and ``high`` (inclusive), and to
# side 1 otherwise. Each side points to the child node ``next`` or, if that is negative, is a leaf
# predicting ``value``. ``own`` is the value the node itself would predict as a leaf. A ``next`` of
# ``DEFERRED_SPLIT - n`` points to subtree n, which is stored separately.
NODE_DTYPE = np.dtype(
    [
        *(
            ("tree", "i4"),
            ("depth", "i2"),
            ("column", "i2"),
            ("low", "i4"),
            ("high", "i4"),
        ),
        *(
            ("next", "i4", 2),
            ("value", "f4", 2),
            ("own", "f4"),
            ("rows", "f4"),
            ("gain", "f4"),
        ),
    ]
)
DEFERRED_SPLIT = -2
ROWS, SLOPE, CURVATURE = range(3)

_MAX_VISITS_PER_BATCH = 100_000


@dataclass(frozen=True)
class Cells:
    """Assigns a global bin ID (a "cell") to every numeric bin and every one-hot indicator.

    Each row falls into one bin per column. A categorical feature stays a single column regardless
    of its number of indicators, and its last bin is for rows with no indicator set. A final extra
    column has a single bin containing every row.
    """

    edges: dict[str, Sequence[float]]
    slots: dict[str, tuple[int, int]]

    @classmethod
    def fit(cls, examples: "Examples") -> Self:
        """Discretize each numeric feature into at most ``MAX_BINS`` bins, using all rows."""
        layout = examples.layout
        edges = compute_bin_edges(examples.rows, layout.numbers, MAX_BINS)
        nonempty = {name: slots for name, slots in layout.indicators.items() if slots}
        return cls(
            edges, {name: (slots[0], slots[-1] + 1) for name, slots in nonempty.items()}
        )

    @property
    def columns(self) -> list[str]:
        return [*self.edges, *self.slots]

    @cached_property
    def bounds(self) -> np.ndarray:
        """The first bin ID of each column, followed by the total number of bins."""
        sizes = [
            *map(len, self.edges.values()),
            *(end - start for start, end in self.slots.values()),
        ]
        return np.cumsum([0, *(size + 1 for size in sizes), 1])

    @cached_property
    def column_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.columns) + 1), np.diff(self.bounds))

    @cached_property
    def slot_of(self) -> np.ndarray:
        """The feature slot of each bin, or -1 for bins that are not split candidates."""
        indicators = ([*range(*slots), -1] for slots in self.slots.values())
        return np.concatenate(
            [self.column_of[: self.bounds[len(self.edges)]], *indicators, [-1]]
        )

    def of(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Map feature values to global bin IDs, indexed by column and row."""
        numeric = columns[: len(self.edges)]
        categorical = columns[len(self.edges) :]
        bins = list(map(np.searchsorted, self.edges.values(), map(np.asarray, numeric)))
        for (start, end), column in zip(self.slots.values(), categorical, strict=True):
            slots = np.asarray(column.fill_null(end))
            bins.append(np.where((start <= slots) & (slots < end), slots, end) - start)
        return (
            np.array([*bins, np.zeros_like(bins[0])]) + self.bounds[:-1, None]
        ).astype(np.int32)

    @property
    def packed_type(self) -> np.dtype:
        return np.min_scalar_type(np.diff(self.bounds).max())

    def packed(self, bins: np.ndarray) -> np.ndarray:
        """Encode bins for storage and shuffles as per-column offsets, dropping the last column."""
        return (bins - self.bounds[:-1, None])[:-1].astype(self.packed_type)

    def unpacked(self, packed: np.ndarray) -> np.ndarray:
        bins = np.repeat(
            self.bounds[:-1, None].astype(np.int32), packed.shape[1], axis=1
        )
        bins[:-1] += packed
        return bins


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, list[float]]:
    """Return each column's bin edges, placed at midpoints between adjacent distinct values.

    Columns with more than ``max_bins`` distinct values only get edges near their quantiles.
    """
    if not columns:
        return {}
    df = df.select(*(F.col(name).cast("double") for name in columns))
    distinct_df = unpivot_measures(df, columns).dropna(subset="value").distinct()
    counts = collect_summary(distinct_df.groupBy("measure").count())
    high_cardinality = [name for name, count in counts if count > max_bins]
    value = bin_key = F.col("value")
    if high_cardinality:
        quantiles = lookup_by_group(
            ["measure"], _compute_quantile_boundaries(df, high_cardinality, max_bins)
        )
        bucket = F.size(F.filter(quantiles, lambda quantile: quantile < value))
        # If a quantile equals the maximum value, place its edge below it instead of above.
        bucket = F.when(value == F.element_at(quantiles, -1), max_bins - 1).otherwise(
            bucket
        )
        bin_key = F.when(F.col("measure").isin(high_cardinality), bucket).otherwise(
            value
        )
    ranges_df = distinct_df.groupBy("measure", bin_key).agg(F.min(value), F.max(value))
    ranges = {name: [] for name in columns}
    for name, _, low, high in collect_summary(ranges_df):
        ranges[name].append((low, high))
    return {
        name: [
            (high + low) / 2
            for (_, high), (low, _) in itertools.pairwise(sorted(bin_ranges))
        ]
        for name, bin_ranges in ranges.items()
    }


def _compute_quantile_boundaries(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[tuple, Column]:
    """Return, per column, an array of the upper bounds of ``num_bins`` equal-frequency bins."""

    def get_ranks(sizes: dict[tuple, int]) -> dict[tuple, list[int]]:
        bins = range(1, num_bins + 1)
        return {
            group: [n * (size - 1) // num_bins for n in bins]
            for group, size in sizes.items()
        }

    order_stats = compute_order_statistics(
        unpivot_measures(df, columns), ["measure"], get_ranks
    )
    return {
        group: array_literal(
            [order_stats.values[group, rank] for rank in ranks], "double"
        )
        for group, ranks in get_ranks(order_stats.sizes).items()
    }


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast ``values`` to the smallest dtype that represents them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        copies = (
            values.astype(dtype)
            for dtype in (np.uint8, np.uint16, np.int32, np.float32)
        )
        return next((copy for copy in copies if np.array_equal(copy, values)), values)


def iter_tree_batches(num_trees: int, num_rows: int) -> Iterator[range]:
    """Split the trees into batches that bound the memory used by row-to-node assignments."""
    step = max(_MAX_VISITS_PER_BATCH // max(num_rows, 1), 1)
    return (
        range(start, min(start + step, num_trees))
        for start in range(0, num_trees, step)
    )


def get_nonempty_roots(nodes: np.ndarray) -> np.ndarray:
    """Return the root indices of trees that sampled any rows; only these affect predictions."""
    return np.flatnonzero((nodes["depth"] == 0) & (nodes["rows"] > 0))


def prune_nodes(
    nodes: np.ndarray, max_depth: int | None, min_split_rows: int
) -> np.ndarray:
    """Return a copy of ``nodes`` without splits that violate the depth or minimum size limit."""
    nodes = nodes.copy()
    is_leaf = (nodes["depth"] >= (max_depth or math.inf)) | (
        nodes["rows"] < min_split_rows
    )
    nodes["next"][is_leaf], nodes["gain"][is_leaf] = -1, 0
    nodes["value"][is_leaf] = nodes["own"][is_leaf, None]
    return nodes


class RoutingTable(NamedTuple):
    """Node fields as flat arrays. The two sides of node n have indices 2n and 2n + 1."""

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray) -> Self:
        column, low, high, children, value = (
            nodes[name].flatten() for name in cls._fields
        )
        return cls(column.astype(np.intp), low, high, children.astype(np.intp), value)

    def sides(
        self, nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the index of the side that each row takes at its current node."""
        row_bins = bins.take(self.column.take(nodes) * bins.shape[1] + rows)
        return 2 * nodes + (
            (row_bins < self.low.take(nodes)) | (row_bins > self.high.take(nodes))
        )

    def exits(
        self, nodes: np.ndarray, bins: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Traverse down from each row's node and return the index of the side where it stops."""
        leaves = np.zeros(len(nodes), np.intp)
        positions = np.arange(len(nodes))
        while len(nodes):
            sides = self.sides(nodes, bins, rows)
            nodes = self.next.take(sides)
            if (at_leaf := nodes < 0).any():
                leaves[positions[at_leaf]], active = sides[at_leaf], np.flatnonzero(
                    ~at_leaf
                )
                nodes = nodes.take(active)
                rows = rows.take(active)
                positions = positions.take(active)
        return leaves


class Histogram(NamedTuple):
    """Sparse sums of ``ROWS``, ``SLOPE`` and ``CURVATURE`` for each non-empty (node, bin) pair.

    Keys are ``node * total_bins + bin``, sorted in ascending order.
    """

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, key_space_size: float = np.inf
    ) -> Self:
        if key_space_size > 4 * len(keys):
            distinct, inverse = np.unique(keys, return_inverse=True)
            return cls(
                distinct,
                np.array([np.bincount(inverse, stat) for stat in values], float),
            )
        sums = [np.bincount(keys, stat) for stat in values]
        distinct = np.flatnonzero(sums[ROWS] > 0)
        return cls(distinct, np.array([stat[distinct] for stat in sums]))

    def plus(self, other: Self) -> Self:
        positions = np.searchsorted(self.keys, other.keys)
        is_new = np.append(self.keys, -1).take(positions) != other.keys
        keys = np.insert(self.keys, positions[is_new], other.keys[is_new])
        sums = np.insert(self.sums, positions[is_new], 0, axis=1)
        sums[:, positions + is_new.cumsum() - is_new] += other.sums
        return self._make((keys, sums))


class Splits(NamedTuple):
    """Each node's split bin (-1 if none) and gain, with ``sums`` by statistic, node and side."""

    nodes: np.ndarray
    cells: np.ndarray
    gains: np.ndarray
    sums: np.ndarray


class FeatureSampler(NamedTuple):
    """Samples ``size`` candidate feature slots per node.

    A node's seed (in ``lots``) selects one of the permutations in ``orders`` and an offset into it.
    """

    size: int
    orders: np.ndarray
    lots: np.ndarray

    def turns(self, nodes: np.ndarray | slice, slots: np.ndarray | int) -> np.ndarray:
        """Rank slots: 0 if sampled, otherwise their fallback order if no sampled slot can split."""
        offsets, perm_ids = np.divmod(self.lots, len(self.orders))
        width = self.orders.shape[1]
        positions = (
            self.orders.take((perm_ids * width)[nodes] + slots)
            + (offsets % width)[nodes]
        )
        return np.tile(np.maximum(np.arange(width) - self.size + 1, 0), 2).take(
            positions
        )


def find_best_splits(
    histogram: Histogram,
    bin_index: Cells,
    min_leaf_rows: int,
    ridge: float,
    sampler: FeatureSampler | None,
) -> Splits:
    """Return each node's highest-gain split, breaking ties by the lowest bin.

    Gain is the increase in squared gradient sum over Hessian sum. With labels as gradients and
    weights as Hessians, this is the reduction in variance or Gini impurity.
    """
    node, bin_id = np.divmod(histogram.keys, bin_index.bounds[-1])
    column = bin_index.column_of[bin_id]
    is_node_start = np.diff(node, prepend=-1) > 0
    is_run_start = is_node_start | (np.diff(column, prepend=-1) != 0)
    run_starts = np.flatnonzero(is_run_start)
    node_starts = np.flatnonzero(is_node_start)
    run_idx = is_run_start.cumsum() - 1
    node_idx = is_node_start.cumsum() - 1
    totals = histogram.sums[:, bin_id == bin_index.bounds[-1] - 1]
    left = histogram.sums.cumsum(axis=1)
    left -= (left[:, run_starts] - histogram.sums[:, run_starts]).take(run_idx, axis=1)
    if bin_index.slots:
        left = np.where(column < len(bin_index.edges), left, histogram.sums)
    right = totals.take(node_idx, axis=1) - left

    def score(sums: np.ndarray) -> np.ndarray:
        return sums[SLOPE] ** 2 / np.maximum(sums[CURVATURE] + ridge, 1e-12)

    parent_score = score(totals)[node_idx]
    # Round to float32 to mask differences caused by the order in which partial sums were merged.
    gain = (score(left) + score(right) - parent_score).astype(np.float32)
    slot = bin_index.slot_of[bin_id]
    has_min_rows = np.minimum(left[ROWS], right[ROWS]) >= min_leaf_rows
    is_valid = has_min_rows & (slot >= 0) & (gain > 1e-9 * (parent_score + 1))
    if sampler:
        ranks = np.where(is_valid, sampler.turns(node, slot), sampler.orders.size)
        is_valid &= ranks == np.minimum.reduceat(ranks, node_starts)[node_idx]
    gain[~is_valid] = 0
    is_best = gain == np.maximum.reduceat(gain, node_starts)[node_idx]
    best = np.flatnonzero(is_best)[np.diff(node_idx[is_best], prepend=-1) > 0]
    left = np.where(is_valid[best], left[:, best], totals)
    sums = np.stack([left, totals - left], axis=-1)
    return Splits(
        node[best], np.where(is_valid[best], bin_id[best], -1), gain[best], sums
    )
