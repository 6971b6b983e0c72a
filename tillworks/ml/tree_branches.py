"""Distributed training, storage and scoring of the lower subtrees of deep forests.

``tree_growth`` builds the top levels of each tree (the trunk), ending in deferred nodes of bounded
size. Deferred nodes are grouped into bundles, and each bundle's rows are shuffled to a single task
that trains its subtrees and stores them in a table. For scoring, rows are routed through the trunk
and joined to the bundles they reach, and their leaf values are summed. Rows and nodes are
serialised in binary chunks, since one Spark row for each would be several times larger.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.ml.base import Examples
from tillworks.ml.tree_growth import (
    ROWS_PER_BLOCK,
    TrainingBlock,
    EnsembleState,
    find_equal_key_runs,
    build_histogram,
    rebatch_to_tables,
    map_blocks,
)
from tillworks.ml.tree_nodes import (
    DEFERRED_SPLIT,
    NODE_DTYPE,
    Cells,
    RoutingTable,
    find_best_splits,
    narrowed,
    prune_nodes,
    get_nonempty_roots,
    iter_tree_batches,
)
from tillworks.operators.joins import look_up
from tillworks.runtime import checkpoint, collect_summary, materialize

_NODES_PER_CHUNK = 100
_GROUPS_PER_TASK = 8
_VISITS_PER_COPY = 1_000_000
_CELLS_KEY_COL = "_cells"

PruningLimits = Sequence[tuple[int | None, int]]


@dataclass(frozen=True, eq=False)
class DistributedSubtrees:
    """Subtrees stored in ``table`` as chunks of ``nodes``, keyed by ``bundle`` and offset ``first``.

    Bundle n starts with the roots of subtrees ``firsts[n]`` up to ``firsts[n + 1]``. On read, nodes
    are pruned to each (maximum depth, minimum rows per split) pair in ``limits``.
    """

    table: DataFrame
    firsts: Sequence[int]
    limits: PruningLimits = ()

    @classmethod
    def grow(
        cls, examples: Examples, state: EnsembleState
    ) -> tuple[np.ndarray, Self | None]:
        """Return the trunk with its deferred nodes numbered, and their trained subtrees, if any."""
        config = state.recipe
        trunk = state.nodes()
        sc = examples.spark.sparkContext
        parents, sides = np.nonzero(trunk["next"] == DEFERRED_SPLIT)
        if not len(parents):
            return trunk, None
        order = np.argsort(trunk["tree"][parents], kind="stable")
        seeds, sizes = (
            np.concatenate(arrays)[order] for arrays in zip(*state.buds, strict=True)
        )
        parents = parents[order]
        subtree_roots = np.zeros(len(order), NODE_DTYPE)
        trunk["next"][parents, sides[order]] = DEFERRED_SPLIT - np.arange(len(order))
        subtree_roots["tree"], subtree_roots["depth"] = (
            trunk["tree"][parents],
            trunk["depth"][parents] + 1,
        )
        rows_per_core = max(sizes.sum() / sc.defaultParallelism, ROWS_PER_BLOCK)
        bundle_ids = (sizes.cumsum() - sizes) // min(rows_per_core, config.bud_rows)
        bundle_offsets = np.append(
            np.unique(bundle_ids, return_index=True)[1], len(subtree_roots)
        )
        broadcast = sc.broadcast(
            (RoutingTable.of(trunk), bundle_offsets, subtree_roots, seeds)
        )

        def route_block(block: TrainingBlock) -> Iterator[pa.RecordBatch]:
            bins = config.cells.unpacked(block.packed_cells)
            fields = block.packed_cells, block.labels, block.weights
            for trees in iter_tree_batches(config.trees, bins.shape[1]):
                rows, start_nodes, *sample_counts = block.at_roots(config, trees)
                chunks = {
                    bundle: [
                        root_ids,
                        *(field.take(rows[selected], axis=-1) for field in fields),
                        *(narrowed(counts[selected]) for counts in sample_counts),
                    ]
                    for bundle, selected, root_ids in _route_to_bundles(
                        *broadcast.value[:2], start_nodes, bins, rows
                    )
                }
                yield _serialize_to_batch(chunks, "bundle", pa.int32())

        def train_bundle(chunks: pa.Table) -> pa.Table:
            bundle, (_, bundle_offsets, *root_arrays) = (
                chunks["bundle"][0].as_py(),
                broadcast.value,
            )
            bundle_arrays = (
                array[bundle_offsets[bundle] : bundle_offsets[bundle + 1]]
                for array in root_arrays
            )
            fields = map(
                np.hstack, zip(*_deserialize_chunks(chunks["piece"]), strict=True)
            )
            nodes = _grow_subtrees(
                EnsembleState.of_buds(config, *bundle_arrays), *fields
            )
            chunk_offsets = np.arange(0, len(nodes), _NODES_PER_CHUNK, dtype=np.int32)
            node_chunks = [
                chunk.tobytes() for chunk in np.split(nodes, chunk_offsets[1:])
            ]
            columns = [np.full_like(chunk_offsets, bundle), chunk_offsets, node_chunks]
            return pa.table(columns, ["bundle", "first", "nodes"])

        chunks_df = map_blocks(
            examples, config.data, [config], route_block, "bundle int, piece binary"
        )
        by_bundle = _repartition_and_group(chunks_df, "bundle", len(bundle_offsets) - 1)
        nodes_df = materialize(
            by_bundle.applyInArrow(train_bundle, "bundle int, first int, nodes binary")
        )
        return trunk, cls(nodes_df, bundle_offsets.tolist())

    def has_at_most(self, nodes: int) -> bool:
        """Return whether the node count is at most ``nodes``, assuming that every chunk is full."""
        return self.table.count() * _NODES_PER_CHUNK <= nodes

    def grafted(self, trunk: np.ndarray) -> np.ndarray:
        """Merge the trunk and all subtrees into one array on the driver. For small forests only."""
        chunks = self.table.toArrow()
        node_arrays = [trunk]
        roots = []
        offset = len(trunk)
        for bundle, num_roots in enumerate(np.diff(self.firsts)):
            bundle_chunks = chunks.filter(chunks["bundle"].to_numpy() == bundle)
            node_arrays.append(
                nodes := _apply_pruning_limits(
                    _assemble_nodes(bundle_chunks), self.limits
                )
            )
            nodes["next"] += (nodes["next"] >= 0) * offset
            roots.extend(range(offset, offset + num_roots))
            offset += len(nodes)
        nodes = np.concatenate(node_arrays)
        is_deferred = nodes["next"] <= DEFERRED_SPLIT
        nodes["next"][is_deferred] = np.array(roots)[
            DEFERRED_SPLIT - nodes["next"][is_deferred]
        ]
        return nodes

    def gains(self, trees: int, cells: int) -> np.ndarray:
        """Return the total split gain per bin across the first ``trees`` trees."""
        limits, gains = self.limits, np.zeros(cells)

        def sum_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for nodes in (
                _apply_pruning_limits(_assemble_nodes(batch), limits)
                for batch in batches
            ):
                splits = nodes[(nodes["gain"] > 0) & (nodes["tree"] < trees)]
                bin_gains = np.bincount(splits["high"], splits["gain"]).astype(float)
                yield pa.record_batch(
                    {
                        "cell": np.flatnonzero(bin_gains),
                        "gain": bin_gains[bin_gains > 0],
                    }
                )

        by_bin = self.table.mapInArrow(sum_gains, "cell bigint, gain double").groupBy(
            "cell"
        )
        for bin_id, gain in collect_summary(by_bin.sum("gain"), cells):
            gains[bin_id] = gain
        return gains

    def with_scores(
        self,
        df: DataFrame,
        output_col: str,
        cells: Cells,
        trunk: np.ndarray,
        variants: Sequence[tuple[np.ndarray, PruningLimits]],
        finalize: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add an array column with one score per variant (a pruned trunk and its pruning limits).

        ``finalize`` computes the scores from a block's binned features and its summed subtree leaf
        values, indexed by variant and row. Rows with identical bins are scored only once.
        """
        subtree_ids = np.arange(self.firsts[-1])
        variant_specs = [
            (np.isin(DEFERRED_SPLIT - subtree_ids, pruned["next"]), limits)
            for pruned, limits in variants
        ]
        broadcast = df.sparkSession.sparkContext.broadcast(
            (
                RoutingTable.of(trunk),
                np.array(self.firsts),
                get_nonempty_roots(trunk),
                variant_specs,
            )
        )

        def route_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            routes, bundle_offsets, roots, _ = broadcast.value
            for block in (record for batch in batches for record in batch.to_pylist()):
                packed_bins, size = pickle.loads(block["piece"]), block["size"]
                bins = cells.unpacked(packed_bins)
                for trees in iter_tree_batches(len(roots), size):
                    start_nodes, rows = np.repeat(roots[trees], size), np.tile(
                        np.arange(size), len(trees)
                    )
                    chunks = {
                        bundle: (
                            block["block"],
                            root_ids,
                            narrowed(row_ids),
                            packed_bins.take(row_ids, axis=1),
                        )
                        for bundle, selected, root_ids in _route_to_bundles(
                            routes, bundle_offsets, start_nodes, bins, rows
                        )
                        for row_ids in [rows[selected]]
                    }
                    yield _serialize_to_batch(chunks, "bundle", pa.int32())

        def score_bundle(queries: pa.Table, node_chunks: pa.Table) -> pa.Table:
            _, bundle_offsets, _, variant_specs = broadcast.value
            nodes = _assemble_nodes(node_chunks)
            offset = bundle_offsets[node_chunks["bundle"][0].as_py()]
            results = []
            variant_routes = [
                (RoutingTable.of(_apply_pruning_limits(nodes, limits)), mask[offset:])
                for mask, limits in variant_specs
            ]
            for block_id, root_ids, rows, packed_bins in _deserialize_chunks(
                queries["piece"]
            ):
                bins, (rows, inverse) = cells.unpacked(packed_bins), np.unique(
                    rows, return_inverse=True
                )
                totals = np.zeros((len(variant_routes), len(rows)))
                for total, (routes, is_reachable) in zip(
                    totals, variant_routes, strict=True
                ):
                    visits = np.flatnonzero(is_reachable[root_ids])
                    leaves = routes.exits(
                        root_ids[visits].astype(np.intp), bins, visits
                    )
                    total += np.bincount(
                        inverse[visits], routes.value[leaves], len(rows)
                    )
                results.append(
                    _serialize_to_batch(
                        {block_id: (rows, narrowed(totals))}, "block", pa.int64()
                    )
                )
            return pa.Table.from_batches(
                results or [_serialize_to_batch({}, "block", pa.int64())]
            )

        def aggregate_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(broadcast.value[-1]), ROWS_PER_BLOCK))
            for batch in batches:
                for size, chunk in zip(
                    batch["size"], _deserialize_chunks(batch["piece"]), strict=True
                ):
                    if size.is_valid:
                        packed_bins = chunk
                    else:
                        totals[:, chunk[0]] += chunk[1]
            scores = finalize(
                cells.unpacked(packed_bins), totals[:, : packed_bins.shape[1]]
            )
            offsets = np.arange(packed_bins.shape[1] + 1, dtype=np.int32) * len(scores)
            row_scores = pa.ListArray.from_arrays(offsets, scores.T.ravel())
            yield pa.record_batch(
                {_CELLS_KEY_COL: _to_binary_keys(packed_bins), "_scores": row_scores}
            )

        keyed_df, blocks_df = _build_distinct_key_blocks(df, cells)
        num_bundles = len(self.firsts) - 1
        num_visits = (blocks_df.agg(F.sum("size")).first()[0] or 1) * len(
            get_nonempty_roots(trunk)
        )
        # When scoring far more rows than the forest was trained on, replicate the bundles and
        # salt the rows across the replicas.
        num_replicas = math.ceil(num_visits / num_bundles / _VISITS_PER_COPY)
        queries = blocks_df.mapInArrow(route_blocks, "bundle int, piece binary")
        salted_dfs = (
            queries.withColumn("copy", F.pmod(F.xxhash64("piece"), num_replicas)),
            self.table.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            ),
        )
        salted_key = (F.col("bundle") * num_replicas + F.col("copy")).cast("int")
        queries, node_chunks = (
            _repartition_and_group(
                side.withColumn("tile", salted_key), "tile", num_bundles * num_replicas
            )
            for side in salted_dfs
        )
        partial_sums_df = queries.cogroup(node_chunks).applyInArrow(
            score_bundle, "block bigint, piece binary"
        )
        by_block = blocks_df.unionByName(
            partial_sums_df, allowMissingColumns=True
        ).groupBy("block")
        scores_df = materialize(
            by_block.applyInArrow(
                aggregate_scores, f"{_CELLS_KEY_COL} binary, _scores array<double>"
            )
        )
        # Force a sort-merge join: as Parquet, millions of scores look small enough to broadcast.
        scored_df = look_up(keyed_df, scores_df.hint("merge"), [_CELLS_KEY_COL])
        return scored_df.withColumn(output_col, F.col("_scores")).drop(
            _CELLS_KEY_COL, "_scores"
        )


def _build_distinct_key_blocks(
    df: DataFrame, cells: Cells
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` checkpointed with a join key of its bins, and the distinct keys in numbered blocks."""

    @F.arrow_udf("binary")
    def encode_bin_key(*columns: pa.Array) -> pa.Array:
        return _to_binary_keys(cells.packed(cells.of(columns)))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in rebatch_to_tables(batches, ROWS_PER_BLOCK):
            packed_bins = np.frombuffer(
                b"".join(keys[_CELLS_KEY_COL].to_pylist()), cells.packed_type
            )
            chunk = pickle.dumps(packed_bins.reshape(len(keys), -1).T.copy())
            yield pa.record_batch({"size": [len(keys)], "piece": [chunk]})

    keyed_df = checkpoint(df.withColumn(_CELLS_KEY_COL, encode_bin_key(*cells.columns)))
    blocks_df = (
        keyed_df.select(_CELLS_KEY_COL)
        .distinct()
        .sort(_CELLS_KEY_COL)
        .mapInArrow(pack_blocks, "size bigint, piece binary")
    )
    return keyed_df, checkpoint(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )


def _grow_subtrees(
    state: EnsembleState,
    nodes: np.ndarray,
    packed_bins: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    counts: np.ndarray,
    sample_counts: np.ndarray,
) -> np.ndarray:
    """Train subtrees on all rows that reach their roots, and return the root and split nodes."""
    config, num_roots = state.recipe, len(state.open)
    order, run_starts = find_equal_key_runs([nodes, *packed_bins])
    stats = [
        counts.astype(float),
        *(stat * sample_counts for stat in config.gradients(labels, weights)),
    ]
    stats = [np.add.reduceat(stat.take(order), run_starts) for stat in stats]
    bins = config.cells.unpacked(packed_bins.take(order[run_starts], axis=1))
    rows, nodes = np.arange(len(run_starts)), nodes.take(order[run_starts]).astype(
        np.intp
    )
    while len(state.open):
        best_splits = []
        if len(rows):
            active_stats = [stat.take(rows) for stat in stats]
            histogram = build_histogram(
                config, state.frontier, bins, rows, nodes, active_stats
            )
            feature_sample = config.feature_draw(state.frontier.lots)
            best_splits.append(
                find_best_splits(
                    histogram,
                    config.cells,
                    config.leaf_rows,
                    config.ridge,
                    feature_sample,
                )
            )
        state.split(best_splits)
        routes = RoutingTable.of(state.levels[-1].nodes)
        sides = routes.sides(nodes, bins, rows)
        nodes = routes.next.take(sides)
        # Rows with identical bins were merged above, so a child with one row cannot be split.
        active = np.flatnonzero((nodes >= 0) & (np.bincount(sides) > 1).take(sides))
        rows, nodes = rows.take(active), nodes.take(active)

    nodes = state.nodes()
    keep_mask = (nodes["gain"] > 0) | (np.arange(len(nodes)) < num_roots)
    new_ids = np.where(keep_mask, keep_mask.cumsum() - 1, -1)
    retry_ids = nodes["next"][:, 0]
    new_ids = np.where(keep_mask | (retry_ids < 0), new_ids, new_ids[retry_ids])
    nodes = nodes[keep_mask]
    nodes["next"] = np.where(nodes["next"] < 0, -1, new_ids[nodes["next"]])
    return nodes


def _route_to_bundles(
    trunk: RoutingTable,
    firsts: np.ndarray,
    start_nodes: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route rows through the trunk and group them by the bundle they reach.

    Yields the bundle ID, the matching indices into ``rows``, and the index of each row's subtree
    root within the bundle.
    """
    subtree_ids = DEFERRED_SPLIT - trunk.next.take(
        trunk.exits(start_nodes, cells, rows)
    )
    order = np.argsort(narrowed(subtree_ids + 1), kind="stable")
    subtree_ids = subtree_ids.take(order)
    bounds = np.searchsorted(subtree_ids, firsts)
    for bundle in np.flatnonzero(np.diff(bounds)).tolist():
        bundle_slice = slice(bounds[bundle], bounds[bundle + 1])
        yield bundle, order[bundle_slice], narrowed(
            subtree_ids[bundle_slice] - firsts[bundle]
        )


def _repartition_and_group(df: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Repartition and group by the integer ID column ``number``, with a few groups per task.

    The groups are small but compute-heavy, so size in bytes is a poor basis for partitioning.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_groups, num_cores * math.ceil(num_groups / num_cores / _GROUPS_PER_TASK)
    )
    return df.repartitionById(num_partitions, number).groupBy(number)


def _serialize_to_batch(
    chunks: dict[int, Sequence], key: str, kind: pa.DataType
) -> pa.RecordBatch:
    serialized = pa.array(map(pickle.dumps, chunks.values()), pa.binary())
    return pa.record_batch({key: pa.array(list(chunks), kind), "piece": serialized})


def _deserialize_chunks(chunks: pa.Array | pa.ChunkedArray) -> Iterator:
    return (pickle.loads(chunk.as_buffer()) for chunk in chunks)


def _to_binary_keys(packed_bins: np.ndarray) -> pa.Array:
    key_type = pa.binary(len(packed_bins) * packed_bins.itemsize)
    buffer = pa.py_buffer(packed_bins.T.tobytes())
    return pa.Array.from_buffers(key_type, packed_bins.shape[1], [None, buffer]).cast(
        pa.binary()
    )


def _assemble_nodes(chunks: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        bytearray().join(chunks.sort_by("first")["nodes"].to_pylist()), NODE_DTYPE
    )


def _apply_pruning_limits(nodes: np.ndarray, limits: PruningLimits) -> np.ndarray:
    for max_depth, min_split_rows in limits:
        nodes = prune_nodes(nodes, max_depth, min_split_rows)
    return nodes
