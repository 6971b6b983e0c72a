"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import look_up
from tillworks.runtime import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` of the ``left``-``right`` edges to ``root``, the smallest node in its component.

    Root nodes get no row of their own. No step increases the edge count or collects a node's
    neighbours, every step is materialized, and the number of steps grows only with the logarithm of
    the longest path.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    current_edges = materializer(
        edges.select(*endpoints).where(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = materializer(
            _large_star(materializer(_small_star(current_edges)))
        )
    return current_edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = look_up(edges, _min_neighbours(edges), ["node"], "inner")
    return edges_with_min.select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    edges_with_min = look_up(edges, min_neighbours, ["root"])
    return edges_with_min.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("links")
    )
    return not node_stats.where((F.col("has_root") == 1) & (F.col("links") > 1)).count()
