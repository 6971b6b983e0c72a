"""Row numbers, running totals and top-k selection without moving a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null
from tillworks.runtime import checkpoint


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group with their 1-based ``position``.

    Each task keeps only its local top rows before the shuffle, so large groups are safe.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Mapping[str, str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` in its group and a running total per ``sum_cols`` entry.

    ``sum_cols`` maps output names to input columns. ``order_by`` must have no ties within a group.
    Rows are range-partitioned evenly regardless of group skew; each partition is summed locally and
    then offset by the totals of the preceding partitions. Range boundaries are sampled, so a
    checkpoint keeps the partitioning stable.
    """
    sum_inputs = {
        "position": F.lit(1),
        **{name: F.col(column) for name, column in (sum_cols or {}).items()},
    }
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    num_partitions = max(partitioned_df.rdd.getNumPartitions(), 1)
    partition_window = Window.partitionBy("_range", *by).orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    local_sums_df = partitioned_df.repartitionById(
        num_partitions, "_range"
    ).withColumns(
        {name: F.sum(expr).over(cumulative_window) for name, expr in sum_inputs.items()}
    )
    if num_partitions == 1:
        return local_sums_df.drop("_range")

    totals = (F.sum(expr).alias(name) for name, expr in sum_inputs.items())
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_inputs)
    )
    # A struct join key keeps the join null-safe when a grouping column is null.
    join_key = F.struct("_range", *by).alias("_run")
    offsets = (
        partitioned_df.groupBy("_range", *by)
        .agg(*totals)
        .select(join_key, preceding_totals.alias("_before"))
    )
    # Only a group continuing from an earlier partition has an offset: at most one row per partition.
    offsets = F.broadcast(offsets.where(F.isnotnull("_before.position")))
    return (
        local_sums_df.select("*", join_key)
        .join(offsets, "_run", "left")
        .withColumns(
            {name: F.col(name) + zero_if_null(f"_before.{name}") for name in sum_inputs}
        )
        .drop("_range", "_run", "_before")
    )
