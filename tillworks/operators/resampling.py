"""Downsampling and upsampling: order-level samples and bootstrap resamples."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null, total
from tillworks.operators.joins import look_up
from tillworks.operators.ranking import with_running_totals
from tillworks.operators.splitting import SEED, is_sampled, random_sort_key
from tillworks.runtime import checkpoint, materialize

_DRAWS_PER_TASK = 2_000_000


def sample_orders(
    details: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    size: int,
    seed: int = SEED,
) -> DataFrame:
    """Flag ``size`` distinct orders as ``chosen`` and count each order's rows in each export."""
    customer_counts = customers.groupBy("userid").agg(
        F.count("*").alias("customer_rows")
    )
    detail_counts = details.groupBy("orderid").agg(F.count("*").alias("detail_rows"))
    row_counts = checkpoint(
        look_up(
            orders.groupBy("orderid", "userid").count(), customer_counts, ["userid"]
        )
        .groupBy("orderid")
        .agg(
            F.sum("count").alias("order_rows"),
            total("customer_rows").alias("customer_rows"),
        )
        .join(detail_counts, "orderid", "left")
    )
    return row_counts.select(
        "orderid",
        is_sampled(row_counts, "orderid", size, seed).alias("chosen"),
        "order_rows",
        zero_if_null("detail_rows").alias("detail_rows"),
        "customer_rows",
    )


def bootstrap(df: DataFrame, key_col: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly with replacement, numbered by ``draw_no``.

    ``key_col`` must be unique. Each draw selects a row number. At most ``size`` distinct numbers
    can be drawn, so a larger table is first downsampled to ``size`` random rows, and each number is
    mapped to the row at the position of its first draw. Only those rows are shuffled.
    """
    spark, row_count = df.sparkSession, df.count()
    num_partitions = max(size // _DRAWS_PER_TASK, spark.sparkContext.defaultParallelism)
    row_number = F.pmod(random_sort_key("draw_no", "draw", seed), max(row_count, 1)) + 1
    draws = (
        spark.range(1, size + 1, 1, num_partitions)
        .toDF("draw_no")
        .withColumn("position", row_number)
    )
    keys_df = df.select(key_col)
    if row_count > size:
        is_candidate = is_sampled(keys_df, key_col, size, seed)
        df = df.where(is_candidate)
        keys_df = keys_df.where(is_candidate)
        draws = draws.withColumn(
            "position", F.min("draw_no").over(Window.partitionBy("position"))
        )
    indexed_keys_df = with_running_totals(
        keys_df, [random_sort_key(key_col, "pool", seed)]
    )
    return (
        draws.join(indexed_keys_df, "position")
        .join(df, key_col)
        .drop(key_col, "position")
    )


def add_gaussian_noise(
    sample_df: DataFrame,
    source_df: DataFrame,
    measures: Sequence[str],
    noise_scale: float,
    seed: int = SEED,
) -> DataFrame:
    """Add Gaussian noise to each measure of a bootstrap sample.

    The noise is scaled by ``noise_scale`` times the measure's standard deviation. Measures that are
    never negative in ``source_df`` are clipped at 0. The noise is derived from a hash of
    ``draw_no``, so it is deterministic across task retries.
    """
    sample_df = materialize(
        sample_df.withColumns({name: F.col(name).cast("double") for name in measures})
    )
    stddevs = sample_df.agg(
        *(zero_if_null(F.stddev_samp(name)) for name in measures)
    ).first()
    min_values = source_df.agg(
        *(zero_if_null(F.min(name)) for name in measures)
    ).first()

    def add_noise(name: str, stddev: float, min_value: float) -> Column:
        value = F.col(name) + noise_scale * stddev * _standard_normal(
            "draw_no", name, seed
        )
        return (
            value
            if min_value < 0
            else F.when(F.isnotnull(name), F.greatest(value, F.lit(0.0)))
        )

    noisy_cols = map(add_noise, measures, stddevs, min_values)
    return sample_df.withColumns(dict(zip(measures, noisy_cols, strict=True)))


def _standard_normal(key_col: str, salt: str, seed: int) -> Column:
    """Generate a standard normal value by applying the Box-Muller transform to two key hashes."""
    u1, u2 = (
        (
            F.shiftrightunsigned(
                random_sort_key(key_col, f"{salt} {component}", seed), 12
            )
            + 0.5
        )
        / 2**52
        for component in ("radius", "angle")
    )
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
