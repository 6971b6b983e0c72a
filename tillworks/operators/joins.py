"""Skew-resistant joins for data where one key, possibly null, holds a large share of the rows.

Spark's adaptive query execution (AQE) only splits partitions of hundreds of megabytes, only on the
preserved side of an outer join, and not if doing so would add a shuffle to the next step.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tillworks.functions.numeric import array_literal
from tillworks.runtime import (
    checkpoint,
    collect_summary,
    map_concurrently,
    get_shuffle_partitions,
)

MAX_BROADCAST_KEYS = 1_000_000

_FEWEST_ROWS_PER_PART = 200
_MAX_BUCKETS = 1 << 16
_WORDS_PER_MASK = 16


def filter_by_keys(df: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys``, or anti-join if ``keep`` is False."""
    how = "left_semi" if keep else "left_anti"
    return join_lookup_table(df, keys, keys.columns, how).select(df.columns)


def with_key_match_flag(
    scan_df: DataFrame, keys: DataFrame, output_col: str
) -> DataFrame:
    """Flag the rows of a direct Parquet scan whose key is among the distinct ``keys``.

    If there are too many keys to broadcast, only each row's key and file position are shuffled.
    Matches are joined back as bitmasks with one bit per row, to avoid shuffling the full rows.
    """
    join_keys = keys.columns
    if keys.count() <= MAX_BROADCAST_KEYS:
        flagged_df = scan_df.join(
            F.broadcast(keys.withColumn(output_col, F.lit(True))), join_keys, "left"
        )
        return flagged_df.select(
            *scan_df.columns, F.isnotnull(output_col).alias(output_col)
        )
    indexed_df = scan_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        f"_metadata.row_index div {64 * _WORDS_PER_MASK} AS _run",
        f"int(_metadata.row_index % {64 * _WORDS_PER_MASK}) AS _bit",
    )
    block_keys = ["_file", "_run"]
    matched_df = look_up(
        indexed_df.select(*join_keys, *block_keys, "_bit"), keys, join_keys, "left_semi"
    )
    mask_words = (
        F.expr(f"bit_or(if(_bit div 64 = {word}, shiftleft(1L, _bit % 64), 0L))")
        for word in range(_WORDS_PER_MASK)
    )
    bitmasks = checkpoint(
        matched_df.groupBy(block_keys).agg(F.array(*mask_words).alias("_mask"))
    )
    is_bit_set = F.expr("bit_get(_mask[int(_bit div 64)], _bit % 64) <=> 1")
    return join_lookup_table(indexed_df, bitmasks, block_keys).select(
        *scan_df.columns, is_bit_set.alias(output_col)
    )


def join_lookup_table(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join ``table`` if it is small, otherwise fall back to ``look_up``.

    ``table`` should be narrow and cheap to count.
    """
    if table.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(table), list(on), how)
    return look_up(df, table, on, how)


def look_up(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a table with one row per key, salting hot keys and replicating their lookup rows."""
    return _salted_join(df, table, on, how, _compute_salt_counts(df, on), None)


@dataclass(frozen=True)
class Counted:
    """A DataFrame with precomputed salt counts, so repeated joins measure its skew only once."""

    frame: DataFrame
    parts: list[int] | None

    @classmethod
    def by(cls, df: "DataFrame | Counted", on: Sequence[str]) -> "Counted":
        return df if isinstance(df, cls) else cls(df, _compute_salt_counts(df, on))


def join_with_skew_handling(
    left: DataFrame,
    right: DataFrame | Counted,
    on: Sequence[str],
    how: Literal["inner", "left"],
) -> DataFrame:
    """Join two DataFrames, either of which may have skewed join keys."""
    sides = map_concurrently(
        left.sparkSession, lambda side: Counted.by(side, on), [left, right]
    )
    right, (left_salt_counts, right_salt_counts) = sides[1].frame, (
        side.parts for side in sides
    )
    if how == "inner" or right_salt_counts is None:
        return _salted_join(left, right, on, how, left_salt_counts, right_salt_counts)
    # Left rows are replicated for every right-side salt, so unmatched rows need their own anti join.
    matched_df = _salted_join(
        left, right, on, "inner", left_salt_counts, right_salt_counts
    )
    unmatched_df = _salted_join(
        left, right.select(*on).distinct(), on, "left_anti", left_salt_counts, None
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _hash_bucket(on: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*on), num_buckets).cast("int")


def _compute_salt_counts(df: DataFrame, on: Sequence[str]) -> list[int] | None:
    """Return the number of salts for each hash bucket of join keys, or None if no key is hot.

    Counting per bucket instead of per key reads only the key columns and shuffles very little data.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = min(32 * num_partitions, _MAX_BUCKETS)
    bucket_sizes = dict(
        collect_summary(df.groupBy(_hash_bucket(on, num_buckets)).count())
    )
    rows_per_salt = max(
        8 * sum(bucket_sizes.values()) / num_buckets, _FEWEST_ROWS_PER_PART
    )
    salt_counts = [
        math.ceil(bucket_sizes.get(bucket, 1) / rows_per_salt)
        for bucket in range(num_buckets)
    ]
    return salt_counts if max(salt_counts) > 1 else None


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_salt_counts: list[int] | None,
    right_salt_counts: list[int] | None,
) -> DataFrame:
    salt_cols = []
    if left_salt_counts:
        salt_cols.append("_left_part")
        left, right = _add_salt(left, right, on, left_salt_counts, salt_cols[-1])
    if right_salt_counts:
        salt_cols.append("_right_part")
        right, left = _add_salt(right, left, on, right_salt_counts, salt_cols[-1])
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def _add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    salt_counts: list[int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each skewed-side row and replicate the other side for all bucket salts.

    The salt is a hash of the row's partition ID and its first three atomic non-key columns. This
    also spreads identical rows and, unlike a random salt, is deterministic when a task is retried.
    """
    atomic_cols = (
        field.name
        for field in skewed_df.schema
        if isinstance(field.dataType, AtomicType)
    )
    row_hash = F.hash(
        F.spark_partition_id(), *[name for name in atomic_cols if name not in on][:3]
    )
    num_salts = array_literal(salt_counts, "int")[_hash_bucket(on, len(salt_counts))]
    return (
        skewed_df.withColumn(salt_col, F.pmod(row_hash, num_salts)),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )
