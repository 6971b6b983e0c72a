"""Exact-size random samples, train/test splits and cross-validation folds.

Rows are ordered by a seeded hash of their key and split at exact ranks. Only the hashes at the
split boundaries are collected; rows are then assigned by comparison, without a sort or a shuffle.
The result depends only on the keys, not on partitioning or task retries.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import sum_columns, indicator, matches_group
from tillworks.operators.quantiles import GroupKey, compute_order_statistics
from tillworks.operators.ranking import with_running_totals

SEED = 42

SplitSizesFn = Callable[[dict[GroupKey, int]], dict[GroupKey, list[int]]]


def random_sort_key(key_col: str, salt: str, seed: int = SEED) -> Column:
    """Hash the key into a pseudo-random sort key. Distinct bigint keys never collide."""
    return F.xxhash64(F.lit(seed), F.lit(salt), key_col)


def assign_split_index(
    df: DataFrame,
    sort_key: Column,
    split_sizes_fn: SplitSizesFn,
    strata: Sequence[str] = (),
) -> Column:
    """Return each row's zero-based split index within its stratum, ordered by ``sort_key``.

    ``sort_key`` must be numeric and have no ties. ``split_sizes_fn`` takes the row count of every
    stratum and returns the sizes of its splits.
    """

    def get_boundary_ranks(counts: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        return {
            stratum: [end - 1 for end in accumulate(split_sizes[:-1])]
            for stratum, split_sizes in split_sizes_fn(counts).items()
        }

    def get_valid_ranks(counts: dict[GroupKey, int]) -> dict[GroupKey, set[int]]:
        return {
            stratum: set(ranks) - {-1}
            for stratum, ranks in get_boundary_ranks(counts).items()
        }

    bounds = compute_order_statistics(
        df.select(*strata, sort_key.alias("value")), strata, get_valid_ranks
    )
    split_index = F.when(F.lit(False), 0)
    for stratum, ranks in get_boundary_ranks(bounds.sizes).items():
        above_bounds = (
            indicator(sort_key > bounds.values[stratum, rank]) if rank >= 0 else 1
            for rank in ranks
        )
        split_index = split_index.when(
            matches_group(strata, stratum), sum_columns(above_bounds)
        )
    return split_index


def is_sampled(
    df: DataFrame, key_col: str, sample_size: int, seed: int = SEED
) -> Column:
    """Flag exactly ``sample_size`` of the distinct keys, or all of them if there are fewer."""

    def get_split_sizes(counts: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        return {
            group: [min(sample_size, count), max(count - sample_size, 0)]
            for group, count in counts.items()
        }

    return (
        assign_split_index(
            df, random_sort_key(key_col, "sample", seed), get_split_sizes
        )
        == 0
    )


def with_holdout(
    df: DataFrame,
    key_col: str,
    test_fraction: float,
    stratify: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: "test" for exactly ``test_fraction`` of the rows, rounded up, else "train".

    With ``stratify``, each stratum is within one row of its proportional share of the test set.
    """
    if not 0 < test_fraction < 1:
        raise ValueError("test_share must lie between 0 and 1")

    def get_split_sizes(counts: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        total_rows = sum(counts.values())
        test_rows = math.ceil(Fraction(str(test_fraction)) * total_rows)
        split_sizes, offset = {}, 0
        for stratum, count in sorted(counts.items(), key=repr):
            test_count = (
                test_rows * (offset + count) // total_rows
                - test_rows * offset // total_rows
            )
            split_sizes[stratum] = [test_count, count - test_count]
            offset += count
        return split_sizes

    strata = [stratify] if stratify else []
    split_index = assign_split_index(
        df, random_sort_key(key_col, "holdout", seed), get_split_sizes, strata
    )
    return df.withColumn("split", F.when(split_index == 0, "test").otherwise("train"))


def with_stratified_folds(
    df: DataFrame, key_col: str, stratify: str, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a random ``fold``. Fold sizes differ by at most one, overall and within each stratum."""

    def get_fold_sizes(counts: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        # Size the folds round-robin, with each stratum resuming where the previous one stopped.
        fold_sizes, offset = {}, 0
        for stratum, count in sorted(counts.items(), key=repr):
            starts = ((fold - offset) % num_folds for fold in range(num_folds))
            fold_sizes[stratum] = [
                len(range(start, count, num_folds)) for start in starts
            ]
            offset += count
        return fold_sizes

    sort_key = random_sort_key(key_col, "folds", seed)
    return df.withColumn(
        "fold", assign_split_index(df, sort_key, get_fold_sizes, [stratify])
    )


def with_ordered_folds(
    df: DataFrame, key_col: str, stratify: str, num_folds: int
) -> DataFrame:
    """Add ``fold`` in key order: the i-th of a stratum's n keys gets ``num_folds * i // n``."""

    def get_fold_sizes(counts: dict[GroupKey, int]) -> dict[GroupKey, list[int]]:
        def fold_start(fold: int, count: int) -> int:
            return math.ceil(Fraction(fold * count, num_folds))

        return {
            stratum: [
                fold_start(fold + 1, count) - fold_start(fold, count)
                for fold in range(num_folds)
            ]
            for stratum, count in counts.items()
        }

    return df.withColumn(
        "fold", assign_split_index(df, F.col(key_col), get_fold_sizes, [stratify])
    )


def with_group_split(
    groups: DataFrame,
    key_col: str,
    size_col: str,
    test_fraction: float,
    num_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Hold out whole groups and assign the rest to folds balanced by total ``size_col``.

    Expects one row per group. Round-robin assignment in descending size order keeps any two folds
    within one group's size of each other. Test groups have a null fold.
    """
    order_by = [F.desc(size_col), random_sort_key(key_col, "folds", seed)]
    ranked_df = with_running_totals(
        with_holdout(groups, key_col, test_fraction, seed=seed), order_by, by=["split"]
    )
    fold = F.when(is_train(), (F.col("position") - 1) % num_folds).cast("int")
    return ranked_df.withColumn("fold", fold).drop("position")


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"
