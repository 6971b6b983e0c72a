"""Tests for exact quantiles, running totals, and holdout and cross-validation splits."""

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_pandas
from tillworks.operators import splitting
from tillworks.operators.quantiles import (
    compute_order_statistics,
    compute_quantile,
    compute_quantiles,
)
from tillworks.operators.ranking import with_running_totals
from tillworks.runtime import create_summary_df


def test_quantiles_match_numpy_on_clustered_tied_and_extreme_values(spark):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.standard_cauchy(5000) * 1e6,
        "crowded": np.r_[1e9 + rng.random(5000) * 1e-3, 1e9 + 1e6],
        "mostly one value": np.r_[np.zeros(2000), rng.normal(size=3000)],
        "extremes": np.array([-1e300, -1e-300, 0.0, 1e-300, 2e-300, 3e-300, 1e300]),
        None: np.array([7.0]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_summary_df(spark, [*rows, ("no value", None)], "name string, x double")
    probabilities = [0, 0.25, 0.5, 0.75, 0.99, 1]
    assert compute_quantiles(df, ["x"], probabilities, by=["name"]) == {
        ("x", name): pytest.approx(np.quantile(values, probabilities), rel=1e-13, abs=0)
        for name, values in groups.items()
    }


def test_decimal_quantiles_are_exact(spark):
    values = [
        Decimal("99999999999999.0001") + Decimal(step).scaleb(-4) for step in range(4)
    ]
    df = create_summary_df(spark, zip(values), "x decimal(18,4)")
    assert compute_quantile(df, "x", 0.5) == Decimal("99999999999999.00025")
    assert compute_quantile(df.limit(0), "x", 0.5) is None


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), *range(2**63 - 50, 2**63)]
    df = create_summary_df(spark, zip(values), "value bigint")
    order_stats = compute_order_statistics(df, (), lambda sizes: {(): [0, 7, 30]})
    assert order_stats.values == {((), rank): values[rank] for rank in (0, 7, 30)}


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_functions(spark, many_partitions, by):
    rng = random.Random(5)
    teams = ["hot"] * 5 + ["a", None]
    rows = [(n, rng.choice(teams), rng.randint(-3, 3)) for n in range(900)]
    df = create_summary_df(spark, rows, "id int, team string, x int")
    order_by = [F.desc("x"), F.asc("id")]
    window = Window.partitionBy(*by).orderBy(order_by)
    expected_df = df.select("*", F.row_number().over(window), F.sum("x").over(window))
    actual_df = with_running_totals(df, order_by, {"sum": "x"}, by)
    assert_same_rows(actual_df.collect(), expected_df.collect())
    partition_counts = (
        actual_df.groupBy(F.spark_partition_id()).agg(F.count("position")).collect()
    )
    assert max(count for _, count in partition_counts) < len(rows) / 5


@pytest.fixture
def labelled(spark):
    return spark.range(1003).withColumn("label", (F.col("id") % 7 == 0).cast("int"))


def test_holdout_has_exact_sizes_and_is_independent_of_partitioning(labelled):
    split_pdf = to_pandas(splitting.with_holdout(labelled, "id", 0.3, stratify="label"))
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(0.3 * 1003)
    assert abs(test_pdf.label.sum() - len(test_pdf) * split_pdf.label.mean()) < 1
    assert abs(test_pdf.id.mean() - split_pdf.id.mean()) < 50
    repartitioned_df = splitting.with_holdout(
        labelled.repartition(5), "id", 0.3, stratify="label"
    )
    assert set(to_pandas(repartitioned_df.where(splitting.is_test())).id) == set(
        test_pdf.id
    )
    reseeded_df = splitting.with_holdout(labelled, "id", 0.3, stratify="label", seed=1)
    assert set(to_pandas(reseeded_df.where(splitting.is_test())).id) != set(test_pdf.id)


@pytest.mark.parametrize(("rows", "held_out"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_holdout_size_rounds_up_exactly(spark, rows, held_out):
    split_df = splitting.with_holdout(spark.range(rows), "id", 0.2)
    assert split_df.where(splitting.is_test()).count() == held_out


@pytest.mark.parametrize("rows", [3, 1003])
def test_stratified_folds_are_balanced_overall_and_per_label(labelled, rows):
    input_df = labelled.where(F.col("id") < rows)
    folds_pdf = to_pandas(splitting.with_stratified_folds(input_df, "id", "label"))
    for subset in (
        folds_pdf,
        folds_pdf[folds_pdf.label == 0],
        folds_pdf[folds_pdf.label == 1],
    ):
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1


def test_ordered_folds_are_assigned_in_key_order(labelled):
    folds_pdf = to_pandas(
        splitting.with_ordered_folds(labelled, "id", "label", 3)
    ).sort_values("id")
    for _, stratum in folds_pdf.groupby("label"):
        assert list(stratum.fold) == [
            3 * index // len(stratum) for index in range(len(stratum))
        ]


def test_group_fold_sizes_differ_by_at_most_largest_group(spark, many_partitions):
    groups_df = spark.range(1, 201).withColumn(
        "size", (600 / F.col("id")).cast("bigint")
    )
    split_pdf = to_pandas(splitting.with_group_split(groups_df, "id", "size", 0.2))
    train_pdf = split_pdf[split_pdf.split == "train"]
    assert Counter(split_pdf.split) == {"train": 160, "test": 40}
    assert list(split_pdf.fold.isna()) == list(split_pdf.split == "test")
    assert np.ptp(train_pdf.groupby("fold")["size"].sum()) <= train_pdf["size"].max()
