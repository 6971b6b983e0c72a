"""Tests that salted joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillworks.operators import joins

pytestmark = pytest.mark.usefixtures("shuffled_joins")


@pytest.fixture
def skewed(spark):
    """Skewed DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(3000).selectExpr("id AS line", key_expr)


@pytest.fixture
def even(spark):
    return spark.range(-500, 1500).selectExpr("-id AS payload", "id div 2 AS key")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_matches_plain_join_and_balances_partitions(
    skewed, even, how, hot_side
):
    left_df, right_df = (skewed, even) if hot_side == "left" else (even, skewed)
    joined_df = joins.join_with_skew_handling(left_df, right_df, ["key"], how)
    expected = left_df.join(right_df, "key", how).collect()
    assert_same_rows(joined_df.collect(), expected)
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < len(expected) / 3


@pytest.mark.parametrize("keep", [True, False])
@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_filter_by_keys_with_and_without_broadcast(
    skewed, even, monkeypatch, keep, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    filtered_df = joins.filter_by_keys(skewed, even.select("key").distinct(), keep)
    has_match = F.coalesce(F.col("key") < 750, F.lit(False))
    assert_same_rows(filtered_df.collect(), skewed.where(has_match == keep).collect())


def test_salts_hot_key_in_first_column_of_single_partition_input(skewed, even):
    hot_key_df = skewed.select("key", "line").where("key = 7").coalesce(1)
    joined_df = joins.look_up(
        hot_key_df, even.dropDuplicates(["key"]), ["key"], "inner"
    )
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 4
