"""Test that counting bulk orders by item class exactly matches naive pairwise co-occurrence counts."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, assert_same_rows, read_rows, write_sales
from tillworks.operators import baskets, joins
from tillworks.operators.baskets import compute_item_cooccurrence
from tillworks.plans.baskets_sql import ITEM_COOCCURRENCE
from tillworks.sources.schemas import SALES
from tillworks.sources.tables import read_sales


@pytest.mark.parametrize("bulk_order_items", [0, 7])
def test_cooccurrence_is_independent_of_bulk_threshold(spark, small, bulk_order_items):
    result_df = compute_item_cooccurrence(
        read_sales(spark, small), bulk_order_items=bulk_order_items
    )
    assert_matches_sql(result_df, ITEM_COOCCURRENCE, small)


def test_full_catalogue_order_avoids_pair_explosion(spark):
    bulk_order_df = spark.range(30_000).selectExpr(
        "1L AS orderid", "lpad(id, 5, '0') AS itemcode"
    )
    small_order_df = bulk_order_df.where("itemcode >= '29998'").selectExpr(
        "2L", "itemcode"
    )
    result_df = compute_item_cooccurrence(
        bulk_order_df.union(small_order_df), k=3
    ).where("itemcode = '29999'")
    assert sorted(result_df.drop("itemcode").collect()) == [
        (1, "29998", 2),
        (2, "29999", 2),
        (3, "00000", 1),
    ]


def test_full_catalogue_order_does_not_skew_pair_partitions(
    spark, small, tmp_path, shuffled_joins, monkeypatch
):
    lines = [
        {name: row[name] for name in ("orderid", "itemcode")}
        for row in read_rows(small, SALES)
    ]
    bulk_order_lines = [
        {"orderid": -1, "itemcode": code}
        for code in {line["itemcode"] for line in lines}
    ]
    data_dir = write_sales(tmp_path, lines + bulk_order_lines)
    joined_dfs = []

    def spy_look_up(*args):
        joined_dfs.append(joins.look_up(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(baskets, "look_up", spy_look_up)
    assert_matches_sql(
        compute_item_cooccurrence(read_sales(spark, data_dir)),
        ITEM_COOCCURRENCE,
        data_dir,
    )
    (pairs_df,) = joined_dfs
    partition_counts = [
        row[1]
        for row in pairs_df.groupBy(F.spark_partition_id())
        .agg(F.count("bulk"))
        .collect()
    ]
    assert max(partition_counts) < sum(partition_counts) / 3


@pytest.fixture
def odd_orders(tmp_path):
    """Write small and large orders with duplicate and null items, plus lines with a null order ID."""
    items_by_order = {
        1: ["b", "a", "b"],
        2: ["a", "", None, None, None],
        3: ["a", "c"] * 50,
        4: ["a", "b", "c", "d", "d"],
        5: [None],
        None: ["a", "b", "c", "e"],
    }
    lines = [
        {"orderid": order_id, "itemcode": code}
        for order_id in items_by_order
        for code in items_by_order[order_id]
    ]
    return write_sales(tmp_path, lines)


@pytest.mark.parametrize(
    "bulk_order_items, broadcast_limit", [(3, 0), (3, 9), (4, 9), (100, 9)]
)
def test_ignores_duplicates_and_nulls_for_any_order_size(
    spark, odd_orders, monkeypatch, bulk_order_items, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    result_df = compute_item_cooccurrence(
        read_sales(spark, odd_orders), bulk_order_items=bulk_order_items
    )
    assert_matches_sql(result_df, ITEM_COOCCURRENCE, odd_orders)


def test_materializes_only_large_orders_and_deduplicates_before_bulk_check(
    spark, odd_orders, monkeypatch
):
    original_materialize = baskets.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(baskets, "materialize", spy_materialize)
    compute_item_cooccurrence(read_sales(spark, odd_orders), bulk_order_items=4)
    (items_df,) = materialized_dfs
    assert_same_rows(
        items_df.collect(), [(3, "a"), (3, "c"), *((4, code) for code in "abcd")]
    )


def test_empty_input_produces_no_cooccurrences(spark, empty):
    assert compute_item_cooccurrence(read_sales(spark, empty)).collect() == []
