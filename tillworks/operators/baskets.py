"""Market basket analysis: item frequency, co-occurrence and association rules for cross-selling.

A basket is the set of product codes in one order. Baskets of all sizes are included.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import zero_if_null
from tillworks.operators.joins import (
    join_lookup_table,
    filter_by_keys,
    join_with_skew_handling,
    look_up,
)
from tillworks.operators.ranking import top_k
from tillworks.runtime import (
    checkpoint,
    collect_summary,
    materialize,
    get_shuffle_partitions,
    create_summary_df,
)

# Minimum support (fraction of orders) for a frequent itemset, and minimum lift for a rule.
MIN_SUPPORT = 0.01
MIN_LIFT = 1.2
# Orders with more products than this are counted per product equivalence class, not per product.
BULK_ORDER_THRESHOLD = 256

_NUM_SALTS = 32
_ITEMSET_SCHEMA = "items array<string>, freq bigint"


def get_order_items(sales: DataFrame) -> DataFrame:
    """Return each order's distinct product codes, one per row."""
    return sales.select("orderid", "itemcode").dropna().distinct()


def build_baskets(order_items: DataFrame) -> DataFrame:
    """Collect ``get_order_items`` rows into a sorted array per order, bounded by catalogue size."""
    return order_items.groupBy("orderid").agg(
        F.sort_array(F.collect_list("itemcode")).alias("items")
    )


def item_frequency(sales: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by order count."""
    item_counts = _count_orders_by(get_order_items(sales), "itemcode")
    top_items = top_k(item_counts, k, [F.desc("order_count"), F.asc("itemcode")])
    return top_items.select("position", "itemcode", "order_count")


def mine_frequent_itemsets(
    sales: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find all itemsets with a support of at least ``min_support``, using parallel FP-growth.

    Infrequent products are dropped before baskets are collected, which also bounds the basket size
    of very large orders. ``all_orders`` holds the total order count on every row.
    """
    lines = sales.dropna(subset="orderid")
    total_orders = lines.select("orderid").distinct().count()
    min_count = max(math.ceil(Fraction(str(min_support)) * total_orders), 1)
    item_counts = _count_orders_by(get_order_items(lines), "itemcode").where(
        F.col("order_count") >= min_count
    )
    # Safe to collect: at most (mean basket size / min_support) items, regardless of order count.
    frequent_items = [row.itemcode for row in collect_summary(item_counts)]
    if frequent_items:
        frequent_item_expr = F.when(
            F.col("itemcode").isin(frequent_items), F.col("itemcode")
        )
        baskets = lines.groupBy("orderid").agg(
            F.collect_set(frequent_item_expr).alias("items")
        )
        # Subtract half an order so that floating-point error cannot shift the threshold.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / total_orders)
        fp_growth.setNumPartitions(get_shuffle_partitions(sales.sparkSession))
        itemsets = fp_growth.fit(checkpoint(baskets.select("items"))).freqItemsets
    else:
        itemsets = create_summary_df(sales.sparkSession, [], _ITEMSET_SCHEMA)
    return itemsets.select(
        F.sort_array("items").alias("itemset"),
        F.array_size("items").alias("item_count"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / total_orders).alias("support"),
        F.lit(total_orders).cast("bigint").alias("all_orders"),
    )


def generate_association_rules(
    itemsets: DataFrame, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return every antecedent/consequent split of a frequent itemset with lift >= ``min_lift``.

    Spark's built-in association rules only support single-item consequents.
    """
    itemsets = checkpoint(itemsets)

    def filter_items_by_bit(bit: int) -> Column:
        return F.filter("itemset", lambda _, index: F.bit_get("division", index) == bit)

    def select_counts_as(name: str) -> DataFrame:
        return itemsets.selectExpr(f"itemset AS {name}", f"order_count AS {name}_count")

    joint_count = F.col("order_count")
    total_orders = F.col("all_orders")
    lhs_count = F.col("antecedent_count")
    rhs_count = F.col("consequent_count")
    lift_threshold = Fraction(str(min_lift))
    meets_min_lift = (
        joint_count.cast("decimal(20,0)") * total_orders * lift_threshold.denominator
        >= lhs_count.cast("decimal(20,0)") * rhs_count * lift_threshold.numerator
    )
    return (
        itemsets.where(F.col("item_count") > 1)
        .withColumn(
            "division", F.expr("explode(sequence(1, shiftleft(1L, item_count) - 2))")
        )
        .withColumns(
            {"antecedent": filter_items_by_bit(1), "consequent": filter_items_by_bit(0)}
        )
        .join(select_counts_as("antecedent"), "antecedent")
        .join(select_counts_as("consequent"), "consequent")
        .where(meets_min_lift)
        .select(
            "antecedent",
            "consequent",
            "order_count",
            "support",
            (joint_count / lhs_count).alias("confidence"),
            ((joint_count / lhs_count) / (rhs_count / total_orders)).alias("lift"),
            (
                joint_count / total_orders
                - (lhs_count / total_orders) * (rhs_count / total_orders)
            ).alias("leverage"),
            F.try_divide(
                (total_orders - rhs_count) / total_orders,
                (lhs_count - joint_count) / lhs_count,
            ).alias("conviction"),
        )
    )


def recommend_items(rules: DataFrame, order_items: DataFrame) -> DataFrame:
    """Recommend products for each order, using the highest-confidence rule for each product.

    A rule applies if the order contains its entire antecedent but not its single-item consequent.
    Baskets are filtered to products that occur in rules, which bounds their size even for an order
    of the whole catalogue. Rules are joined to baskets on the first item of the antecedent.
    """
    single_consequent_rules = rules.where(F.array_size("consequent") == 1)
    rules = checkpoint(
        single_consequent_rules.selectExpr(
            "antecedent", "consequent[0] itemcode", "confidence", "lift"
        )
    )
    rule_items = rules.select(
        F.explode(F.array_append("antecedent", F.col("itemcode"))).alias("itemcode")
    )
    baskets = materialize(
        build_baskets(filter_by_keys(order_items, rule_items.distinct()))
    )
    rules_by_first_item = rules.groupBy(F.col("antecedent")[0].alias("first"))
    rules_by_first_item = rules_by_first_item.agg(
        F.collect_list(F.struct(*rules.columns)).alias("rules")
    )
    has_antecedent = F.array_size(F.array_except("antecedent", "items")) == 0
    rule_sort_keys = (
        (-F.col("confidence")).alias("doubt"),
        F.array_size("antecedent"),
        "antecedent",
    )
    position = F.row_number().over(
        Window.partitionBy("orderid").orderBy("rule.doubt", "itemcode")
    )
    return (
        look_up(
            baskets.withColumn("first", F.explode("items")),
            rules_by_first_item,
            ["first"],
            "inner",
        )
        .select("orderid", "items", F.inline("rules"))
        .where(has_antecedent & ~F.array_contains("items", F.col("itemcode")))
        .groupBy("orderid", "itemcode")
        .agg(F.min(F.struct(*rule_sort_keys, "confidence", "lift")).alias("rule"))
        .withColumn("position", position)
        .select(
            "orderid",
            "itemcode",
            "position",
            "rule.antecedent",
            "rule.confidence",
            "rule.lift",
        )
    )


def compute_item_cooccurrence(
    sales: DataFrame, k: int = 6, bulk_order_items: int = BULK_ORDER_THRESHOLD
) -> DataFrame:
    """Return each product's exact top ``k`` co-occurring products, including the product itself.

    Regular orders yield a bounded number of pairs per product, so counting is linear in the number
    of lines. Bulk orders, which may contain the whole catalogue, are handled separately by
    ``_add_bulk_order_counts``.
    """
    lines = sales.select("orderid", "itemcode").dropna()
    # Only orders with many lines can be bulk orders or overload a task, so only those are shuffled
    # for deduplication up front. The rest are deduplicated within their basket arrays.
    large_orders = _find_large_orders(lines, bulk_order_items)
    large_order_items = materialize(
        get_order_items(filter_by_keys(lines, large_orders))
    )
    bulk_orders = _find_large_orders(large_order_items, bulk_order_items)
    regular_lines = (
        filter_by_keys(lines, large_orders, keep=False)
        .unionByName(filter_by_keys(large_order_items, bulk_orders, keep=False))
        .repartition(get_shuffle_partitions(sales.sparkSession), "orderid")
    )
    pair_counts = _count_item_pairs(
        build_baskets(regular_lines).withColumn("items", F.array_distinct("items"))
    )
    if not bulk_orders.isEmpty():
        pair_counts = _add_bulk_order_counts(
            pair_counts, filter_by_keys(large_order_items, bulk_orders), k
        )
    top_pairs = top_k(pair_counts, k, _cooccurrence_sort_order(), by=["itemcode"])
    return top_pairs.select("itemcode", "position", "other_itemcode", "order_count")


def _find_large_orders(rows: DataFrame, limit: int) -> DataFrame:
    """Return the IDs of orders with more than ``limit`` rows."""
    order_sizes = rows.groupBy("orderid").count()
    return checkpoint(order_sizes.where(F.col("count") > limit).select("orderid"))


def _count_item_pairs(baskets: DataFrame) -> DataFrame:
    """Count baskets per unordered product pair, then emit each pair in both directions."""
    remaining_items = F.slice("items", F.col("index") + 1, F.array_size("items"))
    pairs = baskets.select(F.posexplode("items").alias("index", "a"), "items").select(
        "a", F.explode(remaining_items).alias("b")
    )
    symmetric_pairs_expr = (
        "stack(2, a, b, nullif(b, a), a) AS (itemcode, other_itemcode)"
    )
    return (
        _count_orders_by(pairs, "a", "b")
        .selectExpr(symmetric_pairs_expr, "order_count")
        .dropna()
    )


def _add_bulk_order_counts(
    pair_counts: DataFrame, bulk_items: DataFrame, k: int
) -> DataFrame:
    """Add bulk order counts to every pair that could rank in a product's top ``k``.

    Products that appear in exactly the same bulk orders form an equivalence class, and
    co-occurrence is counted between classes, so an order of the whole catalogue yields one class
    instead of millions of pairs. That count is added to the pairs from regular orders. Any other
    pair has only its bulk count, so it can qualify only by ranking in the top ``k`` on bulk orders
    alone, which is computed once per class.
    """
    # Two independent 64-bit checksums identify the set of orders without collecting it.
    checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "orderid")) for seed in (1, 2))
    classes = checkpoint(
        bulk_items.groupBy("itemcode").agg(F.array(*checksums).alias("class"))
    )
    other_classes = classes.toDF("other_itemcode", "other_class")
    memberships = join_lookup_table(bulk_items, classes, ["itemcode"], "inner")
    overlaps = checkpoint(
        _count_class_overlaps(memberships.select("orderid", "class").distinct())
    )

    # The class keys can be skewed: an order of the whole catalogue gives nearly every pair the same
    # two classes.
    pairs_with_classes = join_lookup_table(
        join_lookup_table(materialize(pair_counts), classes, ["itemcode"]),
        other_classes,
        ["other_itemcode"],
    )
    bulk_counts = overlaps.withColumnRenamed("order_count", "bulk")
    updated_pairs = look_up(
        pairs_with_classes, bulk_counts, ["class", "other_class"]
    ).withColumn("order_count", F.col("order_count") + zero_if_null("bulk"))
    first_items_per_class = top_k(
        other_classes, k, [F.asc("other_itemcode")], by=["other_class"]
    )
    bulk_candidates = overlaps.join(first_items_per_class, "other_class")
    top_per_class = checkpoint(
        top_k(bulk_candidates, k, _cooccurrence_sort_order(), by=["class"])
    )
    return (
        updated_pairs.select(pair_counts.columns)
        .unionByName(
            join_with_skew_handling(classes, top_per_class, ["class"], "inner").select(
                pair_counts.columns
            )
        )
        .groupBy("itemcode", "other_itemcode")
        .agg(F.max("order_count").alias("order_count"))
    )


def _count_class_overlaps(memberships: DataFrame) -> DataFrame:
    """Count shared orders per class pair. Salting spreads one order's classes over many tasks."""
    join_keys = ["orderid", "salt"]
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    left = memberships.withColumn("salt", F.pmod(F.hash("class"), _NUM_SALTS))
    right = memberships.withColumnRenamed("class", "other_class").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    class_pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return _count_orders_by(class_pairs, "class", "other_class")


def _count_orders_by(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias("order_count"))


def _cooccurrence_sort_order() -> list[Column]:
    return [F.desc("order_count"), F.asc("other_itemcode")]
