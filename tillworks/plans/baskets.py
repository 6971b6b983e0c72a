"""Market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets
from tillworks.operators.baskets import MIN_LIFT, MIN_SUPPORT
from tillworks.operators.sales import sanitize_strings
from tillworks.sources.schemas import RAW_DETAILS
from tillworks.sources.tables import read_sales, read_table


def order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct products in each order."""
    return baskets.build_baskets(
        baskets.get_order_items(_read_order_lines(spark, data_dir))
    )


def item_frequency(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank the top products by order count."""
    return baskets.item_frequency(_read_order_lines(spark, data_dir), top)


def item_cooccurrence(spark: SparkSession, data_dir: str, top: int = 6) -> DataFrame:
    """List each product's top co-occurring products by shared order count."""
    return baskets.compute_item_cooccurrence(_read_order_lines(spark, data_dir), top)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine all itemsets whose support is at least ``min_support``."""
    return baskets.mine_frequent_itemsets(
        _read_order_lines(spark, data_dir), min_support
    ).drop("all_orders")


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Generate association rules with their support, confidence, lift, leverage and conviction."""
    itemsets = baskets.mine_frequent_itemsets(
        _read_order_lines(spark, data_dir), min_support
    )
    return baskets.generate_association_rules(itemsets, min_lift)


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Recommend products for each order in the latest export, using rules from sales history."""
    raw_details = read_table(spark, data_dir, RAW_DETAILS, "orderid", "itemcode")
    rules = association_rules(spark, data_dir, min_support, min_lift)
    return baskets.recommend_items(
        rules, baskets.get_order_items(sanitize_strings(raw_details))
    )


def _read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, data_dir, "orderid", "itemcode")
