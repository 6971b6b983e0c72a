"""Customer features: recency, frequency and monetary value (RFM), labels, tiers and weights.

Every feature is a plain or distinct aggregate, which avoids skew from very large accounts: their
lines are pre-aggregated map-side and their distinct orders are distributed across the cluster.
"""

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import retail
from tillworks.functions.bands import Bins
from tillworks.functions.numeric import exact_mean, indicator, sum_money, zero_if_null
from tillworks.functions.parsing import parse_date, parse_number
from tillworks.operators.joins import look_up
from tillworks.operators.quantiles import QUARTILES, compute_quantile, compute_quantiles
from tillworks.runtime import checkpoint

# A customer with no purchases for more than this many days is considered churned.
INACTIVE_DAYS = 180
# The cutoff is LOOKBACK_DAYS before the latest sale; models predict HORIZON_DAYS past it.
LOOKBACK_DAYS = 365
HORIZON_DAYS = 90
# Future revenue is capped at this quantile so that a few outlier accounts do not dominate.
VALUE_CAP_QUANTILE = 0.99
VALUE_TIERS = ("low", "medium", "high", "very high")

RFM_FEATURES = ("recency", "frequency", "monetary")
RFM_INPUT_COLUMNS = ("userid", "orderid", "date_", "totalprice", "unitprice", "amount")
PURCHASE_FEATURES = (*RFM_FEATURES, "avg_line_total", "item_count")
PURCHASE_INPUT_COLUMNS = ("userid", "orderid", "date_", "totalprice", "itemid")


def compute_rfm_by_lines(
    sales: DataFrame, cost_ratio: Decimal = retail.COST_RATIO
) -> DataFrame:
    """Compute RFM as of the latest sale, counting lines, and flag whether any was profitable."""
    latest_date = sales.agg(F.max("date_")).scalar()
    return (
        sales.where(F.isnotnull("userid"))
        .groupBy("userid")
        .agg(
            F.max("date_").alias("last_purchase"),
            F.count("orderid").alias("frequency"),
            sum_money("totalprice").alias("monetary"),
            F.max(retail.is_profit(cost_ratio)).alias("is_profit"),
        )
        .withColumn("recency", F.datediff(latest_date, "last_purchase"))
        .select("userid", *RFM_FEATURES, "is_profit")
    )


def build_profit_examples(sales: DataFrame) -> DataFrame:
    """Checkpoint ``compute_rfm_by_lines`` as training data, with nulls filled and a ``label``."""
    customers = compute_rfm_by_lines(sales).fillna({"recency": 0})
    return checkpoint(customers.withColumnRenamed("is_profit", "label"))


def compute_rfm_by_orders(
    sales: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Compute RFM and churn as of the day after the latest sale, counting distinct orders."""
    activity = sales.groupBy("userid").agg(
        F.max("date_").alias("last_purchase"),
        F.count_distinct("orderid").alias("frequency"),
        sum_money("totalprice").alias("monetary"),
    )
    return with_recency_and_churn(checkpoint(activity), inactive_days)


def with_recency_and_churn(
    activity: DataFrame, inactive_days: int = INACTIVE_DAYS
) -> DataFrame:
    """Derive recency and a churn flag from ``last_purchase``.

    The guest row (null ``userid``) counts towards the reference date but is then dropped.
    """
    reference_date = activity.agg(F.date_add(F.max("last_purchase"), 1)).scalar()
    return (
        activity.where(F.isnotnull("userid"))
        .withColumn("recency_days", F.datediff(reference_date, "last_purchase"))
        .withColumn("churn", indicator(F.col("recency_days") > inactive_days))
        .select(
            "userid", "last_purchase", "recency_days", "frequency", "monetary", "churn"
        )
    )


def join_raw_order_totals(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner-join raw orders to their totals. Aggregating the lines first keeps the join small."""
    line_total = parse_number(F.col("totalprice"))
    order_totals = details.groupBy("orderid").agg(F.sum(line_total).alias("totalprice"))
    parsed_orders = orders.withColumn("date_", parse_date(F.col("date_")))
    return look_up(parsed_orders, order_totals, ["orderid"], "inner")


def get_cutoff_date(
    sales: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> date | None:
    """Return the date ``lookback_days`` before the latest sale.

    It is collected to the driver so that downstream date filters can be pushed down to the scan.
    """
    return sales.agg(F.date_sub(F.max("date_"), lookback_days)).first()[0]


def build_purchase_features(sales: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute each customer's five purchase features from sales on or before the cutoff."""
    cutoff_lit = F.lit(cutoff).cast("date")
    return (
        sales.where(F.isnotnull("userid") & (F.col("date_") <= cutoff_lit))
        .groupBy("userid")
        .agg(
            F.datediff(cutoff_lit, F.max("date_")).alias("recency"),
            F.count_distinct("orderid").alias("frequency"),
            sum_money("totalprice").alias("monetary"),
            zero_if_null(exact_mean("totalprice")).alias("avg_line_total"),
            F.count_distinct("itemid").alias("item_count"),
        )
    )


def with_outcomes(
    customers: DataFrame,
    sales: DataFrame,
    cutoff: date | None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add orders and revenue in the horizon after the cutoff, plus purchase and churn labels."""
    cutoff_lit = F.lit(cutoff).cast("date")
    future_activity = (
        sales.where(
            F.col("date_").between(
                F.date_add(cutoff_lit, 1), F.date_add(cutoff_lit, horizon_days)
            )
        )
        .groupBy("userid")
        .agg(
            F.count_distinct("orderid").alias("future_orders"),
            sum_money("totalprice").alias("future_total"),
        )
    )
    purchased = indicator(F.col("future_orders") > 0)
    return customers.join(future_activity, "userid", "left").withColumns(
        {
            "future_orders": zero_if_null("future_orders"),
            "future_total": zero_if_null("future_total"),
            "purchase": purchased,
            "churn": 1 - purchased,
        }
    )


def build_forward_outcomes(
    sales: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build and checkpoint purchase features as of a past cutoff, with subsequent outcomes."""
    cutoff = get_cutoff_date(sales, lookback_days)
    return checkpoint(
        with_outcomes(
            build_purchase_features(sales, cutoff), sales, cutoff, horizon_days
        )
    )


def with_value_labels(
    outcomes: DataFrame, cap_quantile: float = VALUE_CAP_QUANTILE
) -> DataFrame:
    """Add future revenue clipped between 0 and its ``cap_quantile`` quantile, and its log1p."""
    cap = F.lit(compute_quantile(outcomes, "future_total", cap_quantile))
    capped = F.greatest(F.least("future_total", cap).cast("double"), F.lit(0.0))
    return outcomes.withColumns({"clv_capped": capped, "clv_log": F.log1p(capped)})


def with_value_tiers(features: DataFrame) -> DataFrame:
    """Add a rule-based CLV estimate, its quartile as ``clv_segment``, and ``churn_risk``.

    Tier boundaries are the quartile values, so equal estimates always fall in the same tier.
    """
    estimated_clv = F.col("frequency") * F.col("avg_line_total")
    customers = features.withColumn("estimated_clv", estimated_clv)
    quartiles = compute_quantiles(customers, ["estimated_clv", "recency"], QUARTILES)
    value_edges, recency_edges = (
        quartiles.get((name,), [0.0] * 3) for name in ("estimated_clv", "recency")
    )
    tier_bins = Bins((-math.inf, *value_edges, math.inf), VALUE_TIERS, closed="upper")
    risk_bins = Bins(
        (-math.inf, recency_edges[-1], math.inf), ("stable", "high"), closed="lower"
    )
    return customers.withColumns(
        {
            "clv_segment": tier_bins.label(F.col("estimated_clv")),
            "churn_risk": risk_bins.label(F.col("recency")),
        }
    )


def compute_segment_means(
    customers: DataFrame,
    segment_col: str,
    feature_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the customer count, feature means and any extra aggregates per segment."""
    means = (
        F.avg(F.col(name).cast("double")).alias(f"mean_{name.removeprefix('avg_')}")
        for name in feature_cols
    )
    return customers.groupBy(segment_col).agg(
        F.count("*").alias("customers"), *means, *extra_aggs
    )
