"""Pareto analysis of revenue concentration among customers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numeric import sum_money
from tillworks.operators.quantiles import compute_order_statistics
from tillworks.operators.ranking import with_running_totals, top_k
from tillworks.runtime import checkpoint

_MONEY_TOTAL_TYPE = "decimal(28,4)"


def compute_customer_revenue(facts: DataFrame) -> DataFrame:
    """Sum revenue per customer, checkpointed because the reports below read it several times."""
    customer_facts = facts.where(F.isnotnull("userid"))
    return checkpoint(
        customer_facts.groupBy("userid").agg(sum_money("revenue").alias("revenue"))
    )


def compute_pareto_curve(customers: DataFrame) -> DataFrame:
    """Rank customers by revenue, adding cumulative revenue and its percentage of the total."""
    ranked = with_running_totals(
        customers, _revenue_sort_order(), {"cumulative_revenue": "revenue"}
    )
    total_revenue = customers.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "userid",
        "position",
        "revenue",
        F.col("cumulative_revenue").cast(_MONEY_TOTAL_TYPE),
        _percent(F.col("cumulative_revenue"), total_revenue).alias("cumulative_pct"),
    )


def summarize_top_customers(customers: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the ``top_n`` customers by revenue and the revenue share of the top 20% of customers.

    With k = customer count // 5, ``exact_fifth_pct`` covers the top k customers, while
    ``top_fifth_pct`` (shown on the dashboard) covers k + 1. Both are derived from the revenue at
    the cutoff rank, which avoids a global sort.
    """
    order_stats = compute_order_statistics(
        customers.select((-F.col("revenue")).alias("value")),
        by=(),
        wanted_ranks=lambda sizes: {
            group: [size // 5] for group, size in sizes.items()
        },
    )
    customer_count = order_stats.sizes.get((), 0)
    quintile_size = customer_count // 5
    cutoff = -order_stats.values.get(((), quintile_size), Decimal(0))
    is_above_cutoff = F.col("revenue") > F.lit(cutoff)
    revenue_sum, revenue_above_cutoff, count_above_cutoff = customers.agg(
        sum_money("revenue"),
        sum_money(F.when(is_above_cutoff, F.col("revenue"))),
        F.count_if(is_above_cutoff),
    ).first()
    total_revenue = F.lit(revenue_sum).cast(_MONEY_TOTAL_TYPE)

    def top_revenue_pct(size: int) -> Column:
        revenue = revenue_above_cutoff + (size - count_above_cutoff) * cutoff
        return (
            _percent(F.lit(revenue), total_revenue)
            if customer_count > 5
            else F.lit(0.0)
        )

    cumulative_window = Window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return top_k(customers, top_n, _revenue_sort_order()).select(
        "position",
        "userid",
        "revenue",
        _percent(F.sum("revenue").over(cumulative_window), total_revenue).alias(
            "cumulative_pct"
        ),
        F.lit(customer_count).cast("bigint").alias("total_customers"),
        total_revenue.alias("total_revenue"),
        F.lit(quintile_size).cast("bigint").alias("top_fifth_count"),
        top_revenue_pct(quintile_size + 1).alias("top_fifth_pct"),
        top_revenue_pct(quintile_size).alias("exact_fifth_pct"),
    )


def _revenue_sort_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("userid")]


def _percent(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100
