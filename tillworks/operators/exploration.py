"""Exploratory analysis of profitable versus unprofitable order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import retail
from tillworks.functions.numeric import total
from tillworks.operators.distributions import box_stats

BOX_PLOT_FEATURES = ("amount", "unitprice", "age")


def compute_profit_by_period(
    sales: DataFrame, cost_ratio: Decimal = retail.COST_RATIO
) -> DataFrame:
    """Compute line count, estimated profit and profitable share by month of year and by year."""
    monthly_totals = (
        sales.where(F.isnotnull("date_"))
        .groupBy(F.year("date_").alias("year"), F.month("date_").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(retail.profit(cost_ratio)).alias("profit"),
            F.sum(retail.is_profit(cost_ratio)).alias("profitable"),
        )
    )
    return (
        monthly_totals.unpivot(
            ["lines", "profit", "profitable"], ["month", "year"], "period", "period_no"
        )
        .groupBy("period", "period_no")
        .agg(
            F.sum("lines").alias("line_count"),
            total("profit").cast("double").alias("total_profit"),
            (F.sum("profitable") / F.sum("lines")).alias("profit_rate"),
        )
    )


def compute_profit_box_stats(
    sales: DataFrame, cost_ratio: Decimal = retail.COST_RATIO
) -> DataFrame:
    """Compute box-plot statistics of quantity, price and age, grouped by line profitability."""
    lines = sales.withColumns(
        {"age": retail.age(), "is_profit": retail.is_profit(cost_ratio)}
    )
    return box_stats(lines, BOX_PLOT_FEATURES, by=["is_profit"]).withColumnRenamed(
        "measure", "feature"
    )
