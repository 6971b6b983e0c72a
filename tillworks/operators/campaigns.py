"""Retention campaigns: customer targeting and backtesting of past scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.numeric import (
    all_finite,
    indicator,
    is_finite,
    sum_money,
    zero_if_null,
)
from tillworks.operators.customers import HORIZON_DAYS
from tillworks.operators.joins import look_up
from tillworks.operators.metrics import reaches_threshold, regression_metric_exprs
from tillworks.operators.ranking import top_k


def retention_sort_order(value_col: str) -> list[Column]:
    """Sort by descending value, using churn probability only as a tiebreaker."""
    return [F.desc(value_col), F.desc_nulls_last("churn_prob"), F.asc("userid")]


def build_retention_lists(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by CLV per scoring date, using each one's highest score."""
    churn_prob = F.when(is_finite("churn_prob"), F.col("churn_prob")).alias(
        "churn_prob"
    )
    customers = (
        scores.where(is_finite("log_clv"))
        .groupBy("scored_on", "userid")
        .agg(F.max(F.struct("log_clv", churn_prob)).alias("best"))
        .select("scored_on", "userid", "best.*")
    )
    return top_k(
        customers, k, retention_sort_order("log_clv"), by=["scored_on"]
    ).select(
        "scored_on",
        "position",
        "userid",
        F.expm1("log_clv").alias("predicted_clv"),
        "churn_prob",
    )


def build_score_grid(scores: DataFrame, group_col: str, steps: int) -> DataFrame:
    """Bin each group's customers by purchase and churn probability for a scalable scatter plot."""

    def bin_lower_edge(probability_col: str) -> Column:
        return (
            F.least(F.floor(F.col(probability_col) * steps), F.lit(steps - 1)) / steps
        )

    events = ("purchase", "churn")
    bin_cols = (
        bin_lower_edge(f"{event}_prob").alias(f"{event}_from") for event in events
    )
    means = (F.avg(f"{event}_prob").alias(f"mean_{event}_prob") for event in events)
    return scores.groupBy(group_col, *bin_cols).agg(
        F.count("*").alias("customers"), *means
    )


def with_outcomes(
    scores: DataFrame, sales: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add actual purchases within the horizon, and prediction errors, to each fully scored row.

    Sales are aggregated per customer and day, then joined on the customer and a time bucket of
    ``horizon_days`` days. An outcome window overlaps at most two buckets, so each score joins to a
    bounded number of rows.
    """

    def time_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / horizon_days)

    valid_scores = scores.where(all_finite(["purchase_prob", "churn_prob", "log_clv"]))
    windows = (
        valid_scores.select("userid", "scored_on")
        .distinct()
        .withColumn(
            "period",
            F.explode(F.array(time_bucket("scored_on"), time_bucket("scored_on") + 1)),
        )
    )
    # Collect the date bounds as literals to enable predicate pushdown.
    start_date, end_date = valid_scores.agg(
        F.min("scored_on") + 1, F.max("scored_on") + horizon_days
    ).first()
    sales_in_range = sales.where(
        F.col("date_").between(F.lit(start_date), F.lit(end_date))
    )
    daily_sales = sales_in_range.groupBy("userid", "date_").agg(
        F.count("orderid").alias("order_lines"), F.sum("totalprice").alias("revenue")
    )
    outcomes = (
        windows.join(
            daily_sales.withColumn("period", time_bucket("date_")), ["userid", "period"]
        )
        .where(F.datediff("date_", "scored_on").between(1, horizon_days))
        .groupBy("userid", "scored_on")
        .agg(
            F.sum("order_lines").alias("order_lines"),
            sum_money("revenue").alias("revenue"),
        )
    )
    purchased = indicator(F.col("order_lines") > 0)
    actual_revenue = zero_if_null("revenue")
    return look_up(valid_scores, outcomes, ["userid", "scored_on"]).select(
        *scores.columns,
        F.expm1("log_clv").alias("predicted_clv"),
        purchased.alias("actual_purchase"),
        actual_revenue.alias("actual_total"),
        indicator(reaches_threshold("purchase_prob") == purchased).alias(
            "purchase_right"
        ),
        indicator(reaches_threshold("churn_prob") != purchased).alias("churn_right"),
        (F.expm1("log_clv") - actual_revenue).alias("error"),
        (F.col("log_clv") - F.log1p(F.greatest(actual_revenue, F.lit(0)))).alias(
            "log_error"
        ),
    )


def summarize_backtest(outcomes: DataFrame) -> DataFrame:
    """Compute purchase accuracy, churn accuracy and CLV error metrics per scoring date."""
    error_metrics = regression_metric_exprs(
        F.col("actual_total"), F.col("predicted_clv")
    )
    return outcomes.groupBy("scored_on").agg(
        F.count("*").alias("score_count"),
        F.avg("purchase_right").alias("purchase_accuracy"),
        F.avg("churn_right").alias("churn_accuracy"),
        *(metric.alias(name) for name, metric in error_metrics.items()),
        F.sqrt(F.avg(F.pow("log_error", 2))).alias("log_rmse"),
    )
