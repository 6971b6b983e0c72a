"""Monthly revenue series, lag features and linear trend forecasts.

Lines are aggregated by month first, so each series has at most one row per calendar month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import (
    month_end,
    month_index,
    month_index_to_year,
    time_index,
)
from tillworks.functions.numeric import sum_money
from tillworks.runtime import checkpoint


def monthly_revenue(sales: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue by series and ``month`` index. Months without sales are omitted."""
    return (
        sales.dropna(subset=[*key_cols, "date_"])
        .groupBy(*key_cols, month_index(F.col("date_")).alias("month"))
        .agg(sum_money("totalprice").alias("revenue"))
    )


def fill_missing_months(
    monthly_df: DataFrame, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill the gaps between each series' first and last month with zero-revenue rows."""
    observed_month = F.col("observed")
    fill_end = F.coalesce(
        F.lead(observed_month).over(_series_window(key_cols, "observed")) - 1,
        observed_month,
    )
    return (
        monthly_df.withColumnRenamed("month", "observed")
        .withColumn("until", fill_end)
        .withColumn("month", F.explode(F.sequence(observed_month, "until")))
        .withColumn(
            "revenue",
            F.when(F.col("month") == observed_month, F.col("revenue")).otherwise(0),
        )
        .select(monthly_df.columns)
    )


def build_lag_features(sales: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Return gap-filled monthly revenue with 1- and 2-month lags and a 3-month rolling mean."""
    rolling_sum = F.col("revenue") + F.col("lag_1") + F.col("lag_2")
    return (
        fill_missing_months(monthly_revenue(sales, key_cols), key_cols)
        .select(
            *key_cols,
            month_end(F.col("month")).alias("month_end"),
            "revenue",
            *(
                F.lag("revenue", n)
                .over(_series_window(key_cols, "month"))
                .alias(f"lag_{n}")
                for n in (1, 2)
            ),
        )
        .withColumn("rolling_mean_3", rolling_sum.cast("double") / 3)
    )


def with_time_split(
    series_df: DataFrame, test_months: int, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``split``: "test" for the last ``test_months`` months of each series, else "train"."""
    recency_rank = F.row_number().over(_series_window(key_cols, F.desc("month_end")))
    return series_df.withColumn(
        "split", F.when(recency_rank <= test_months, "test").otherwise("train")
    )


def build_indexed_panel(sales: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return monthly revenue by ``time_index``, where 1 is January of the table's earliest year."""
    first_year = sales.agg(month_index_to_year(month_index(F.min("date_")))).scalar()
    index = time_index(F.col("month"), first_year).alias("time_index")
    return monthly_revenue(sales, key_cols).select(*key_cols, index, "revenue")


def forecast_linear_trend(
    sales: DataFrame, key_col: str, horizons: Sequence[int] = (3, 6)
) -> DataFrame:
    """Extrapolate each series' least-squares trend from the latest month across all series.

    Returns the slope as ``trend`` and the total forecast revenue over each horizon, floored at 0.
    Missing months are not filled, and series with fewer than two months are dropped.
    """
    monthly_df = checkpoint(monthly_revenue(sales, [key_col]))
    months_ahead = F.col("month") - monthly_df.agg(F.max("month")).scalar()
    trends_df = (
        monthly_df.withColumn("ahead", months_ahead)
        .groupBy(key_col)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope("revenue", "ahead").alias("trend"),
            F.regr_intercept("revenue", "ahead").alias("level"),
        )
        .where(F.col("months") >= 2)
    )

    def forecast_total(horizon: int) -> Column:
        total = F.col("level") * horizon + F.col("trend") * sum(range(1, horizon + 1))
        return F.greatest(total, F.lit(0.0)).alias(f"forecast_{horizon}m")

    return trends_df.select(key_col, "months", "trend", *map(forecast_total, horizons))


def _series_window(key_cols: Sequence[str], order_by: Column | str):
    return Window.partitionBy(*key_cols).orderBy(order_by)
