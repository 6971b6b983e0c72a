"""Jobs that forecast revenue overall, by region and by product."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.ml import panel
from tillworks.ml.base import Examples, score_all
from tillworks.ml.layout import Layout
from tillworks.ml.trees import RandomForestRegressionLearner
from tillworks.operators import timeseries
from tillworks.operators.joins import filter_by_keys
from tillworks.operators.metrics import compute_regression_metrics
from tillworks.operators.sales import build_sales
from tillworks.operators.splitting import SEED, is_test, is_train
from tillworks.runtime import checkpoint, map_concurrently, run_concurrently
from tillworks.sources.output import Output
from tillworks.sources.tables import read_exports, read_sales

_REGIONAL_INPUTS = ("region", "date_", "totalprice")
_PANEL_INPUTS = (*panel.SERIES_KEYS, "date_", "totalprice")


def regional_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's next three and six months of revenue from its linear trend."""
    return timeseries.forecast_linear_trend(
        read_sales(spark, data_dir, *_REGIONAL_INPUTS), "region"
    )


def refresh_regional_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the regional forecast with the latest exports and join the previous forecast."""
    history = read_sales(spark, data_dir, "orderdetailid", *_REGIONAL_INPUTS)
    details, orders, customers = read_exports(spark, data_dir)
    incoming = build_sales(details, orders, customers).select(history.columns)
    unchanged = filter_by_keys(
        history, details.select("orderdetailid").distinct(), keep=False
    )
    current, previous = run_concurrently(
        spark,
        lambda: timeseries.forecast_linear_trend(unchanged.union(incoming), "region"),
        lambda: timeseries.forecast_linear_trend(history, "region"),
    )
    previous = previous.selectExpr("region", "forecast_6m AS previous_6m")
    return current.drop("months").join(previous, "region", "left")


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled series of total monthly revenue, with lags and a rolling mean."""
    return timeseries.build_lag_features(
        read_sales(spark, data_dir, "date_", "totalprice")
    )


def item_month_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled monthly revenue per region and product, with lags and a rolling mean."""
    return timeseries.build_lag_features(
        read_sales(spark, data_dir, *_PANEL_INPUTS), panel.SERIES_KEYS
    )


def item_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Forecast revenue per region and product with a single pooled linear model.

    Writes error metrics for a 20% holdout of the observed months, and each series' forecast total.
    """
    return _panel_forecast(
        spark, data_dir, output_dir, months, seed, panel.predict_by_effects
    )


def item_revenue_knn_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: int = 6,
    seed: int = SEED,
) -> DataFrame:
    """Forecast revenue per region and product with k-NN regression (k=5) on observed months.

    Writes error metrics for a 20% holdout of the observed months, and each series' forecast total.
    """
    return _panel_forecast(
        spark, data_dir, output_dir, months, seed, panel.predict_by_neighbours
    )


def lag_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    test_months: int = 6,
    trees: int = 100,
    depth: int = 0,
) -> DataFrame:
    """Predict total monthly revenue one step ahead with random forest regressors.

    ``predicted`` has target leakage: its rolling mean feature includes the current month's revenue.
    ``predicted_ahead`` uses only the two lags, so it is the true ex-ante forecast. A ``depth`` of 0
    means unlimited tree depth.
    """
    series = monthly_revenue_series(spark, data_dir).dropna()
    split_df = checkpoint(timeseries.with_time_split(series, test_months))
    layouts = {
        "predicted": Layout(["lag_1", "lag_2", "rolling_mean_3"]),
        "predicted_ahead": Layout(["lag_1", "lag_2"]),
    }
    examples = Examples.of(
        split_df.where(is_train()),
        layouts["predicted"],
        F.unix_date("month_end"),
        label="revenue",
    )
    learner = RandomForestRegressionLearner(trees=trees, depth=depth)
    models = map_concurrently(
        spark, lambda layout: learner.fit(examples.seeing(layout)), layouts.values()
    )
    return score_all(split_df, dict(zip(layouts, models, strict=True)))


def _panel_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    months: int,
    seed: int,
    predict: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    sales = read_sales(spark, data_dir, *_PANEL_INPUTS)
    writer = Output.open(spark, output_dir, data_dir)
    predictions = checkpoint(
        predict(panel.build_forecast_panel(sales, months, seed=seed))
    )
    test_metrics = compute_regression_metrics(
        predictions.where(is_test()), "revenue", "predicted"
    )
    run_concurrently(
        spark,
        lambda: writer.report("test_errors", test_metrics),
        lambda: writer.table(
            "forecast_totals", panel.compute_horizon_totals(predictions)
        ),
    )
    return panel.with_forecast(predictions)
