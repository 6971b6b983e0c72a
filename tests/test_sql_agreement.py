"""Check that each job with an exact result matches its reference SQL and has a scalable plan."""

import pytest

from tests.support import mark_job_run, assert_same_rows, run_sql
from tillworks.plans import (
    baskets,
    baskets_sql,
    customers,
    customers_sql,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    profitability,
    profitability_sql,
)
from tillworks.streaming import jobs as streams
from tillworks.streaming import jobs_sql as streams_sql

SQL_BY_JOB = {
    ingest.build_sales_table: ingest_sql.SALES_TABLE,
    ingest.merge_export_into_history: ingest_sql.MERGED_HISTORY,
    ingest.export_clean_csv: ingest_sql.CLEAN_CUSTOMERS,
    ingest.clean_numbers: ingest_sql.CLEAN_NUMBERS,
    ingest.order_calendar_features: ingest_sql.ORDER_CALENDAR,
    ingest.line_profit_labels: ingest_sql.LINE_PROFIT_LABELS,
    dashboard.overall_stats: dashboard_sql.OVERALL_STATS,
    dashboard.revenue_over_time: dashboard_sql.REVENUE_OVER_TIME,
    dashboard.revenue_by_region: dashboard_sql.REVENUE_BY_REGION,
    dashboard.top_revenue_rankings: dashboard_sql.TOP_REVENUE_RANKINGS,
    dashboard.revenue_seasonality: dashboard_sql.REVENUE_SEASONALITY,
    dashboard.revenue_by_age: dashboard_sql.REVENUE_BY_AGE,
    dashboard.city_profit_rate: dashboard_sql.CITY_PROFIT_RATE,
    dashboard.profit_distribution: dashboard_sql.PROFIT_DISTRIBUTION,
    dashboard.demographics: dashboard_sql.DEMOGRAPHICS,
    dashboard.age_pyramid: dashboard_sql.AGE_PYRAMID,
    dashboard.basket_distribution: dashboard_sql.BASKET_DISTRIBUTION,
    dashboard.pareto_customers: dashboard_sql.PARETO_CUSTOMERS,
    dashboard.pareto_curve: dashboard_sql.PARETO_CURVE,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD,
    exploration.profile_columns: exploration_sql.MISSING_VALUES,
    exploration.duplicate_key_counts: exploration_sql.DUPLICATE_KEYS,
    exploration.value_counts: exploration_sql.MOST_FREQUENT_VALUES,
    exploration.describe_numeric: exploration_sql.NUMERIC_SUMMARY,
    exploration.iqr_outlier_filter: exploration_sql.LINES_WITHOUT_OUTLIERS,
    exploration.profit_by_period: exploration_sql.PROFIT_BY_PERIOD,
    exploration.age_histogram: exploration_sql.AGE_HISTOGRAM,
    exploration.age_density_curve: exploration_sql.AGE_DENSITY,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.eda_report: exploration_sql.BOX_STATS,
    customers.rfm_orders: customers_sql.RFM_BY_ORDERS,
    customers.rfm_lines: customers_sql.RFM_BY_LINES,
    customers.rfm_forward_labels: customers_sql.FORWARD_LABELS,
    customers.training_weights: customers_sql.TRAINING_WEIGHTS,
    customers.clv_segments: customers_sql.VALUE_TIERS,
    customers.value_tier_box_stats: customers_sql.TIER_BOX_STATS,
    customers.segment_profile: customers_sql.TIER_PROFILE,
    baskets.order_baskets: baskets_sql.ORDER_BASKETS,
    baskets.item_frequency: baskets_sql.ITEM_FREQUENCY,
    baskets.item_cooccurrence: baskets_sql.ITEM_COOCCURRENCE,
    baskets.frequent_itemsets: baskets_sql.FREQUENT_ITEMSETS,
    baskets.association_rules: baskets_sql.ASSOCIATION_RULES,
    baskets.basket_recommendations: baskets_sql.BASKET_RECOMMENDATIONS,
    forecasting.regional_trend_forecast: forecasting_sql.REGIONAL_FORECAST,
    forecasting.refresh_regional_forecast: forecasting_sql.REFRESHED_FORECAST,
    forecasting.monthly_revenue_series: forecasting_sql.MONTHLY_SERIES,
    forecasting.item_month_lag_features: forecasting_sql.ITEM_MONTH_LAGS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.roc_pr_curves: evaluation_sql.ROC_PR_CURVES,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    profitability.knn_classify_requests: profitability_sql.REQUEST_KNN_SCORES,
    profitability.knn_grid_search: profitability_sql.KNN_GRID_SEARCH,
    streams.stream_sales_ingest: ingest_sql.SALES_TABLE,
    streams.stream_monthly_revenue: streams_sql.MONTHLY_REVENUE,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_RFM,
}
# Jobs that return a fixed set of rows even when the input is empty.
NON_EMPTY_JOBS = (
    dashboard.dashboard_refresh,
    dashboard.age_pyramid,
    exploration.correlation_matrix,
    exploration.describe_numeric,
    exploration.duplicate_key_counts,
    exploration.profile_columns,
    profitability.knn_grid_search,
)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def make_job_params(jobs, dataset: str) -> list:
    return [
        pytest.param(
            SQL_BY_JOB[job],
            marks=mark_job_run(job, dataset),
            id=f"{job.__name__}-{dataset}",
        )
        for job in jobs
    ]


@pytest.mark.parametrize(
    "sql",
    make_job_params(SQL_BY_JOB, "awkward") + make_job_params(NON_EMPTY_JOBS, "empty"),
)
def test_job_matches_sql(run, sql, capsys):
    assert_same_rows(run.tuples, run_sql(sql, run.data_dir, run.result.columns))
    run.result.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
