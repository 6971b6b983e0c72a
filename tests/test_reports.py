"""Edge-case tests for the dashboard, data profiles and metrics, using handcrafted rows."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_json,
    sql_to_pandas,
    to_pandas,
    write_sales,
    write_table,
)
from tillworks.errors import InputError
from tillworks.operators import customers as customer_operators
from tillworks.plans import (
    baskets,
    customers,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    forecasting,
)
from tillworks.sources.schemas import PREDICTION_LOG
from tillworks.sources.tables import read_sales


def test_dashboard_publishes_all_panels_with_per_panel_bin_edges(spark, tmp_path):
    lines = [
        {
            "userid": age,
            "usergender": "K",
            "userbirthdate": date(2026 - age, 12, 31),
            "totalbasket": basket_total,
            "region": "North",
            "date_": date(2024, month, 1),
            "amount": 1,
            "unitprice": 10,
            "totalprice": line_total,
        }
        for age, basket_total, month, line_total in [
            (0, 0, 1, 7),
            (18, 50_000, 1, 7.01),
            (25, 50_000.01, 3, None),
            (100, None, 3, 1),
        ]
    ]
    output_dir = tmp_path / "out"
    dashboard.dashboard_refresh(
        spark, write_sales(tmp_path / "in", lines), str(output_dir)
    )
    panels = read_json(output_dir / "dashboard.json")
    assert panels == {
        path.stem: read_json(path) for path in (output_dir / "panels").glob("*.json")
    }
    assert panels["demographics_age"]["values"] == [1, 1, 0, 0, 0, 0, 1]
    assert panels["age_pyramid"]["female"] == [1, 1, 1, 0, 0, 0, 0]
    assert panels["basket_distribution"]["values"] == [1, 1, 0, 0, 0, 0, 0]
    assert panels["profit_distribution"] == {
        "labels": ["No Profit", "Profit"],
        "values": [3, 1],
    }
    assert panels["revenue_over_time_month"]["labels"] == ["2024-01", "2024-03"]
    assert panels["pareto_customers"]["labels"] == [18, 0, 100, 25]
    assert panels["regional_forecast"]["North"]["forecast_6m"] == 0


def test_dashboard_error_lists_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"ORDERID": [1], "user_id": [2]}), tmp_path / "sales_history.parquet"
    )
    with pytest.raises(InputError, match="columns: date_, region"):
        dashboard.dashboard_refresh(spark, str(tmp_path))


def test_pareto_top_quintile_revenue_share(spark, tmp_path):
    data_dir = write_sales(
        tmp_path, [{"userid": n, "totalprice": n} for n in range(1, 11)]
    )
    top_row = dashboard.pareto_customers(spark, data_dir).first()
    assert top_row.top_fifth_count == 2
    assert (top_row.top_fifth_pct, top_row.exact_fifth_pct) == pytest.approx(
        (2700 / 55, 1900 / 55)
    )


@pytest.mark.parametrize("revenues", [[5] * 12, [3, -3] * 6, [1, 2, 3]])
def test_pareto_handles_ties_zero_net_revenue_and_few_customers(
    spark, tmp_path, revenues
):
    data_dir = write_sales(
        tmp_path, [{"userid": n, "totalprice": x} for n, x in enumerate(revenues)]
    )
    top_customers_df = dashboard.pareto_customers(spark, data_dir)
    assert_matches_sql(top_customers_df, dashboard_sql.PARETO_CUSTOMERS, data_dir)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (dashboard.pareto_curve, dashboard_sql.PARETO_CURVE),
        (evaluation.roc_pr_curves, evaluation_sql.ROC_PR_CURVES),
    ],
    ids=["pareto", "roc"],
)
def test_curves_accumulate_across_partitions(spark, many_partitions, medium, job, sql):
    assert_matches_sql(job(spark, medium), sql, medium)


def test_constant_age_has_histogram_but_no_density_or_correlation(spark, tmp_path):
    lines = [
        {"userbirthdate": date(1990, 1, 1), "amount": n, "unitprice": 0.1}
        for n in range(7)
    ]
    data_dir = write_sales(tmp_path, lines)
    assert_matches_sql(
        exploration.age_histogram(spark, data_dir),
        exploration_sql.AGE_HISTOGRAM,
        data_dir,
    )
    assert exploration.age_density_curve(spark, data_dir).isEmpty()
    non_null_correlations = (
        exploration.correlation_matrix(spark, data_dir).dropna().collect()
    )
    assert non_null_correlations == [("amount", "amount", 7, 1.0)]


def test_iqr_filter_bounds_are_inclusive(spark, tmp_path):
    totals = [-0.1001, -0.1, 0.2, 0.2, 0.3, 0.4, 0.4, 0.7, 0.7001, None]
    data_dir = write_sales(
        tmp_path / "in", [{"totalprice": x, "totalbasket": 1} for x in totals]
    )
    inliers_pdf = to_pandas(
        exploration.iqr_outlier_filter(spark, data_dir, str(tmp_path / "out"))
    )
    assert sorted(inliers_pdf.totalprice) == totals[1:-2]
    assert read_json(tmp_path / "out" / "outliers.json")["percent_removed"] == 30


def test_approx_percentiles_are_within_rank_error(spark, large):
    sales_pdf = sql_to_pandas(
        "SELECT amount, unitprice, totalprice, totalbasket FROM sales_history", large
    )
    estimates = exploration.approx_measure_quantiles(spark, large).collect()
    assert len(estimates) == 16
    for measure, percentile, count, estimate in estimates:
        assert count == sales_pdf[measure].count()
        assert (sales_pdf[measure] < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (sales_pdf[measure] <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, large, empty):
    exact_pdf = sql_to_pandas(
        """
        SELECT period, count(*) AS line_count, sum(totalprice) AS revenue,
            count(DISTINCT orderid) AS approx_orders, count(DISTINCT userid) AS approx_customers
        FROM (SELECT *, unnest([strftime(date_, '%Y-%m'), 'all']) AS period FROM sales_history)
        WHERE period IS NOT NULL GROUP BY period ORDER BY period
        """,
        large,
    )
    approx_pdf = to_pandas(exploration.approx_monthly_stats(spark, large)).sort_values(
        "period"
    )
    assert list(approx_pdf.period) == list(exact_pdf.period)
    for column in exact_pdf.columns[1:]:
        tolerance = 0.03 if column.startswith("approx") else 1e-12
        assert list(approx_pdf[column]) == pytest.approx(
            list(exact_pdf[column]), rel=tolerance
        )
    assert exploration.approx_monthly_stats(spark, empty).collect() == [
        ("all", 0, 0, 0, 0)
    ]


def test_rfm_frequency_counts_orders_or_lines(spark, tmp_path):
    line = {"userid": 1, "orderid": 10, "date_": date(2020, 1, 5), "totalprice": 50}
    sales_df = read_sales(
        spark, write_sales(tmp_path, [line] * 3 + [{"date_": date(2020, 2, 1)}])
    )
    assert customer_operators.compute_rfm_by_orders(sales_df).first()[2:] == (
        28,
        1,
        150,
        0,
    )
    assert customer_operators.compute_rfm_by_lines(sales_df).first() == (
        1,
        27,
        3,
        150,
        0,
    )


def test_label_window_covers_days_1_to_90_after_cutoff(spark, tmp_path):
    cutoff = date(2023, 1, 1)
    lines = [
        {
            "userid": user_id,
            "orderid": days,
            "date_": cutoff + timedelta(days),
            "totalprice": days + 1,
        }
        for user_id, days in [(1, 0), (1, 90), (1, 91), (2, 365)]
    ]
    (row,) = customers.rfm_forward_labels(spark, write_sales(tmp_path, lines)).collect()
    assert (row.recency, row.monetary, row.future_orders, row.future_total) == (
        0,
        1,
        1,
        91,
    )


def test_trend_forecast_and_gap_filling(spark, tmp_path):
    lines = [
        dict(
            region=region,
            itemcode=code,
            date_=date(2024, month, 9),
            totalprice=10 * month,
        )
        for region, code, month in [
            ("N", "a", 1),
            ("N", "b", 2),
            ("N", "a", 3),
            ("S", "c", 1),
        ]
    ]
    data_dir = write_sales(tmp_path, lines)
    forecast_df = forecasting.regional_trend_forecast(spark, data_dir)
    assert_same_rows(forecast_df.collect(), [("N", 3, 10.0, 150.0, 390.0)])
    lag_features_df = forecasting.item_month_lag_features(spark, data_dir).where(
        "itemcode = 'a'"
    )
    assert_same_rows(
        lag_features_df.drop("region", "itemcode").collect(),
        [
            (date(2024, 1, 31), Decimal(10), None, None, None),
            (date(2024, 2, 29), Decimal(0), Decimal(10), None, None),
            (date(2024, 3, 31), Decimal(30), Decimal(0), Decimal(10), 40 / 3),
        ],
    )


def test_ranking_metrics_give_ties_half_credit_and_skip_invalid_rows(spark, tmp_path):
    cases = [(1, 0.9), (0, 0.8), (1, 0.4), (0, 0.4), (0, 0.1)]
    cases += [(None, 0.5), (2, 0.5), (1, float("nan")), (0, float("inf")), (1, None)]
    rows = [
        {"case_id": 1, "model_name": "m", "label": y, "score": score}
        for y, score in cases
    ]
    data_dir = write_table(tmp_path / "in", PREDICTION_LOG, rows)
    evaluation.ranking_metrics(spark, data_dir, str(tmp_path / "out"))
    assert read_json(tmp_path / "out" / "ranking_metrics.json") == {
        "m": {
            "positives": 2,
            "negatives": 3,
            "roc_auc": 0.75,
            "average_precision": 0.75,
        }
    }


def test_association_rules_allow_multi_item_antecedents_and_consequents(
    spark, tmp_path
):
    data_dir = write_sales(
        tmp_path, [{"orderid": 1, "itemcode": code} for code in "abca"]
    )
    rules = baskets.association_rules(spark, data_dir, min_lift=1.0).collect()
    assert len(rules) == 12 and {rule.conviction for rule in rules} == {None}


def test_min_support_threshold_is_exact_and_inclusive(spark, tmp_path):
    codes = ["a"] * 7 + ["b"] * 6 + [None] * 687
    data_dir = write_sales(
        tmp_path, [{"orderid": n, "itemcode": code} for n, code in enumerate(codes)]
    )
    assert baskets.frequent_itemsets(spark, data_dir).collect() == [(["a"], 1, 7, 0.01)]
