"""Small test cases with hand-computed results. All customer and sales data is synthetic."""

import math
from datetime import date, timedelta

import pytest

from tests.support import assert_same_rows, write_sales, write_table
from tillworks.operators import baskets, campaigns
from tillworks.operators.customers import VALUE_TIERS
from tillworks.plans import customers, evaluation, forecasting
from tillworks.runtime import create_summary_df
from tillworks.sources import schemas
from tillworks.sources.tables import read_sales, read_table

DAY = date(2023, 6, 1)
LOW, MEDIUM, HIGH, TOP = VALUE_TIERS


def records(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def after(days: int) -> date:
    return DAY + timedelta(days)


@pytest.fixture(scope="module")
def eight_customers(tmp_path_factory) -> str:
    """Write sales in which customer n spends 10 * n, n days before the cutoff.

    Only customers 1 and 2 purchase again within the label window, spending 3 each.
    """
    lines = [(n, n, after(-n), 10 * n, 1) for n in range(1, 9)]
    lines += [
        (1, 11, after(1), 3, 1),
        (2, 12, after(90), 3, 1),
        (3, 13, after(365), 5, 1),
    ]
    rows = records("userid orderid date_ totalprice itemid", lines)
    return write_sales(tmp_path_factory.mktemp("eight"), rows)


@pytest.fixture(scope="module")
def five_cases(tmp_path_factory) -> str:
    cases = [
        (1, 0.9),
        (0, 0.9),
        (1, 0.5),
        (1, 0.2),
        (0, 0.1),
        (None, 0.7),
        (1, math.nan),
    ]
    rows = records(
        "case_id model_name label score", [(1, "m", *case) for case in cases]
    )
    return write_table(tmp_path_factory.mktemp("five"), schemas.PREDICTION_LOG, rows)


@pytest.fixture(scope="module")
def campaign(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("campaign")
    scores = [
        (1, DAY, 0.5, 0.2, math.log(11)),
        (2, DAY, 0.9, 0.5, math.log(5)),
        (3, DAY, None, 0.8, math.log(5)),
    ]
    write_table(
        data_dir,
        schemas.CAMPAIGN_SCORES,
        records("userid scored_on purchase_prob churn_prob log_clv", scores),
    )
    lines = [
        (1, 1, after(0), 100),
        (1, 2, after(1), 3),
        (1, 3, after(90), 4),
        (2, 4, after(91), 50),
    ]
    return write_sales(data_dir, records("userid orderid date_ totalprice", lines))


def test_clv_segments_and_segment_profile(spark, eight_customers):
    tiers = [LOW, LOW, MEDIUM, MEDIUM, HIGH, HIGH, TOP, TOP]
    assert_same_rows(
        customers.clv_segments(spark, eight_customers).collect(),
        [
            (n, n, 10.0 * n, tiers[n - 1], "high" if n > 6 else "stable")
            for n in range(1, 9)
        ],
    )
    profile_df = customers.segment_profile(spark, eight_customers)
    assert_same_rows(
        profile_df.select(
            "clv_segment", "customers", "mean_recency", "mean_monetary", "at_risk"
        ).collect(),
        [
            (LOW, 2, 1.5, 15.0, 0),
            (MEDIUM, 2, 3.5, 35.0, 0),
            (HIGH, 2, 5.5, 55.0, 0),
            (TOP, 2, 7.5, 75.0, 2),
        ],
    )


def test_estimated_value_box_plot_stats(spark, eight_customers):
    box_stats = {
        LOW: (2, 12.5, 15.0, 17.5, 10.0, 20.0, 0),
        MEDIUM: (2, 32.5, 35.0, 37.5, 30.0, 40.0, 0),
        HIGH: (2, 52.5, 55.0, 57.5, 50.0, 60.0, 0),
        TOP: (2, 72.5, 75.0, 77.5, 70.0, 80.0, 0),
    }
    by_tier_df = customers.estimated_value_by_tier(spark, eight_customers)
    assert_same_rows(
        by_tier_df.collect(), [(tier, *stats) for tier, stats in box_stats.items()]
    )
    assert_same_rows(
        customers.value_tier_box_stats(spark, eight_customers).collect(),
        [
            (tier, "high" if tier == TOP else "stable", *stats)
            for tier, stats in box_stats.items()
        ],
    )


def test_training_weights(spark, eight_customers):
    # The inverse values are 1/4 for two customers and 1 for the other six, so their mean is 13/16.
    buyer = (1, 2.0, 3.0, 4 / 13)
    non_buyer = (0, 2 / 3, 1.0, 16 / 13)
    expected = [(n, *(buyer if n < 3 else non_buyer)) for n in range(1, 9)]
    assert_same_rows(
        customers.training_weights(spark, eight_customers).collect(), expected
    )


def test_class_report(spark, five_cases):
    assert_same_rows(
        evaluation.class_report(spark, five_cases).drop("model_name").collect(),
        [
            ("0", 0.5, 0.5, 0.5, 2),
            ("1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("macro avg", 7 / 12, 7 / 12, 7 / 12, 5),
            ("weighted avg", 0.6, 0.6, 0.6, 5),
        ],
    )


def test_roc_and_precision_recall_curves(spark, five_cases):
    assert_same_rows(
        evaluation.roc_pr_curves(spark, five_cases).drop("model_name").collect(),
        [
            (1, 0.9, 1, 1, 1 / 3, 0.5, 0.5),
            (2, 0.5, 2, 1, 2 / 3, 0.5, 2 / 3),
            (3, 0.2, 3, 1, 1.0, 0.5, 0.75),
            (4, 0.1, 3, 2, 1.0, 1.0, 0.6),
        ],
    )


def test_backtest_pushes_down_date_filter(spark, campaign, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scores_df = read_table(session, campaign, schemas.CAMPAIGN_SCORES)
    campaigns.with_outcomes(scores_df, read_sales(session, campaign)).explain(
        "formatted"
    )
    pushed_filters = "".join(
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert (
        "GreaterThanOrEqual(date_,2023-06-02), LessThanOrEqual(date_,2023-08-30)"
        in pushed_filters
    )


def test_refreshed_forecast_reflects_updated_and_inserted_lines(spark, tmp_path):
    # Revenue starts at 10 in January and 20 in February. The export updates February to 30
    # and adds 50 for March.
    history = [(1, "Ege", date(2024, 1, 5), 10), (2, "Ege", date(2024, 2, 5), 20)]
    write_sales(tmp_path, records("orderdetailid region date_ totalprice", history))
    details = records(
        "orderdetailid orderid totalprice", [(2, 1, "30,0"), (3, 2, "50")]
    )
    orders = records("orderid userid date_", [(1, 7, "5.2.24"), (2, 7, "2024-03-09")])
    write_table(tmp_path, schemas.RAW_DETAILS, details)
    write_table(tmp_path, schemas.RAW_ORDERS, orders)
    data_dir = write_table(
        tmp_path, schemas.RAW_CUSTOMERS, [{"userid": 7, "region": "Ege"}]
    )
    forecast_df = forecasting.refresh_regional_forecast(spark, data_dir)
    assert_same_rows(forecast_df.collect(), [("Ege", 20.0, 270.0, 720.0, 330.0)])


def test_score_grid_counts_customers_per_cell(spark):
    scores = [(0, 0.1, 1.0), (0, 0.3, 0.5), (0, 0.5, 0.4), (1, 0.1, 0.9)]
    scores_df = create_summary_df(
        spark, scores, "segment int, purchase_prob double, churn_prob double"
    )
    assert_same_rows(
        campaigns.build_score_grid(scores_df, "segment", steps=2).collect(),
        [
            (0, 0.0, 0.5, 2, 0.2, 0.75),
            (0, 0.5, 0.0, 1, 0.5, 0.4),
            (1, 0.0, 0.5, 1, 0.1, 0.9),
        ],
    )


def test_recommendation_prefers_highest_confidence_then_shortest_rule(spark):
    rules = [
        (["a", "b"], ["x"], 0.5, 3.0),
        (["b"], ["x"], 0.5, 2.0),
        (["a"], ["y"], 0.6, 4.0),
    ]
    rules += [
        (["a"], ["b"], 0.9, 5.0),
        (["a"], ["x", "y"], 0.9, 6.0),
        (["a", "c"], ["z"], 0.9, 7.0),
    ]
    schema = "antecedent array<string>, consequent array<string>, confidence double, lift double"
    items_df = create_summary_df(
        spark, [(1, "a"), (1, "b"), (2, "c")], "orderid int, itemcode string"
    )
    assert_same_rows(
        baskets.recommend_items(
            create_summary_df(spark, rules, schema), items_df
        ).collect(),
        [(1, "y", 1, ["a"], 0.6, 4.0), (1, "x", 2, ["b"], 0.5, 2.0)],
    )
