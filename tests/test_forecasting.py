"""Test the forecasting models against brute-force reference implementations."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.support import read_json, sql_to_pandas, to_pandas, write_sales
from tillworks.plans import forecasting


@pytest.fixture(scope="module")
def sales(tmp_path_factory) -> str:
    """Write dense and sparse series, a single-row region, and an earlier-year row with a null item code."""
    rng = random.Random(9)
    lines = [
        {
            "region": rng.choice("NNNNSSW"),
            "itemcode": str(int(rng.paretovariate(0.6))),
            "date_": date(rng.choice([2023, 2024]), rng.randint(1, 12), 1),
            "totalprice": rng.randint(-20, 200),
        }
        for _ in range(1500)
    ]
    lines += [{"region": "E", "itemcode": "new", "date_": date(2023, 1, 1)}]
    lines += [{"region": "N", "date_": date(2022, 6, 1), "totalprice": 1}]
    return write_sales(tmp_path_factory.mktemp("panel"), lines)


def test_pooled_linear_forecast_matches_least_squares(spark, sales, tmp_path):
    panel = to_pandas(forecasting.item_revenue_forecast(spark, sales, str(tmp_path)))
    train, test, future = (
        panel[panel.split == name] for name in ("train", "test", "future")
    )
    assert len(test) == math.ceil((len(train) + len(test)) / 5)
    assert (
        set(future.time_index) == set(range(37, 43))
        and np.isfinite(panel.predicted).all()
    )
    assert len(future) == 6 * panel.groupby(["region", "itemcode"]).ngroups
    assert list(future.forecast) == list(future.predicted.clip(lower=0))

    design_matrix = pd.get_dummies(
        train[["region", "itemcode", "time_index"]]
    ).to_numpy(float)
    ols_fitted = design_matrix @ np.linalg.lstsq(design_matrix, train.revenue)[0]
    squared_errors = [
        np.square(train.revenue - fitted).sum()
        for fitted in (train.predicted, ols_fitted)
    ]
    assert squared_errors[0] == pytest.approx(squared_errors[1], rel=1e-4)

    (metrics,) = read_json(tmp_path / "test_errors.json")
    assert metrics["mae"] == pytest.approx((test.predicted - test.revenue).abs().mean())
    totals = sql_to_pandas(
        "SELECT * FROM forecast_totals ORDER BY region, itemcode", str(tmp_path)
    )
    expected = future.groupby(["region", "itemcode"]).predicted.sum().clip(lower=0)
    assert list(totals.total) == pytest.approx(list(expected))


def test_knn_forecast_averages_five_nearest_neighbours(spark, sales):
    panel = to_pandas(forecasting.item_revenue_knn_forecast(spark, sales))
    train = panel[panel.split == "train"]
    assert train.predicted.isna().all()
    regions, item_codes, time_indices, revenues = (
        train[name].to_numpy() for name in train.columns[:4]
    )
    for row in panel[panel.split != "train"].itertuples():
        mismatches = (regions != row.region).astype(int) + (item_codes != row.itemcode)
        sq_distances = (
            2 * mismatches
            + np.square(time_indices - row.time_index) / time_indices.var()
        )
        cutoff = np.sort(sq_distances)[4]
        closer_revenues = revenues[sq_distances < cutoff]
        tied_revenues = np.sort(revenues[sq_distances == cutoff])
        n_remaining = 5 - len(closer_revenues)
        lower_bound = tied_revenues[:n_remaining].sum()
        upper_bound = tied_revenues[-n_remaining:].sum()
        assert (
            lower_bound - 1e-6
            <= 5 * row.predicted - closer_revenues.sum()
            <= upper_bound + 1e-6
        )


def test_lag_forecast_fits_training_data(spark, awkward):
    monthly = to_pandas(forecasting.lag_revenue_forecast(spark, awkward)).sort_values(
        "month_end"
    )
    assert list(monthly.split) == ["train"] * 28 + ["test"] * 6
    assert list(monthly.lag_1[1:]) == list(monthly.revenue[:-1])
    train = monthly[monthly.split == "train"]
    for column in ("predicted", "predicted_ahead"):
        assert monthly[column].between(train.revenue.min(), train.revenue.max()).all()
        assert np.square(train[column] - train.revenue).mean() <= train.revenue.var(
            ddof=0
        )


def test_lag_forecast_is_null_without_training_data(spark, tmp_path):
    lines = [{"date_": date(2024, month, 1), "totalprice": month} for month in (1, 5)]
    forecast_df = forecasting.lag_revenue_forecast(spark, write_sales(tmp_path, lines))
    assert (
        forecast_df.select("predicted", "predicted_ahead").collect()
        == [(None, None)] * 3
    )
