"""Tests comparing the nearest-neighbour join with a brute-force search."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_matches_sql, sql_to_pandas, to_pandas, write_sales
from tillworks.plans import profitability
from tillworks.plans.profitability_sql import KNN_GRID_SEARCH, REQUEST_KNN_SCORES
from tillworks.runtime import checkpoint

K = 5


def brute_force_neighbours(queries, candidates, scales) -> dict[tuple, list[int]]:
    num_numeric = len(scales)
    sq_distances = np.square(
        (queries[:, None, :num_numeric] - candidates[:, :num_numeric]) / scales
    ).sum(axis=2)
    sq_distances += 2 * (
        queries[:, None, num_numeric:] != candidates[:, num_numeric:]
    ).sum(axis=2)
    nearest = np.argsort(sq_distances, axis=1, kind="stable")[:, :K]
    return dict(zip(map(tuple, queries.tolist()), nearest.tolist(), strict=True))


def test_approximate_search_has_high_recall(spark, large):
    approx_pdf = to_pandas(profitability.approx_nearest_customers(spark, large))
    kth_distances = (
        sql_to_pandas(REQUEST_KNN_SCORES, large)
        .set_index("request_id")
        .farthest_distance
    )
    assert approx_pdf.groupby("request_id").userid.nunique().to_dict() == dict.fromkeys(
        kth_distances.index, K
    )
    is_true_neighbour = approx_pdf.distance <= approx_pdf.request_id.map(
        kth_distances
    ) * (1 + 1e-9)
    assert is_true_neighbour.mean() == pytest.approx(1, abs=0.05)


def test_grid_search_imputes_null_recency_with_mean(spark, tmp_path):
    # Profitable customers have either a mid-range recency or a null date.
    lines = [
        {
            "userid": user_id,
            "date_": None if days is None else date(2024, 1, 1) + timedelta(days),
            "amount": 1,
            "unitprice": 1 if days is None or 30 < days < 70 else 100,
            "totalprice": 10,
        }
        for user_id, days in enumerate([0, 100, 41, None, 7, 89, 58, None] * 5)
    ]
    data_dir = write_sales(tmp_path, lines)
    results_df = profitability.knn_grid_search(spark, data_dir)
    assert_matches_sql(results_df, KNN_GRID_SEARCH, data_dir)
    assert results_df.where("k = 3 AND weighting = 'uniform'").first().mean_f1 == 1
