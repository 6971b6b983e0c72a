"""Test customer segmentation and models on held-out data, and against NumPy where an exact solution exists."""

import math
from datetime import date

import numpy as np
import pytest

from tests.support import (
    mark_job_run,
    read_json,
    roc_auc,
    sql_to_pandas,
    to_pandas,
    write_sales,
    write_table,
)
from tillworks.errors import ModelNotFoundError
from tillworks.plans import customers, profitability
from tillworks.plans.customers_sql import BUYING_FEATURES, FORWARD_LABELS, RFM_BY_LINES
from tillworks.sources.schemas import SCORING_REQUESTS, UPLOADS

RFM_COLUMNS = ["recency", "frequency", "monetary"]
PURCHASE_FEATURES = [*RFM_COLUMNS, "avg_line_total", "item_count"]


def standardised(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


def pairwise_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def held_out(scored, test_fraction: float):
    test = scored[scored.split == "test"]
    assert len(test) == math.ceil(round(test_fraction * len(scored), 6))
    return test


@pytest.mark.parametrize(
    "features",
    [
        pytest.param(
            RFM_COLUMNS, marks=mark_job_run(customers.rfm_kmeans_segments, "medium")
        ),
        pytest.param(
            PURCHASE_FEATURES,
            marks=mark_job_run(customers.behaviour_kmeans_segments, "medium"),
        ),
    ],
)
def test_segments_converge_and_are_ordered_by_spend(run, features):
    segmented = run.rows
    points = standardised(segmented[features].to_numpy(float))
    centroids = np.array(
        [points[segmented.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = pairwise_distances(points, centroids)
    assert (distances.argmin(axis=1) == segmented.segment).mean() >= 0.99
    assert list(segmented.distance) == pytest.approx(
        distances[segmented.index, segmented.segment]
    )
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert sum(
        row["customers"] for row in read_json(run.output / "segments.json")
    ) == len(segmented)


@pytest.mark.parametrize("spends", [[1, 2, 3, 1e9], [1, 1e9], [1]])
def test_spend_outlier_does_not_cause_empty_segments(spark, tmp_path, spends):
    lines = [
        {"userid": n, "date_": date(2024, 1, 1), "totalprice": spend}
        for n, spend in enumerate([1] * 50 + spends)
    ]
    segmented = to_pandas(
        customers.rfm_kmeans_segments(spark, write_sales(tmp_path, lines))
    )
    assert dict(zip(segmented.segment, segmented.monetary, strict=True)) == dict(
        enumerate(spends)
    )


@mark_job_run(customers.kmeans_elbow, "medium")
def test_elbow_inertia_matches_converged_centroids(run):
    points = standardised(
        sql_to_pandas(BUYING_FEATURES, run.data_dir)[PURCHASE_FEATURES].to_numpy(float)
    )
    assert list(run.rows.k) == list(map(len, run.rows.centres)) == list(range(2, 10))
    for k, inertia, centroids in run.tuples:
        distances = pairwise_distances(points, np.array(centroids))
        assert inertia == pytest.approx(
            np.square(distances.min(axis=1)).sum(), rel=1e-3
        )
        cluster_means = np.array(
            [points[distances.argmin(axis=1) == n].mean(axis=0) for n in range(k)]
        )
        assert (
            np.square(pairwise_distances(points, cluster_means).min(axis=1)).sum()
            >= 0.99 * inertia
        )


@mark_job_run(customers.customer_pca, "awkward")
def test_pca_matches_numpy_svd(run):
    features = sql_to_pandas(BUYING_FEATURES, run.data_dir).sort_values("userid")
    points = standardised(features[PURCHASE_FEATURES].to_numpy(float))
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    actual = run.rows.sort_values("userid")
    for i, component in enumerate(components[:2], start=1):
        sign = np.sign(component[np.abs(component).argmax()])
        assert list(actual[f"pc{i}"]) == pytest.approx(points @ component * sign)
        explained_variance_ratio = (
            singular_values[i - 1] ** 2 / np.square(singular_values).sum()
        )
        assert list(actual[f"pc{i}_share"].unique()) == pytest.approx(
            [explained_variance_ratio]
        )


def test_batch_scores_match_l2_regularised_logistic_regression(spark, medium, tmp_path):
    train = sql_to_pandas(RFM_BY_LINES, medium).fillna(0)
    features = train[RFM_COLUMNS].to_numpy(float)
    labels = train.is_profit.to_numpy()
    design_matrix = np.c_[standardised(features), np.ones(len(features))]
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1, 1, 1, 0])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design_matrix @ beta))
        hessian = design_matrix.T * (weights * p * (1 - p)) @ design_matrix + penalty
        beta -= np.linalg.solve(
            hessian, design_matrix.T @ (weights * (p - labels)) + penalty @ beta
        )

    requests = sql_to_pandas(
        "SELECT * FROM scoring_requests ORDER BY request_id", medium
    )
    request_features = (
        requests[RFM_COLUMNS].to_numpy() - features.mean(axis=0)
    ) / features.std(axis=0)
    expected = 1 / (1 + np.exp(-request_features @ beta[:3] - beta[3]))
    scored = to_pandas(
        profitability.batch_score_requests(spark, medium, str(tmp_path / "out"))
    )
    scored = scored.sort_values("request_id")
    assert list(scored.probability) == pytest.approx(expected, abs=1e-7, nan_ok=True)

    invalid_requests = [
        {"request_id": 1, "recency": 1, "frequency": 1, "monetary": math.inf}
    ]
    data_dir = write_table(tmp_path / "in", SCORING_REQUESTS, invalid_requests)
    model_dir = str(tmp_path / "out/models")
    predictions_df = profitability.batch_score_requests(
        spark, data_dir, model_dir=model_dir
    )
    assert predictions_df.collect() == [(1, None, None)]
    with pytest.raises(ModelNotFoundError):
        profitability.batch_score_requests(
            spark, data_dir, model_dir=model_dir, model_name="other"
        )


@mark_job_run(profitability.customer_profit_training, "large")
def test_profit_training_reports_held_out_metrics(run):
    test = held_out(run.rows, 0.2)
    for metrics in read_json(run.output / "model_comparison.json"):
        probability = test[f"{metrics['model']}_prob"]
        assert metrics["auc"] == pytest.approx(roc_auc(test.label, probability))
        assert metrics["accuracy"] == pytest.approx(
            ((probability > 0.5) == test.label).mean()
        )
        assert metrics["auc"] >= 0.72
    assert np.sum(read_json(run.output / "confusion_matrices.json")["forest"]) == len(
        test
    )
    assert len(list((run.output / "exploration").glob("*.json"))) == 4
