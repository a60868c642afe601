"""Test the accuracy of sketches, samples and ML models against exact results or holdout data."""

import math

import numpy as np
import pytest

from stillhere.operators import learning
from stillhere.operators.quality import find_heavy_hitters
from stillhere.plans import (
    audience,
    audience_sql,
    common_sql,
    quality,
    quality_sql,
    scores,
    summaries,
)
from stillhere.plans.dataset import WINDOW
from stillhere.session import create_small_dataframe
from tests.support import assert_same_rows, run_sql, fetch_sql_rows


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_mau_is_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, audience_sql.EXACT_ROLLING_MAU)
    }
    estimates = {
        row[:2]: row[2]
        for row in audience.approx_rolling_mau(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = run_sql(data_dir, f"FROM {common_sql.SCORED}")
    rows = audience.approx_score_quantiles(spark, data_dir).collect()
    assert len(rows) == 20
    for score_col, quantile, estimate in rows:
        values = exact[score_col].to_numpy()
        assert np.mean(values < estimate * (1 - 1e-9)) <= quantile + 0.01
        assert np.mean(values <= estimate * (1 + 1e-9)) >= quantile - 0.01


def assert_heavy_hitters(estimates: dict, exact: dict, min_share: float) -> None:
    threshold = min_share * sum(exact.values())
    assert {
        client for client, row_count in exact.items() if row_count >= threshold
    } <= estimates.keys()
    assert all(exact[client] >= threshold / 2 for client in estimates)
    assert estimates == pytest.approx(
        {client: exact[client] for client in estimates}, abs=threshold / 2
    )


def test_finds_all_shared_client_ids(spark, data_dir):
    estimates = dict(quality.approx_shared_client_ids(spark, data_dir).collect())
    assert_heavy_hitters(
        estimates, dict(fetch_sql_rows(data_dir, quality_sql.ROWS_PER_CLIENT_ID)), 0.001
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    client_id_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(100_000, numPartitions=7).selectExpr(
        f"{client_id_expr} AS client_id"
    )
    assert_heavy_hitters(
        dict(find_heavy_hitters(df, 0.01).collect()),
        dict(df.groupBy("client_id").count().collect()),
        0.01,
    )
    assert find_heavy_hitters(df.where("client_id = 'nobody'")).isEmpty()


def test_samples_ten_percent_of_clients_with_exact_summaries(spark, data_dir):
    all_clients = fetch_sql_rows(
        data_dir,
        f"SELECT client_id, sample_id, {common_sql.SUMMARY_COLUMNS} FROM {common_sql.clients()}",
    )
    sampled = [
        tuple(row) for row in summaries.sample_clients(spark, data_dir).collect()
    ]
    assert set(sampled) < set(all_clients) and len(set(sampled)) == len(sampled)
    assert len(sampled) == pytest.approx(
        len(all_clients) / 10, abs=1.5 * math.sqrt(len(all_clients))
    )


def pairwise_auc(predictions: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.sign(predictions[labels, None] - predictions[~labels])) / 2 + 0.5


def test_classifier_predicts_returns_in_holdout_month(spark, data_dir):
    holdout_sql = common_sql.with_holdout_days(common_sql.clients())
    actual_days_expr = common_sql.actual_days(28)
    ground_truth = fetch_sql_rows(
        data_dir,
        f"SELECT client_id, sample_id, recency - n, {actual_days_expr} FROM {holdout_sql}",
    )
    predictions = {
        row[:2]: row.prob_return
        for row in scores.return_classifier(spark, data_dir).collect()
    }
    assert predictions.keys() == {row[:2] for row in ground_truth}

    probabilities, recency_baseline, actual_days = np.array(
        [(predictions[row[:2]], *row[2:]) for row in ground_truth]
    ).T
    returned = actual_days > 0
    assert (
        pairwise_auc(probabilities, returned)
        > pairwise_auc(recency_baseline, returned) - 0.03
    )
    assert np.mean((probabilities - returned) ** 2) < np.var(returned)


def test_classifier_ignores_activity_after_window(awkward):
    histories = (
        awkward.history(WINDOW.widened(before=28, after=extra_days), ["os"])
        for extra_days in (0, 28)
    )
    assert_same_rows(
        *(learning.predict_returns(history, WINDOW) for history in histories),
        tolerance=1e-6,
    )


def test_segments_are_compact_and_clients_are_assigned_to_nearest_centroid(
    spark, data_dir
):
    clients = scores.usage_segments(spark, data_dir).collect()
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT client_id, sample_id, prob_active, prob_daily_usage FROM {common_sql.SCORED}",
    )
    assert_same_rows([row[:4] for row in clients], exact)

    points = np.array([row[2:4] for row in clients])
    assignments = np.array([row.segment for row in clients])
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert np.all(assigned_distances <= distances.min(axis=1) + 0.01)
    assert (
        np.sum(assigned_distances**2) <= np.sum((points - points.mean(axis=0)) ** 2) / 4
    )


def test_assigns_one_segment_per_distinct_point_for_small_input(spark):
    scored_df = create_small_dataframe(
        spark,
        [(1.0, 0.9), (0.1, 0.2), (1.0, 0.9)],
        "prob_active double, prob_daily_usage double",
    )
    assert_same_rows(
        learning.assign_usage_segments(scored_df),
        [(1.0, 0.9, 1), (0.1, 0.2, 0), (1.0, 0.9, 1)],
    )
    assert learning.assign_usage_segments(scored_df.limit(0)).isEmpty()
