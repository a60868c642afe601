"""Test reports against expected values for four hand-built clients, and check forecast quality on generated data."""

import math
from datetime import date, datetime
from itertools import pairwise
from statistics import fmean

import pytest

from stillhere.operators.quality import dimension_stability, audit_duplicate_days
from stillhere.plans import accuracy, audience, quality, summaries
from stillhere.schemas import DIMENSIONS
from tests.brute_force import ExactPosterior
from tests.support import (
    DELIVERY_SCHEMA,
    WAREHOUSE_SCHEMA,
    assert_same_rows,
    june,
    make_lake_source,
    make_lake_row,
    make_warehouse_row,
    write_rows,
)

OLD = (1.0, 1.0, 0.5, 3.0)
NEW = (0.75, 1.25, 0.25, 1.5)

# Sample bucket, country and active days per client. Days are numbered from 1 June, so 31 is 1 July.
VISITS = {
    "daily": ("1", "GB", range(1, 66)),
    "back": ("2", "GB", [10, 33]),
    "once": ("2", "US", [1]),
    "new": ("1", "US", [32]),
}

# Recency, frequency and age of the clients seen as of 30 June.
PATTERNS = {"daily": (29, 29, 29), "back": (0, 0, 20), "once": (0, 0, 29)}
DAILY, BACK, ONCE = KNOWN = [
    ExactPosterior(NEW, *pattern) for pattern in PATTERNS.values()
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("four-clients")
    lake_rows = [
        make_lake_row(client_id, june(day), bucket, country=country)
        for client_id, (bucket, country, days) in VISITS.items()
        for day in days
    ]
    write_rows(data_dir / "clients_daily.parquet", lake_rows)
    warehouse_rows = [
        make_warehouse_row(client_id, june(1)) for client_id in ("daily", "extra")
    ]
    write_rows(data_dir / "warehouse_daily.parquet", warehouse_rows, WAREHOUSE_SCHEMA)
    late_rows = [make_lake_row("once", june(29), "2"), make_lake_row("daily", june(5))]
    late_rows = [
        {"delivery_id": i, "received_at": datetime(2024, 7, 1), **row}
        for i, row in enumerate(late_rows)
    ]
    write_rows(data_dir / "late_deliveries.parquet", late_rows, DELIVERY_SCHEMA)
    param_columns = ("submission_date_s3", "alpha", "beta", "gamma", "delta")
    param_rows = [
        dict(zip(param_columns, row))
        for row in ((date(2024, 1, 15), *OLD), (june(25), *NEW))
    ]
    write_rows(data_dir / "model_params.parquet", param_rows, None)
    return lambda plan, where="true": plan(spark, str(data_dir)).where(where)


def compute_error_metrics(posteriors, actual_days, horizon):
    errors = [
        posterior.expected_days(horizon) - days
        for posterior, days in zip(posteriors, actual_days, strict=True)
    ]
    mse = fmean(error**2 for error in errors)
    return (
        len(errors),
        sum(actual_days),
        sum(errors) + sum(actual_days),
        fmean(map(abs, errors)),
        math.sqrt(mse),
    )


def test_holdout_errors_by_horizon_segment_and_history(report):
    expected_by_horizon = [
        (days, *compute_error_metrics(KNOWN, [days, 1, 0], days))
        for days in (7, 14, 21, 28)
    ]
    assert_same_rows(report(accuracy.holdout_errors), expected_by_horizon)
    assert_same_rows(
        report(accuracy.segment_holdout_errors),
        [
            ("GB", "Linux", *compute_error_metrics([DAILY, BACK], [14, 1], 14)[:4]),
            ("US", "Linux", *compute_error_metrics([ONCE], [0], 14)[:4]),
        ],
    )
    assert_same_rows(
        report(accuracy.holdout_calibration, "axis = 'n'"),
        [
            ("n", 20, 1, 1.0, BACK.expected_days(14)),
            ("n", 29, 2, 7.0, compute_error_metrics([DAILY, ONCE], [0, 0], 14)[3]),
        ],
    )


def test_holdout_errors_by_window_length_and_run_date(report):
    assert_same_rows(
        report(accuracy.window_length_comparison),
        [
            (days, *compute_error_metrics(KNOWN, [14, 1, 0], 14))
            for days in (30, 60, 90, 120)
        ],
    )
    june_2_posteriors = [ExactPosterior(OLD, 1, 1, 1), ExactPosterior(OLD, 0, 0, 1)]
    assert_same_rows(
        report(accuracy.rolling_backtest, "run_date = '2024-06-02'"),
        [
            (
                june(2),
                date(2024, 1, 15),
                *compute_error_metrics(june_2_posteriors, [14, 0], 14),
            )
        ],
    )


def test_return_probability_calibration_and_ranking(report):
    p_daily, p_back, p_once = (posterior.prob_return(28) for posterior in KNOWN)
    assert_same_rows(
        report(accuracy.mau_reliability, "bin = 9"),
        [(9, 1, 1, p_daily, (1 - p_daily) ** 2)],
    )
    assert_same_rows(
        report(accuracy.mau_recalibration),
        [
            (int(100 * prob), 1, returned, float(returned))
            for prob, returned in ((p_daily, 1), (p_back, 1), (p_once, 0))
        ],
    )
    expected_aucs = {
        "prob_active": 1.0,
        "prob_mau": 1.0,
        "frequency": 0.75,
        "max_day": 1.0,
    }
    assert_same_rows(
        report(accuracy.score_ranking_auc),
        [(name, 2, 1, auc) for name, auc in expected_aucs.items()],
    )
    assert_same_rows(
        report(accuracy.return_after_silence),
        [(0, 1, 1, p_daily, 2 / 3), (20, 1, 1, p_back, 0.5), (29, 1, 0, p_once, 0.0)],
    )


def test_aggregate_audience_forecasts(report):
    two_day_total, three_day_total = (
        sum(posterior.expected_days(days) for posterior in KNOWN) for days in (2, 3)
    )
    assert_same_rows(
        report(accuracy.daily_active_forecast, "submission_date = '2024-07-03'"),
        [(june(33), three_day_total - two_day_total, 2, three_day_total, 4)],
    )
    returning_mau = sum(posterior.prob_return(28) for posterior in KNOWN)
    assert_same_rows(
        report(accuracy.total_mau_forecast),
        [
            ("known", returning_mau, 2),
            ("newcomers", 1.0, 1),
            ("all", returning_mau + 1, 3),
        ],
    )
    totals = (
        sum(posterior.prob_alive() for posterior in KNOWN),
        returning_mau,
        sum(posterior.expected_days(28) for posterior in KNOWN),
    )
    assert_same_rows(
        report(audience.segment_forecast, "n_clients = 3").drop("grain"),
        [(None, None, 3, *totals)],
    )
    assert_same_rows(
        report(audience.mau_forecast_by_bucket, "sample_id = '1'"),
        [("1", 1, DAILY.prob_return(28), 100 * DAILY.prob_return(28) / returning_mau)],
    )


def test_prediction_intervals_cover_at_least_90_percent(report):
    intervals = {
        row.client_id: row for row in report(accuracy.active_days_ranges).collect()
    }
    assert {client_id: row.n_holdout for client_id, row in intervals.items()} == {
        "daily": 28,
        "back": 1,
        "once": 0,
    }
    assert {row.outcome for row in intervals.values()} == {"within"}
    assert intervals["once"].days_median == 0 and intervals["daily"].days_median > 25
    assert all(0.9 <= row.prob_within <= 1 for row in intervals.values())


def test_stored_parameter_diagnostics(report):
    assert_same_rows(
        report(
            accuracy.params_in_force, "submission_date IN ('2024-06-10', '2024-06-25')"
        ),
        [(june(10), 2, date(2024, 1, 15), 147, *OLD), (june(25), 1, june(25), 0, *NEW)],
    )
    old_scores, new_scores = (
        [ExactPosterior(params, *pattern).prob_alive() for pattern in PATTERNS.values()]
        for params in (OLD, NEW)
    )
    abs_diffs = [abs(a - b) for a, b in zip(old_scores, new_scores)]
    assert_same_rows(
        report(accuracy.params_change_impact, "score = 'prob_active'"),
        [
            (
                "prob_active",
                fmean(old_scores),
                fmean(new_scores),
                fmean(abs_diffs),
                max(abs_diffs),
            )
        ],
    )
    expected_zero_frequency = float(2 * ONCE.likelihood + BACK.likelihood)
    assert_same_rows(
        report(accuracy.frequency_goodness_of_fit, "frequency = 0"),
        [(0, 2, expected_zero_frequency)],
    )


def test_score_changes_between_runs(report):
    prior_week_forecast = ExactPosterior(OLD, 0, 0, 13).expected_days(28)
    top_risk_df = report(audience.at_risk_clients, "risk_rank = 1")
    assert_same_rows(
        top_risk_df, [("back", "2", 1, prior_week_forecast, BACK.expected_days(28))]
    )
    prior_bin, once_bin, back_bin = (
        int(5 * posterior.prob_alive())
        for posterior in (ExactPosterior(OLD, 0, 0, 1), ONCE, BACK)
    )
    assert_same_rows(
        report(audience.score_migration),
        [(4, 4, 1), (prior_bin, once_bin, 1), (-1, back_bin, 1)],
    )


def test_active_users_retention_and_growth_accounting(report):
    assert_same_rows(
        report(
            audience.rolling_active_users,
            "submission_date IN ('2024-06-16', '2024-06-29', '2024-07-03')",
        ),
        [(june(16), 1, 2, 3, 0), (june(29), 1, 1, 2, 1), (june(33), 2, 3, 3, 0)],
    )
    cohorts_df = report(audience.cohort_retention, "week_number = 2").select(
        "n_clients", "n_retained", "retention"
    )
    assert_same_rows(cohorts_df, [(2, 1, 0.5), (1, 0, 0.0), (1, 0, 0.0)])
    weeks = sorted(report(audience.growth_accounting).collect())
    assert (june(31), 3, 1, 1, 1, 0) in weeks
    assert all(
        curr.n_active - prev.n_active == curr.n_new + curr.n_resurrected - curr.n_lost
        for prev, curr in pairwise(weeks)
    )


def test_input_data_quality_reports(report):
    assert_same_rows(
        report(
            quality.partition_health,
            "submission_date IN ('2024-05-31', '2024-06-01', '2024-06-08')",
        ),
        [
            (june(0), 0, 0, 0, 0, "missing"),
            (june(1), 2, 2, 2, 0, "ok"),
            (june(8), 1, 1, 1, 2, "ok"),
        ],
    )
    assert_same_rows(
        report(quality.source_reconciliation, "in_both > 0"), [(june(1), 1, 1, 1)]
    )
    assert_same_rows(
        report(quality.stale_run_dates, "n_clients_changed > 0"),
        [(june(29), 1, 1), (june(30), 1, 1)],
    )
    extract_counts_df = report(summaries.activity_extract).groupBy("client_id").count()
    assert_same_rows(
        extract_counts_df, [("daily", 44), ("back", 2), ("once", 1), ("new", 1)]
    )


@pytest.mark.parametrize("other", ["os22305448ObGUZi", "os037488PlxGjkAG"])
def test_distinct_values_are_detected_despite_hash_collisions(spark, tmp_path, other):
    # These synthetic OS names collide with "Windows_NT_10.00" under a 64-bit hash of the value or of the row.
    lake = make_lake_source(
        tmp_path,
        [make_lake_row("a", june(1), os=name) for name in ("Windows_NT_10.00", other)],
    )
    activity_df = lake.read(spark, None, dims=DIMENSIONS)
    assert_same_rows(
        dimension_stability(activity_df).where("n_changing > 0"), [("os", 1, 0, 0, 1)]
    )
    assert_same_rows(audit_duplicate_days(activity_df), [("a", "1", 2, 1, 2, 1, True)])


def test_weekday_adjustment_reduces_forecast_error(spark, small_dir):
    rows = accuracy.weekday_adjusted_forecast(spark, small_dir).collect()
    baseline_mae = fmean(abs(row.expected_active - row.actual_active) for row in rows)
    adjusted_mae = fmean(abs(row.adjusted_active - row.actual_active) for row in rows)
    assert adjusted_mae < 0.75 * baseline_mae
