"""Validate scores against exact rational arithmetic and simulated clients."""

import math
import random
from statistics import fmean

import pytest

from stillhere.functions import model
from stillhere.operators.lifetime import remaining_lifetime
from stillhere.operators.scoring import (
    ParamsBy,
    pattern_scores,
    with_posterior,
    score,
    survival_outlook,
)
from stillhere.params import ModelParams
from stillhere.schemas import PATTERN_COLUMNS
from stillhere.session import create_small_dataframe
from tests.brute_force import ExactPosterior, log_likelihood, simulate_days
from tests.support import PATTERN_SCHEMA, assert_same_rows

TYPICAL_PARAMS = ModelParams(0.75, 1.25, 0.25, 1.5)
MODELS = {
    "usual": TYPICAL_PARAMS,
    "gamma is one": ModelParams(0.875, 1.0, 1.0, 9.0),
    "extreme": ModelParams(30.0, 70.0, 2**-9, 2**-5),
    "quick to leave": ModelParams(2**-10, 2**-8, 40.0, 0.5),
}
CASES = [
    (0, 0, 0),
    (0, 0, 1),
    (1, 1, 1),
    (0, 0, 119),
    (3, 2, 10),
    (100, 50, 119),
    (60, 60, 119),
    (119, 119, 119),
]

# The short window precomputes every state; the long one is too large for that and uses only observed states.
WINDOW_LENGTHS = [120, 5000]


def exact_scores(params, pattern) -> tuple:
    posterior = ExactPosterior(params, *pattern)
    expected_days = posterior.expected_days(1), posterior.expected_days(28)
    return (
        posterior.prob_alive(),
        *expected_days,
        posterior.mean_usage(),
        posterior.mean_leave(),
        posterior.prob_return(28),
    )


@pytest.mark.parametrize("window_days", WINDOW_LENGTHS)
@pytest.mark.parametrize("name", MODELS)
def test_scores_match_exact_posterior(spark, name, window_days):
    scored_df = score(
        create_small_dataframe(spark, CASES, PATTERN_SCHEMA),
        MODELS[name],
        window_days,
        horizons=(1, 28),
    )
    assert_same_rows(
        scored_df,
        [(*pattern, *exact_scores(MODELS[name], pattern)) for pattern in CASES],
        tolerance=1e-11,
    )


@pytest.mark.parametrize("window_days", WINDOW_LENGTHS)
def test_rows_can_have_different_parameters(spark, window_days):
    rows = [(name, *pattern) for name in MODELS for pattern in CASES[:5]]
    summary_df = create_small_dataframe(spark, rows, f"name string, {PATTERN_SCHEMA}")
    scored_df = score(
        summary_df, ParamsBy("name", MODELS), window_days, horizons=(1, 28)
    )
    assert_same_rows(
        scored_df,
        [
            (name, *pattern, *exact_scores(MODELS[name], pattern))
            for name, *pattern in rows
        ],
    )


@pytest.mark.parametrize("window_days", WINDOW_LENGTHS)
def test_invalid_patterns_are_retained_with_null_scores(spark, window_days):
    invalid_patterns = [
        (None, None, None),
        (2, 3, 10),
        (1, 1, window_days),
        (1, window_days + 5, 2),
    ]
    scored_df = score(
        create_small_dataframe(spark, invalid_patterns, PATTERN_SCHEMA),
        TYPICAL_PARAMS,
        window_days,
        horizons=(),
    )
    assert_same_rows(
        scored_df, [(*pattern, None, None, None, None) for pattern in invalid_patterns]
    )


def test_log_likelihood_does_not_underflow_on_long_histories(spark):
    patterns = [(3000, 1500, 3001), (2000, 2000, 4000), (0, 0, 4000)]
    scored_df = with_posterior(
        create_small_dataframe(spark, patterns, PATTERN_SCHEMA), TYPICAL_PARAMS, 5000
    ).select(*PATTERN_COLUMNS, "log_likelihood")
    assert_same_rows(
        scored_df,
        [(*pattern, log_likelihood(TYPICAL_PARAMS, *pattern)) for pattern in patterns],
    )


def test_sequence_probabilities_sum_to_one(spark):
    totals = [0.0] * 25
    for row in pattern_scores(spark, TYPICAL_PARAMS, 25).collect():
        n_sequences = (
            math.comb(row.recency - 1, row.frequency - 1) if row.frequency else 1
        )
        totals[row.n] += n_sequences * row.likelihood
        assert 0 < row.prob_mau <= row.prob_active <= 1
        assert (row.prob_active == 1) == (row.recency == row.n)
    assert totals == pytest.approx([1.0] * 25, abs=1e-12)


def test_scores_predict_simulated_client_activity(spark):
    rng = random.Random(1)
    histories = (simulate_days(rng, TYPICAL_PARAMS, 3 + 7) for _ in range(200_000))
    holdout_counts = [
        len(days) - 2
        for days in histories
        if [day for day in days if day <= 3] == [0, 1]
    ]
    scored_row = score(
        create_small_dataframe(spark, [(1, 1, 3)], PATTERN_SCHEMA),
        TYPICAL_PARAMS,
        horizons=[7],
        mau_days=7,
    ).first()
    assert scored_row.e_total_days_in_next_7_days == pytest.approx(
        fmean(holdout_counts), abs=0.06
    )
    assert scored_row.prob_mau == pytest.approx(
        fmean(count > 0 for count in holdout_counts), abs=0.02
    )


def test_survival_outlook_matches_exact_posterior_at_each_horizon(spark):
    outlook_df = survival_outlook(
        create_small_dataframe(spark, CASES[:5], PATTERN_SCHEMA),
        TYPICAL_PARAMS,
        (0, 1, 90),
        keys=PATTERN_COLUMNS,
    )
    expected = [
        (
            *pattern,
            days,
            posterior.prob_alive(days),
            posterior.expected_days(days),
            posterior.prob_return(days),
        )
        for pattern in CASES[:5]
        for posterior in [ExactPosterior(TYPICAL_PARAMS, *pattern)]
        for days in (0, 1, 90)
    ]
    assert_same_rows(outlook_df, expected)


def test_remaining_lifetime_matches_brute_force(spark):
    summary_df = create_small_dataframe(
        spark, [*CASES, (None, None, None)], PATTERN_SCHEMA
    )
    expected = [(None,) * 5]
    for pattern in CASES:
        posterior = ExactPosterior(TYPICAL_PARAMS, *pattern)
        survival_probs = [posterior.prob_alive(days) for days in range(61)]
        median = next((days for days in range(41) if survival_probs[days] <= 0.5), None)
        usage_rate = posterior.expected_days(1) / survival_probs[1]
        expected.append(
            (
                *pattern,
                median,
                sum(
                    0.5**days * usage_rate * survival_probs[days]
                    for days in range(1, 61)
                ),
            )
        )
    assert {0, None} < {row[3] for row in expected}
    assert_same_rows(
        remaining_lifetime(
            summary_df,
            TYPICAL_PARAMS,
            max_days=40,
            daily_discount=0.5,
            keys=PATTERN_COLUMNS,
        ),
        expected,
    )


@pytest.mark.parametrize("bad", [0, -1, math.inf, math.nan])
def test_parameters_must_be_positive_and_finite(bad):
    with pytest.raises(ValueError, match="gamma"):
        ModelParams(1, 1, bad, 1)


def test_negative_horizon_is_rejected():
    with pytest.raises(ValueError, match="negative"):
        model.survival(-1)
