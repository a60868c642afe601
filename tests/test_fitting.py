"""Test model fitting against a brute-force objective and on clients simulated from known parameters."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, rand

from stillhere.errors import ConvergenceError, InsufficientClientsError
from stillhere.functions.newton import Derivatives, minimise
from stillhere.operators import fit_studies
from stillhere.operators.bootstrap import resample_patterns, bootstrap_return_shares
from stillhere.operators.fitting import (
    FitSpec,
    PatternTable,
    fit_groups_adaptive,
    fit_groups_in_tasks,
    fit_in_task,
)
from stillhere.operators.patterns import pattern_counts
from stillhere.params import ModelParams
from stillhere.schemas import PATTERN_COLUMNS
from stillhere.session import create_small_dataframe
from tests.brute_force import assert_local_minimum, objective, simulate_pattern
from tests.support import PATTERN_SCHEMA, assert_same_rows

TRUE_PARAMS = ModelParams(1.2, 0.75, 0.66, 2.78)


def simulate_patterns(
    count: int, seed: int = 0, params=TRUE_PARAMS, **kwargs
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        simulate_pattern(rng, params, rng.randrange(25), **kwargs) for _ in range(count)
    ]


def count_patterns(clients) -> list[tuple]:
    return [(*pattern, count) for pattern, count in Counter(clients).items()]


def make_pattern_counts_pdf(clients) -> pd.DataFrame:
    return pd.DataFrame(count_patterns(clients), columns=[*PATTERN_COLUMNS, "n_custs"])


def central_differences(function, point: np.ndarray, step: float = 1e-4) -> np.ndarray:
    return np.array(
        [
            (function(point + offset) - function(point - offset)) / (2 * step)
            for offset in step * np.eye(4)
        ]
    )


def test_fit_recovers_true_params_from_simulated_clients(spark):
    patterns = count_patterns(simulate_patterns(100_000))
    table = PatternTable(
        create_small_dataframe(
            spark, patterns, f"{PATTERN_SCHEMA}, n_custs bigint"
        ).repartition(5)
    )
    fit = table.fit(FitSpec(penalizer=0))
    assert [*fit.params] == pytest.approx([*TRUE_PARAMS], rel=0.05)
    assert (fit.n_users, fit.n_patterns) == (100_000, len(patterns))
    assert fit.objective == pytest.approx(objective(fit.params, patterns, 0), rel=1e-11)
    assert_local_minimum(fit.params, patterns, 0)


@pytest.mark.parametrize(
    "start",
    [(1e-3, 1e-3, 1e-3, 1e-3), (100, 100, 100, 100), (50, 0.01, 0.01, 50)],
    ids=str,
)
def test_optimizer_converges_to_same_minimum_from_distant_starting_points(start):
    patterns_pdf = make_pattern_counts_pdf(simulate_patterns(300))
    fitted_params = fit_in_task(patterns_pdf, FitSpec(start=ModelParams(*start)))
    assert fitted_params == pytest.approx(
        fit_in_task(patterns_pdf, FitSpec()), rel=1e-7
    )


@pytest.mark.parametrize(
    "clients",
    [[(0, 0, 0)], [(0, 0, 50)] * 2, [(50, 50, 50)] * 2, [(0, 0, 9), (9, 9, 9)]],
)
def test_degenerate_populations_yield_positive_params(clients):
    assert_local_minimum(
        ModelParams(*fit_in_task(make_pattern_counts_pdf(clients), FitSpec())),
        count_patterns(clients),
    )


def test_unbounded_objective_raises_convergence_error():
    with pytest.raises(ConvergenceError):
        minimise(
            lambda point: Derivatives(point[0], np.ones(1), np.zeros((1, 1))),
            np.zeros(1),
        )


@pytest.mark.parametrize("count", [0, 5])
def test_fit_requires_more_clients_than_min_users(spark, count):
    table = PatternTable(
        pattern_counts(
            create_small_dataframe(spark, simulate_patterns(count), PATTERN_SCHEMA)
        )
    )
    with pytest.raises(InsufficientClientsError, match=f"found {count}"):
        table.fit(FitSpec(min_users=count))


def test_groups_with_null_and_bigint_keys_are_fitted_independently(spark):
    groups = {None: simulate_patterns(50, 1), 2**62 + 1: simulate_patterns(80, 2)}
    rows = [(key, *pattern) for key, clients in groups.items() for pattern in clients]
    fits = fit_groups_in_tasks(
        pattern_counts(
            create_small_dataframe(spark, rows, f"key bigint, {PATTERN_SCHEMA}"), "key"
        ),
        "key",
    ).collect()
    assert {row.key: row.n_users for row in fits} == {None: 50, 2**62 + 1: 80}
    for row in fits:
        assert_local_minimum(ModelParams.from_row(row), count_patterns(groups[row.key]))


def test_adaptive_fit_matches_in_task_fit_for_oversized_groups(spark):
    groups = {
        None: simulate_patterns(200, 1),
        "few clients": simulate_patterns(30, 2),
        "few patterns": simulate_patterns(5, 3) * 20,
    }
    rows = [(key, *pattern) for key, clients in groups.items() for pattern in clients]
    patterns_df = pattern_counts(
        create_small_dataframe(spark, rows, f"key string, {PATTERN_SCHEMA}"), "key"
    )
    spec = FitSpec(min_users=30)
    assert_same_rows(
        fit_groups_adaptive(patterns_df, "key", spec, task_patterns=10),
        fit_groups_in_tasks(patterns_df, "key", spec),
        1e-7,
    )


def test_small_segments_fall_back_to_global_fit(spark):
    segments = {
        None: simulate_patterns(31, 1),
        "NA": simulate_patterns(400, 2, (3, 1, 0.2, 1)),
        "": simulate_patterns(30, 3),
        "x": simulate_patterns(1),
    }
    rows = [
        (name, *pattern) for name, clients in segments.items() for pattern in clients
    ]
    fits = fit_studies.fit_by_segment(
        create_small_dataframe(spark, rows, f"country string, {PATTERN_SCHEMA}"),
        "country",
    ).collect()
    assert {row[:3] for row in fits} == {
        (None, 31, True),
        ("NA", 400, True),
        ("", 30, False),
        ("x", 1, False),
    }
    for row in fits:
        clients = segments[row.country] if row.own_fit else [row[1:] for row in rows]
        assert_local_minimum(ModelParams.from_row(row), count_patterns(clients))


@pytest.fixture(scope="module")
def bucketed_rows():
    buckets = [*range(100), None, -1, 100]
    return [
        (buckets[index % len(buckets)], *pattern)
        for index, pattern in enumerate(simulate_patterns(1030))
    ]


def test_penalizer_is_selected_by_validation_loss(spark, bucketed_rows):
    summary_df = create_small_dataframe(
        spark, bucketed_rows, f"sample_id bigint, {PATTERN_SCHEMA}"
    )
    fits = fit_studies.tune_penalizer(
        summary_df, col("sample_id").between(80, 99), (0.001, 0.1, 1)
    ).collect()
    train_patterns = count_patterns(
        row[1:] for row in bucketed_rows if row[0] not in range(80, 100)
    )
    validation_patterns = count_patterns(
        row[1:] for row in bucketed_rows if row[0] in range(80, 100)
    )
    assert sorted(row.penalizer for row in fits) == [0.001, 0.1, 1]
    for row in fits:
        params = ModelParams.from_row(row)
        assert_local_minimum(params, train_patterns, row.penalizer)
        assert row.train_loss == pytest.approx(objective(params, train_patterns, 0))
        assert row.validation_loss == pytest.approx(
            objective(params, validation_patterns, 0)
        )
        assert row.chosen == (
            row.validation_loss == min(candidate.validation_loss for candidate in fits)
        )


def test_sample_size_curve_evaluates_each_fit_on_all_clients(spark, bucketed_rows):
    summary_df = create_small_dataframe(
        spark, bucketed_rows, f"sample_id bigint, {PATTERN_SCHEMA}"
    )
    undersized_row, *fitted_rows = sorted(
        fit_studies.sample_size_curve(summary_df, (3, 4, 100)).collect()
    )
    assert undersized_row == (3, 30, None, None, None, None, None)
    assert [row[:2] for row in fitted_rows] == [(4, 40), (100, 1000)]
    for row in fitted_rows:
        params = ModelParams.from_row(row)
        assert_local_minimum(
            params,
            count_patterns(
                client[1:]
                for client in bucketed_rows
                if client[0] in range(row.n_buckets)
            ),
        )
        assert row.full_objective == pytest.approx(
            objective(params, count_patterns(client[1:] for client in bucketed_rows))
        )
    assert_same_rows(
        fit_studies.sample_size_curve(summary_df.limit(0), [5]),
        [(5, 0, None, None, None, None, None)],
    )


def test_standard_errors_match_inverse_numerical_hessian(spark):
    clients = simulate_patterns(500)
    rows = fit_studies.standard_errors(
        create_small_dataframe(spark, clients, PATTERN_SCHEMA)
    ).collect()
    estimates = np.array([row.estimate for row in rows])
    patterns = count_patterns(clients)
    hessian = central_differences(
        lambda point: central_differences(
            lambda params: objective(params, patterns), point
        ),
        estimates,
    )
    assert_local_minimum(estimates, patterns)
    assert [row.std_error for row in rows] == pytest.approx(
        np.diag(np.linalg.inv(500 * hessian)) ** 0.5, rel=1e-4
    )


def test_resamples_preserve_size_and_match_multinomial_mean_and_variance(spark):
    counts = {(0, 0, 9): 500, (3, 1, 9): 300, (5, 1, 9): 150, (9, 9, 9): 50}
    patterns_df = create_small_dataframe(
        spark,
        [(*pattern, n) for pattern, n in counts.items()],
        f"{PATTERN_SCHEMA}, n_custs bigint",
    )
    resamples_pdf = resample_patterns(patterns_df, 1020, seed=1).toPandas()
    assert resamples_pdf.groupby("fit")["n_custs"].sum().to_dict() == dict.fromkeys(
        range(1020), 1000
    )
    for pattern, resampled_counts in resamples_pdf.groupby(list(PATTERN_COLUMNS))[
        "n_custs"
    ]:
        assert resampled_counts.mean() == pytest.approx(counts[pattern], rel=0.02)
        assert resampled_counts.var() == pytest.approx(
            counts[pattern] * (1 - counts[pattern] / 1000), rel=0.2
        )


def test_resamples_are_independent_of_row_order(spark):
    patterns_df = pattern_counts(
        create_small_dataframe(spark, simulate_patterns(100), PATTERN_SCHEMA)
    )
    shuffled_df = patterns_df.orderBy(rand(1)).checkpoint()
    assert_same_rows(
        *(
            bootstrap_return_shares(df, 28, 11, 0, FitSpec())
            for df in (patterns_df, shuffled_df)
        )
    )
