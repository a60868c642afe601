"""Test the fit job's inputs, published parameters and failure conditions."""

import math
from dataclasses import replace
from datetime import date

import pytest

from stillhere.errors import MissingParametersError, InsufficientClientsError
from stillhere.jobs.fit import FitOptions, run_fit
from stillhere.params import ModelParams
from stillhere.plans import common_sql
from stillhere.sources.stores import ParamStore
from tests.brute_force import objective
from tests.support import list_subdirectories, june, fetch_sql_rows

SAMPLE_PARAMS = ModelParams(1, 2, 3, 4)


@pytest.fixture
def store(spark, tmp_path):
    return ParamStore(spark, str(tmp_path / "params"))


def query_expected_patterns(
    data_dir: str, activity_sql: str = common_sql.LAKE, end_date: str = "2024-06-30"
) -> list[tuple]:
    clients_sql = common_sql.clients(activity_sql, end_date)
    return fetch_sql_rows(
        data_dir,
        f"SELECT recency, frequency, n, count(*) FROM {clients_sql} GROUP BY ALL",
    )


def test_default_options_reject_small_population_and_write_nothing(
    spark, awkward, store
):
    with pytest.raises(InsufficientClientsError, match="more than 50,000"):
        run_fit(spark, june(8), awkward.lake, store)
    assert not list_subdirectories(store.path)


@pytest.mark.parametrize(
    "options",
    [
        {"model_days": 0},
        {"sample_fraction": 0},
        {"sample_fraction": 1.1},
        {"penalizer": -1},
    ],
    ids=str,
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        FitOptions(**options)


def test_store_returns_latest_params_as_of_date(store):
    with pytest.raises(MissingParametersError):
        store.in_force(june(9))
    for day in (20, 5, 10):
        store.publish(june(day), replace(SAMPLE_PARAMS, alpha=day))
    assert [store.in_force(june(day)).params.alpha for day in (5, 9, 10, 99)] == [
        5,
        5,
        10,
        20,
    ]
    assert list(store.in_force_on([june(4), june(5)], required=False)) == [june(5)]
    with pytest.raises(MissingParametersError):
        store.in_force_on([june(4), june(5)])
