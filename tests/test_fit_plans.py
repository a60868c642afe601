"""Test the model-fitting plans against the brute-force objective, using clients selected by reference SQL."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from stillhere.params import ModelParams
from stillhere.plans import common_sql, scores
from tests.brute_force import ExactPosterior, assert_local_minimum, objective
from tests.support import run_sql


def clients(
    data_dir: str, summary_sql: str = common_sql.clients(), where: str = "true"
) -> list[dict]:
    return run_sql(data_dir, f"FROM {summary_sql} WHERE {where}").to_pylist()


def pattern(client: dict) -> tuple:
    return client["recency"], client["frequency"], client["n"]


def count_patterns(rows) -> list[tuple]:
    return [
        (*pattern_key, count)
        for pattern_key, count in Counter(map(pattern, rows)).items()
    ]


def build_scoring_sql(params: ModelParams) -> str:
    columns = ", ".join(
        f"{value!r}::DOUBLE AS {name}" for name, value in vars(params).items()
    )
    return common_sql.with_scores(f"(SELECT *, {columns} FROM {common_sql.clients()})")


@pytest.fixture(scope="module")
def by_country(awkward_dir):
    clients_by_country = defaultdict(list)
    with_country_sql = common_sql.with_first_day_dims(common_sql.clients(), "country")
    for client in clients(awkward_dir, common_sql.with_holdout_days(with_country_sql)):
        clients_by_country[client["country"]].append(client)
    return clients_by_country


def test_run_date_is_excluded_from_fit_but_included_in_scoring(spark, awkward_dir):
    rows = scores.fit_then_score_job(spark, awkward_dir).collect()
    (params,) = {ModelParams.from_row(row) for row in rows}
    assert_local_minimum(
        params,
        count_patterns(clients(awkward_dir, common_sql.clients(last="2024-06-29"))),
    )
    patterns = {
        (client["client_id"], client["sample_id"]): pattern(client)
        for client in clients(awkward_dir)
    }
    assert len(rows) == len(patterns)
    for row in rows[::20]:
        assert row.prob_active == pytest.approx(
            ExactPosterior(params, *patterns[row[:2]]).prob_alive()
        )
