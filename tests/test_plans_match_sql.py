"""Compare each plan with its reference SQL, where one exists, on generated and edge-case tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from stillhere.plans.catalog import all_plans
from tests.support import assert_same_table, run_sql

PLANS = all_plans()


def get_plan_sql(name: str) -> str | None:
    """Return the reference SQL for a plan in ``<group>``: the matching uppercase constant in ``<group>_sql``, or None."""
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected cases concurrently and return their futures. Running them serially would leave most cores idle."""

    def run_case(name: str, data_dir: str):
        return PLANS[name](spark, data_dir).toArrow(), run_sql(
            data_dir, get_plan_sql(name)
        )

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    cases = [(params["name"], params["folder"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, folder): pool.submit(run_case, name, request.getfixturevalue(folder))
            for name, folder in cases
        }


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
@pytest.mark.parametrize("name", [name for name in PLANS if get_plan_sql(name)])
def test_plan_matches_sql(outcomes, name, folder):
    actual, expected = outcomes[name, folder].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
