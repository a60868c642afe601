"""Diagnostics for stored model parameters that do not require a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stillhere.functions import model
from stillhere.functions.terms import quoted
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import PROBABILITIES, score
from stillhere.params import PARAM_NAMES, ModelParams
from stillhere.periods import MODEL_DAYS
from stillhere.schemas import DAY, PATTERN_COLUMNS, RUN_DATE


def with_effective_params(days: DataFrame, stored_params: DataFrame) -> DataFrame:
    """As-of join a daily table to the latest parameters stored on or before each day, and add their age in days.

    Both inputs have at most one row per calendar day, so they are simply unioned and forward-filled by date.
    """
    changes = stored_params.selectExpr(
        f"{RUN_DATE} AS {DAY}",
        f"struct({RUN_DATE} AS params_date, {', '.join(PARAM_NAMES)}) AS change",
    )
    forward_fill_expr = f"last(change, true) OVER (ORDER BY {DAY}, change IS NULL ROWS UNBOUNDED PRECEDING)"
    timeline = days.unionByName(changes, allowMissingColumns=True).withColumn(
        "in_force", expr(forward_fill_expr)
    )
    return timeline.where("change IS NULL").selectExpr(
        *map(quoted, days.columns),
        "in_force.params_date",
        f"datediff({DAY}, in_force.params_date) AS age_days",
        *(f"in_force.{name}" for name in PARAM_NAMES),
    )


def frequency_fit(
    summary: DataFrame, params: ModelParams, window_days: int = MODEL_DAYS
) -> DataFrame:
    """Compare observed client counts per frequency with the counts the model expects from client ages alone.

    A client's frequency becomes final in a given state either because the window ends (censoring) or because it churns.
    """
    indicators = summary.selectExpr(
        "stack(2, n, 1L, 0L, int(frequency), 0L, 1L) AS (age, ending, observed)"
    )
    ages = summary.sparkSession.range(0, window_days, 1, 1).selectExpr(
        "int(id) AS age", "0L", "0L"
    )
    counts = aggregate(
        indicators.union(ages), ["age"], ending="sum(ending)", observed="sum(observed)"
    )
    counts = counts.withColumn(
        "continuing", expr("sum(ending) OVER (ORDER BY age DESC) - ending")
    )

    states = counts.selectExpr(
        "*", "explode(sequence(0L, age)) AS frequency", *model.param_exprs(params)
    )
    expected_expr = (
        f"{model.state_probability()} * (ending + continuing * {model.CHURN_RATE})"
    )
    return aggregate(
        states.selectExpr(
            "frequency",
            "if(age = frequency, observed, 0L) AS observed",
            f"{expected_expr} AS expected",
        ),
        ["frequency"],
        observed_clients="sum(observed)",
        expected_clients="sum(expected)",
    )


def change_impact(
    summary: DataFrame,
    old: ModelParams,
    new: ModelParams,
    window_days: int = MODEL_DAYS,
) -> DataFrame:
    """Measure how much each score changes for the same clients when ``new`` parameters replace ``old`` ones."""
    old_scores = score(
        summary.selectExpr(*PATTERN_COLUMNS), old, window_days, horizons=()
    )
    old_scores = old_scores.withColumnsRenamed(
        {name: f"old_{name}" for name in PROBABILITIES}
    )
    stack_args = ", ".join(f"'{name}', old_{name}, {name}" for name in PROBABILITIES)
    unpivoted = score(old_scores, new, window_days, horizons=()).selectExpr(
        f"stack({len(PROBABILITIES)}, {stack_args}) AS (score, old, new)"
    )
    return aggregate(
        unpivoted,
        ["score"],
        mean_old="avg(old)",
        mean_new="avg(new)",
        mean_abs_change="avg(abs(new - old))",
        max_abs_change="max(abs(new - old))",
    )
