"""Score client summaries with native Spark expressions, without Python UDFs.

A client is known to be alive on its last active day, in the state (frequency, recency). Since then it has
either stayed inactive until the state (frequency, n) or churned. Every sum over days depends on only one of
those two states, and a 120-day window has only 7,260 states. The sums are therefore precomputed per state, and
each client costs a lookup and a few multiplications, regardless of the window length or the number of models.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline_outer,
    lit,
    map_from_arrays,
)

from stillhere.functions import model
from stillhere.functions.keys import null_safe_join_condition
from stillhere.functions.model import Recurrence
from stillhere.functions.terms import quoted
from stillhere.operators.patterns import generate_all_patterns
from stillhere.params import PARAM_NAMES, ModelParams
from stillhere.periods import MODEL_DAYS, MONTH_DAYS
from stillhere.schemas import CLIENT_KEYS, PATTERN_COLUMNS
from stillhere.session import checkpoint_to_parquet

HORIZONS = (7, 14, 21, 28)
PROBABILITIES = ("prob_active", "prob_mau", "prob_daily_usage", "prob_daily_leave")

# The lookup table for the published scores takes 0.6 MB for a 120-day window. If a table of all possible states
# would exceed this limit, only observed states are computed, and Spark chooses the join strategy.
MAX_TABLE_BYTES = 16 * 2**20
_TABLE_TASKS = 6


@dataclass(frozen=True)
class ParamsBy:
    """Model parameters selected per row by the value of ``column``."""

    column: str
    choices: Mapping[Hashable, ModelParams]


@dataclass(frozen=True)
class ParamsTable:
    """A DataFrame-backed ``ParamsBy`` that scales to any number of models.

    ``frame`` holds the parameters for each value of ``column``, including null.
    """

    column: str
    frame: DataFrame


Params = ModelParams | ParamsBy | ParamsTable


def expected_days_column(horizon: int) -> str:
    return f"e_total_days_in_next_{horizon}_days"


def score(
    summary: DataFrame,
    params: Params,
    window_days: int = MODEL_DAYS,
    horizons: Sequence[int] = HORIZONS,
    mau_days: int = MONTH_DAYS,
) -> DataFrame:
    """Append the published score columns to a DataFrame with ``recency``, ``frequency`` and ``n``.

    ``prob_active`` is the probability that the client has not churned, ``e_total_days_in_next_<h>_days`` is its
    expected active days, ``prob_daily_usage`` and ``prob_daily_leave`` are its mean daily usage and churn
    probabilities, and ``prob_mau`` is its probability of any activity within ``mau_days``.
    """
    scored_df, score_columns = _with_scores(
        summary, params, window_days, horizons, mau_days
    )
    return scored_df.selectExpr(*map(quoted, summary.columns), *score_columns)


def profiles(
    summary: DataFrame,
    params: ModelParams,
    window_days: int = MODEL_DAYS,
    horizons: Sequence[int] = HORIZONS,
    mau_days: int = MONTH_DAYS,
) -> DataFrame:
    """Return the output of ``score`` with the column names of the published table."""
    return score(summary, params, window_days, horizons, mau_days).withColumnRenamed(
        "n", "num_opportunities"
    )


def pattern_scores(
    spark: SparkSession,
    params: ModelParams,
    window_days: int = MODEL_DAYS,
    horizons: Sequence[int] = HORIZONS,
    mau_days: int = MONTH_DAYS,
) -> DataFrame:
    """Score every possible pattern, including the ``likelihood`` of a single daily sequence with that pattern."""
    scored_df, score_columns = _with_scores(
        generate_all_patterns(spark, window_days),
        params,
        window_days,
        horizons,
        mau_days,
    )
    return scored_df.selectExpr(
        *PATTERN_COLUMNS, "exp(log_likelihood) AS likelihood", *score_columns
    )


def survival_outlook(
    summary: DataFrame,
    params: ModelParams,
    horizons: Sequence[int],
    window_days: int = MODEL_DAYS,
    keys: Sequence[str] = CLIENT_KEYS,
) -> DataFrame:
    """Forecast the survival probability, expected active days and return probability per client and horizon."""
    metrics = {
        "prob_alive": model.survival,
        "expected_days": model.expected_active_days,
        "prob_return": model.return_chance,
    }
    forecasts = {
        f"{name}_{days}": metric(days)
        for days in horizons
        for name, metric in metrics.items()
    }
    struct_exprs = (
        f"struct({days} AS horizon_days, prob_alive_{days} AS prob_alive, expected_days_{days} AS expected_days, "
        f"least(prob_return_{days}, expected_days_{days}) AS prob_return)"
        for days in horizons
    )
    scored_df = with_posterior(summary, params, window_days, **forecasts)
    return scored_df.selectExpr(
        *map(quoted, keys), f"inline(array({', '.join(struct_exprs)}))"
    )


def with_posterior(
    summary: DataFrame,
    params: Params,
    window_days: int = MODEL_DAYS,
    /,
    **forecasts: str,
) -> DataFrame:
    """Append ``log_likelihood``, ``prob_active``, ``prob_daily_usage``, ``prob_daily_leave`` and ``forecasts``.

    Each forecast is a SQL expression from ``functions.model`` that is conditional on the client being alive, so
    it is weighted here by ``prob_active``. Column pruning skips the sums for columns not selected downstream.
    Scores are null if the pattern is null, its frequency exceeds its recency, or it does not fit in ``window_days``.
    """
    recurrences = {
        "log_reach": model.log_reach(),
        "exit": model.silent_churn_probability(),
        "exit_usage": model.silent_churn_usage_moment(),
        "exit_leave": model.silent_churn_rate_moment(),
    }
    terms = {"usage": model.USAGE_RATE, "leave": model.CHURN_RATE}
    terms |= {f"ahead_{name}": expr for name, expr in forecasts.items()}
    table_bytes = (
        8
        * (len(recurrences) + len(terms))
        * _max_model_count(params)
        * window_days
        * (window_days + 1)
        / 2
    )
    join_states = (
        _join_all_states if table_bytes <= MAX_TABLE_BYTES else _join_observed_states
    )
    df = join_states(summary, params, window_days, recurrences, terms)

    # Probabilities are relative to that of reaching the last active day. Churn after the window ends appears in
    # both states' sums and cancels out; those are the smallest terms, so the subtraction loses no precision.
    def build_churn_expr(sum_name: str) -> str:
        return f"(_last_{sum_name} - _stayed * _now_{sum_name})"

    df = df.selectExpr("*", "exp(_now_log_reach - _last_log_reach) AS _stayed")
    df = df.selectExpr("*", f"_stayed + {build_churn_expr('exit')} AS _total")
    return df.selectExpr(
        *map(quoted, summary.columns),
        "_last_log_reach + ln(_total) AS log_likelihood",
        "_stayed / _total AS prob_active",
        f"(_stayed * _now_usage + {build_churn_expr('exit_usage')}) / _total AS prob_daily_usage",
        f"(_stayed * _now_leave + {build_churn_expr('exit_leave')}) / _total AS prob_daily_leave",
        *(f"_stayed / _total * _now_ahead_{name} AS {name}" for name in forecasts),
    )


def _with_scores(
    summary: DataFrame,
    params: Params,
    window_days: int,
    horizons: Sequence[int],
    mau_days: int,
) -> tuple[DataFrame, list[str]]:
    """Return the posterior with the published forecasts, and the ordered list of published score columns."""
    expected_days_exprs = {
        expected_days_column(days): model.expected_active_days(days)
        for days in horizons
    }
    scored_df = with_posterior(
        summary,
        params,
        window_days,
        **expected_days_exprs,
        prob_mau=model.return_chance(mau_days),
    )
    return scored_df, [
        "prob_active",
        *expected_days_exprs,
        "prob_daily_usage",
        "prob_daily_leave",
        "prob_mau",
    ]


def _join_all_states(
    summary: DataFrame,
    params: Params,
    window_days: int,
    recurrences: dict[str, Recurrence],
    terms: dict[str, str],
) -> DataFrame:
    """Append each state value as ``_last_<name>`` (last active day) and ``_now_<name>`` (end of the window).

    The broadcast lookup table has one row per model and frequency, and stores each value in an array ordered by age.
    """
    frequencies_df = summary.sparkSession.range(0, window_days, 1, _TABLE_TASKS)
    lookup_df = frequencies_df.selectExpr(
        "id AS frequency", f"{window_days - 1} AS max_age"
    )
    if isinstance(params, ParamsBy):
        lookup_df = lookup_df.withColumn(
            params.column, explode(lit(list(params.choices)))
        )
    lookup_df = _with_params(lookup_df, params).selectExpr(
        *_lookup_keys(params),
        *(
            f"{recurrence.by_age} AS _{name}"
            for name, recurrence in recurrences.items()
        ),
        *(
            f"transform(sequence(int(frequency), max_age), age -> {expr}) AS _{name}"
            for name, expr in terms.items()
        ),
    )
    joined_df = summary.join(broadcast(lookup_df), _lookup_keys(params), "left")
    indices = {"last": "int(recency - frequency)", "now": "int(n - frequency)"}
    names = [*recurrences, *terms]
    lookup_exprs = (
        f"get(_{name}, {index}) AS _{prefix}_{name}"
        for name in names
        for prefix, index in indices.items()
    )
    return joined_df.selectExpr("*", *lookup_exprs)


def _join_observed_states(
    summary: DataFrame,
    params: Params,
    window_days: int,
    recurrences: dict[str, Recurrence],
    terms: dict[str, str],
) -> DataFrame:
    """Like ``_join_all_states``, but join a checkpointed table of the distinct states in ``summary``.

    This reads ``summary`` twice: once to find the states and once for the join.
    """
    terms = {
        name: recurrence.at_age for name, recurrence in recurrences.items()
    } | terms
    keys = _lookup_keys(params)
    df = summary.withColumn(
        "_valid", F.expr(f"frequency <= recency AND recency <= n AND n < {window_days}")
    )
    states_df = (
        df.where("_valid")
        .selectExpr(*map(quoted, keys), "explode(array(recency, n)) AS age")
        .distinct()
    )
    states_df = checkpoint_to_parquet(states_df, "states")
    (max_age,) = states_df.selectExpr("coalesce(max(age), 0)").first()
    # There are few states, but each is expensive to compute, so repartition to use all cores.
    num_partitions = summary.sparkSession.sparkContext.defaultParallelism
    states_df = states_df.repartition(num_partitions).withColumn(
        "max_age", lit(max_age)
    )
    value_exprs = (f"{expr} AS _{name}" for name, expr in terms.items())
    lookup_df = checkpoint_to_parquet(
        _with_params(states_df, params).selectExpr(
            *map(quoted, keys), "age", *value_exprs
        ),
        "state-sums",
    )
    for prefix, age_column in (("last", "recency"), ("now", "n")):
        join_condition = null_safe_join_condition("client", "state", keys) & F.expr(
            f"client._valid AND client.{age_column} = state.age"
        )
        joined_df = df.alias("client").join(
            lookup_df.alias("state"), join_condition, "left"
        )
        df = joined_df.selectExpr(
            "client.*", *(f"state._{name} AS _{prefix}_{name}" for name in terms)
        )
    return df


def _max_model_count(params: Params) -> float:
    if isinstance(params, ParamsTable):
        return math.inf
    return len(params.choices) if isinstance(params, ParamsBy) else 1


def _lookup_keys(params: Params) -> list[str]:
    return (
        ["frequency"]
        if isinstance(params, ModelParams)
        else ["frequency", params.column]
    )


def _with_params(df: DataFrame, params: Params) -> DataFrame:
    if isinstance(params, ModelParams):
        return df.selectExpr("*", *model.param_exprs(params))
    if isinstance(params, ParamsTable):
        joined_df = df.alias("state").join(
            params.frame.alias("fit"),
            null_safe_join_condition("state", "fit", [params.column]),
        )
        return joined_df.select("state.*", *PARAM_NAMES)
    param_structs = (
        F.expr(f"struct({', '.join(model.param_exprs(choice))})")
        for choice in params.choices.values()
    )
    selected_params = map_from_arrays(lit(list(params.choices)), array(*param_structs))[
        col(params.column)
    ]
    # With plain columns, Spark would repeat the map lookup in every step of every sum. A generator evaluates it once.
    return df.select("*", inline_outer(array(selected_params)))
