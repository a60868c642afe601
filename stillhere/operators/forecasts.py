"""Audience-level forecasts, reported alongside actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, weekday

from stillhere.functions import model
from stillhere.functions.days import build_calendar
from stillhere.functions.terms import literal
from stillhere.operators.evaluation import Trial
from stillhere.operators.history import History, with_pattern
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import with_posterior
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS, WEEK_DAYS, DayRange, add_days
from stillhere.schemas import DAY
from stillhere.sources.scratch import ScratchSpace


def daily_forecast(
    dataset: Trial, params: ModelParams, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Compute expected and actual active clients for each day after the window, with running totals.

    Clients of the same age share a survival curve, so they are aggregated by age before being exploded into days.
    """
    days = dataset.holdout(horizon)
    daily_count_exprs = ", ".join(
        f"sum({dataset.outcome.word_for(day)})" for day in days.split(1)
    )
    totals_by_age = aggregate(
        dataset.scored(params, rate=model.USAGE_RATE),
        ["n"],
        rate="sum(rate)",
        actual=f"array({daily_count_exprs})",
    )
    exploded = totals_by_age.selectExpr(
        "n AS age",
        "rate",
        "posexplode(actual) AS (ahead, actual)",
        *model.param_exprs(params),
    )
    daily_by_age = exploded.selectExpr(
        f"date_add({literal(days.first)}, ahead) AS {DAY}",
        f"rate * {model.survival('(ahead + 1)')} AS expected",
        "actual",
    )
    daily = aggregate(
        daily_by_age.unionByName(
            build_calendar(daily_by_age.sparkSession, days), allowMissingColumns=True
        ),
        [DAY],
        expected_active="coalesce(sum(expected), 0D)",
        actual_active="coalesce(sum(actual), 0L)",
    )
    return daily.selectExpr(
        "*",
        f"sum(expected_active) OVER (ORDER BY {DAY}) AS expected_cumulative",
        f"sum(actual_active) OVER (ORDER BY {DAY}) AS actual_cumulative",
    )


def weekday_adjusted_forecast(
    history: History,
    window: DayRange,
    params: ModelParams,
    horizon: int = MONTH_DAYS,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Adjust ``daily_forecast`` for day-of-week seasonality, which the model does not capture.

    ``weekday_factor`` is the ratio of a weekday's active clients to the daily average, measured over the last
    ``lookback_weeks`` weeks of the window.
    """
    with ScratchSpace(history.frame.sparkSession, "weekday-forecast") as scratch:
        history = history.saved(scratch)
        recent_activity = history.client_days(
            DayRange.ending(window.last, lookback_weeks * WEEK_DAYS)
        )
        weekday_counts = recent_activity.groupBy(weekday(DAY).alias("weekday")).count()
        factors = weekday_counts.selectExpr(
            "weekday", f"{WEEK_DAYS} * count / sum(count) OVER () AS weekday_factor"
        )
        daily = daily_forecast(Trial.of(history, window), params, horizon).withColumn(
            "weekday", weekday(DAY)
        )
        with_factors = daily.join(factors, "weekday", "left").fillna(
            {"weekday_factor": 0.0}
        )
        adjusted_expr = "expected_active * weekday_factor AS adjusted_active"
        return scratch.result(
            with_factors.selectExpr(
                DAY, "expected_active", "weekday_factor", adjusted_expr, "actual_active"
            )
        )


def forecast_total_mau(
    history: History, window: DayRange, params: ModelParams, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Compute expected and actual clients in the ``horizon`` days after ``window``: 'known', 'newcomers' and 'all'.

    Only clients active in the window have scores. Newcomers use a naive forecast: the number of clients active in the
    window's last ``horizon`` days but not in the ``len(window)`` days before those.
    """
    recent_period = DayRange.ending(window.last, horizon)
    holdout = window.following(horizon)
    lookback = DayRange.ending(add_days(recent_period.first, -1), len(window))
    history.require(DayRange.covering([lookback, holdout]))
    active_in = {
        days: history.bits.within(days).any()
        for days in (window, recent_period, lookback, holdout)
    }

    summary = with_pattern(history.clients(window), history.bits.within(window))
    scored = with_posterior(
        summary, params, len(window), prob_mau=model.return_chance(horizon)
    )
    totals = scored.agg(
        expr("coalesce(sum(prob_mau), 0D) AS known_expected"),
        count_if(active_in[holdout] & active_in[window]).alias("known_actual"),
        count_if(active_in[recent_period] & ~active_in[lookback])
        .cast("double")
        .alias("new_expected"),
        count_if(active_in[holdout] & ~active_in[window]).alias("new_actual"),
    )
    return totals.selectExpr("""stack(3,
            'known', known_expected, known_actual,
            'newcomers', new_expected, new_actual,
            'all', known_expected + new_expected, known_actual + new_actual
        ) AS (clients, expected_mau, actual_mau)""")
