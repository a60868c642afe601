"""Outage-aware scoring that treats missing activity on outage days as unobserved, so it is not mistaken for churn."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stillhere.functions import model
from stillhere.functions.daybits import DayBitmap
from stillhere.functions.terms import quoted
from stillhere.operators.history import History, with_pattern
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS, WEEK_DAYS, DayRange, add_days
from stillhere.schemas import DAY, PATTERN_COLUMNS

_STATE = (*PATTERN_COLUMNS, "unobserved_days")


def find_outages(history: History, window: DayRange) -> list[date]:
    """Return the days in ``window`` with no active clients, or fewer than half as many as a week earlier."""
    counts = dict(
        history.client_days(window.widened(before=WEEK_DAYS))
        .groupBy(DAY)
        .count()
        .collect()
    )
    return [
        day
        for day in window
        if 2 * counts.get(day, 0) < max(counts.get(add_days(day, -WEEK_DAYS), 0), 1)
    ]


def score_with_outage_correction(
    history: History,
    window: DayRange,
    outages: Collection[date],
    params: ModelParams,
    mau_days: int = MONTH_DAYS,
) -> DataFrame:
    """Return ``unobserved_days``, ``prob_active``, ``prob_daily_usage`` and ``prob_mau`` per client in ``window``.

    An outage day after a client's first active day is unobserved if the client has no row for it: churn is possible,
    but activity is unknown. Rows on outage days count as usual. ``history`` is read twice, so materialise it first.
    """
    window_bits = history.bits.within(window)
    outage_bits = DayBitmap.of_days(window, outages)
    # Element k is the number of outage days in the last k days of the window.
    outage_counts = f"array({', '.join(map(str, accumulate((day in outages for day in [*window][::-1]), initial=0)))})"
    active_outage_days = (
        outage_bits.count()
        - outage_bits.without(window_bits).count()
        - outage_bits.any_from("min_day").cast("int")
    )
    clients = with_pattern(
        history.clients(window).where(window_bits.any()), window_bits
    )
    clients = clients.withColumn(
        "unobserved_days",
        (expr(f"{outage_counts}[n]") - active_outage_days).cast("int"),
    )

    # Every outage since the last active day is unobserved, so each distinct state only needs to be scored once.
    states = (
        clients.select(*_STATE)
        .distinct()
        .selectExpr("*", *model.param_exprs(params), "n AS age")
    )
    likelihoods = states.selectExpr(
        "*", f"inline(array({_survival_since_last_seen_sql(outage_counts)}))"
    )
    scored = likelihoods.selectExpr(
        *_STATE,
        "stayed / (stayed + gone) AS prob_active",
        "(stayed * (alpha + frequency) / (alpha + beta + n - unobserved_days) + gone_usage) / (stayed + gone) "
        "AS prob_daily_usage",
        f"stayed / (stayed + gone) * {model.return_chance(mau_days, 'unobserved_days')} AS prob_mau",
    )
    return clients.join(scored, list(_STATE)).select(
        *map(quoted, history.keys), *scored.columns[len(PATTERN_COLUMNS) :]
    )


def _survival_since_last_seen_sql(outage_counts: str) -> str:
    """Build SQL that accumulates the survival, churn and usage-weighted churn likelihoods since the last active day."""
    observed_days = f"(s - unobserved_days + {outage_counts}[n - s])"
    usage_rate = f"(alpha + frequency) / (alpha + beta + {observed_days})"
    churn_prob = "gamma / (gamma + delta + s)"
    is_outage = f"{outage_counts}[n - s] > {outage_counts}[n - s - 1]"
    idle_prob = f"if({is_outage}, 1D, (beta + ({observed_days} - frequency)) / (alpha + beta + {observed_days}))"
    merge_expr = f"""(
        so_far.stayed * (delta + s) / (gamma + delta + s) * {idle_prob} AS stayed,
        so_far.gone + so_far.stayed * {churn_prob} AS gone,
        so_far.gone_usage + so_far.stayed * {churn_prob} * {usage_rate} AS gone_usage)"""
    initial_value = "(1D AS stayed, 0D AS gone, 0D AS gone_usage)"
    return f"aggregate(slice(sequence(recency, n), 1, n - recency), {initial_value}, (so_far, s) -> {merge_expr})"
