"""Changes in client scores between two scoring runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stillhere.functions import model
from stillhere.functions.terms import quoted
from stillhere.operators.history import History, with_pattern
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import with_posterior
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS, DayRange


class ScoringRun(NamedTuple):
    """The observation window and model parameters of a scoring run."""

    window: DayRange
    params: ModelParams


def compare_runs(
    history: History, before: ScoringRun, after: ScoringRun, forecast_expr: str
) -> DataFrame:
    """Evaluate ``forecast_expr`` per client as ``before`` and ``after``; null if the client is absent from that run.

    Both windows are sliced from the same history row, so no join is needed.
    """
    selected_cols = [*map(quoted, history.keys), *history.bits.words]
    df = history.clients(DayRange.covering([before.window, after.window]))
    df = df.where(
        history.bits.within(before.window).any()
        | history.bits.within(after.window).any()
    )
    for name, run in (("before", before), ("after", after)):
        summary = with_pattern(df, history.bits.within(run.window))
        selected_cols.append(name)
        df = with_posterior(
            summary, run.params, len(run.window), **{name: forecast_expr}
        ).selectExpr(*selected_cols)
    return df.drop(*history.bits.words)


def find_at_risk_clients(
    history: History,
    before: ScoringRun,
    after: ScoringRun,
    top: int,
    horizon: int = MONTH_DAYS,
) -> DataFrame:
    """Return the ``top`` clients by drop in expected active days, rounded to six decimals, breaking ties by key."""
    keys = list(map(quoted, history.keys))
    comparison = compare_runs(
        history, before, after, model.expected_active_days(horizon)
    )
    losses = comparison.selectExpr(
        "*", "if(before > after, round(before - after, 6), 0D) AS loss"
    )
    top_losses = losses.orderBy(desc("loss"), *keys).limit(top).where("loss > 0")
    return top_losses.selectExpr(
        *keys,
        f"row_number() OVER (ORDER BY loss DESC, {', '.join(keys)}) AS risk_rank",
        "before AS expected_before",
        "after AS expected_now",
    )


def count_band_transitions(
    history: History, before: ScoringRun, after: ScoringRun, n_bands: int = 5
) -> DataFrame:
    """Count clients per pair of survival probability bands. Band -1 means the client is absent from that run."""
    comparison = compare_runs(history, before, after, model.survival(0))
    client_bands = comparison.selectExpr(
        *(
            f"if({name} IS NULL, -1, least(int({n_bands} * {name}), {n_bands - 1})) AS band_{name}"
            for name in ("before", "after")
        )
    )
    return aggregate(client_bands, ["band_before", "band_after"], n_clients="count(*)")
