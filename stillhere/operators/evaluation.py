"""Evaluation of model scores against observed holdout activity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct

from stillhere.functions import model
from stillhere.functions.daybits import DayBitmap
from stillhere.operators.history import History, patterns_per_window, with_pattern
from stillhere.operators.reports import aggregate, with_placeholder_rows
from stillhere.operators.scoring import ParamsBy, with_posterior
from stillhere.params import ModelParams
from stillhere.periods import MODEL_DAYS, MONTH_DAYS, DayRange, add_days, scoring_window
from stillhere.schemas import PATTERN_COLUMNS

_ERROR_METRICS = {
    "n_clients": "count(actual)",
    "actual_days": "coalesce(sum(actual), 0L)",
    "expected_days": "coalesce(sum(expected), 0D)",
    "mae": "avg(abs(expected - actual))",
    "rmse": "sqrt(avg(pow(expected - actual, 2)))",
}


@dataclass(frozen=True)
class Trial:
    """Clients active in a model window, each with its own activity bitmap and the holdout activity of its client id."""

    clients: DataFrame
    window: DayRange
    own: DayBitmap
    outcome: DayBitmap

    @classmethod
    def of(cls, history: History, window: DayRange) -> Trial:
        """Build a dataset that uses all history after ``window`` as the holdout period."""
        holdout = DayRange(add_days(window.last, 1), history.bits.days.last)
        clients, outcome = _with_holdout_activity(
            history.clients(window), history.bits, holdout
        )
        window_bits = history.bits.within(window)
        return cls(
            with_pattern(clients.where(window_bits.any()), window_bits),
            window,
            history.bits,
            outcome,
        )

    def holdout(self, horizon: int) -> DayRange:
        if horizon > len(self.outcome.days):
            raise ValueError(
                f"the holdout {self.outcome.days} is shorter than {horizon} days"
            )
        return self.window.following(horizon)

    def actual_days(self, horizon: int) -> Column:
        """Count each client's active days in the ``horizon`` days after the window."""
        return self.outcome.within(self.holdout(horizon)).count()

    def scored(self, params: ModelParams, **forecasts: str) -> DataFrame:
        return with_posterior(self.clients, params, len(self.window), **forecasts)

    def active_days(self, params: ModelParams, horizon: int) -> DataFrame:
        """Return the clients with their ``expected`` and ``actual`` active days."""
        scored = self.scored(params, expected=model.expected_active_days(horizon))
        return scored.withColumn("actual", self.actual_days(horizon))

    def returns(self, params: ModelParams, horizon: int) -> DataFrame:
        """Return the clients with ``prob_mau``, the probability of any active day, and the ``returned`` label."""
        scored = self.scored(params, prob_mau=model.return_chance(horizon))
        return scored.withColumn("returned", self.actual_days(horizon) > 0)


def _with_holdout_activity(
    clients: DataFrame, bits: DayBitmap, days: DayRange
) -> tuple[DataFrame, DayBitmap]:
    """Add a bitmap of each client id's activity in ``days`` across all sample ids. Null ids count as inactive.

    Activity is already aggregated, so even the most active id has only one row per sample id. Rows with a null id
    need no merging and are partitioned by sample id to avoid skew.
    """
    outcome = DayBitmap.named(days, "later")
    partition_clause = "PARTITION BY client_id, if(client_id IS NULL, sample_id, NULL)"
    merged_bits = DayBitmap(
        days,
        tuple(
            f"bit_or({word}) OVER ({partition_clause})"
            for word in bits.within(days).words
        ),
    )
    return (
        clients.select(
            "*", *outcome.assigned(merged_bits.only_if("client_id IS NOT NULL"))
        ),
        outcome,
    )


def errors_by_horizon(
    dataset: Trial, params: ModelParams, horizons: Sequence[int]
) -> DataFrame:
    """Compute totals, MAE and RMSE of the expected active days for each horizon."""
    scored = dataset.scored(
        params,
        **{
            f"expected_{horizon}": model.expected_active_days(horizon)
            for horizon in horizons
        },
    )
    horizon_structs = (
        struct(
            F.expr(f"{horizon} AS horizon_days"),
            F.expr(f"expected_{horizon} AS expected"),
            dataset.actual_days(horizon).alias("actual"),
        )
        for horizon in horizons
    )
    unpivoted = with_placeholder_rows(
        scored.select(inline(array(*horizon_structs))), "horizon_days", horizons
    )
    return aggregate(unpivoted, ["horizon_days"], **_ERROR_METRICS)


def errors_by_segment(
    dataset: Trial, params: ModelParams, dims: Sequence[str], horizon: int
) -> DataFrame:
    """Compute forecast errors grouped by each client's first values of ``dims``."""
    return aggregate(dataset.active_days(params, horizon), dims, **_ERROR_METRICS)


def errors_by_model(
    dataset: Trial, models: Mapping[str, ModelParams], horizon: int
) -> DataFrame:
    """Compute forecast errors for several named parameter sets on the same clients."""
    exploded = dataset.clients.select(
        *PATTERN_COLUMNS,
        dataset.actual_days(horizon).alias("actual"),
        explode(lit(list(models))).alias("model"),
    )
    expected_expr = model.expected_active_days(horizon)
    scored = with_posterior(
        exploded, ParamsBy("model", models), len(dataset.window), expected=expected_expr
    )
    return aggregate(scored, ["model"], **_ERROR_METRICS)


def errors_by_window_length(
    history: History, params: ModelParams, windows: Sequence[DayRange]
) -> DataFrame:
    """Compute forecast errors for windows with the same end date, on the clients active in the shortest one."""
    dataset = Trial.of(history, min(windows, key=len))
    history.require(DayRange.covering(windows))
    horizon = len(dataset.outcome.days)
    windows_by_length = {len(window): window for window in windows}
    actual = dataset.actual_days(horizon).alias("actual")
    patterns = patterns_per_window(
        dataset.clients, dataset.own, "model_win", windows_by_length, lambda _: [actual]
    )
    scored = with_posterior(
        patterns,
        params,
        max(windows_by_length),
        expected=model.expected_active_days(horizon),
    )
    return aggregate(
        with_placeholder_rows(scored, "model_win", windows_by_length),
        ["model_win"],
        **_ERROR_METRICS,
    )


def backtest(
    history: History,
    params: Mapping[date, ModelParams],
    horizon: int,
    model_days: int = MODEL_DAYS,
) -> DataFrame:
    """Compute forecast errors per past ``run_date`` from one history, using each run's window and parameters."""
    windows = {run_date: scoring_window(run_date, model_days) for run_date in params}
    history.require(DayRange.covering(windows.values()).widened(after=horizon))
    holdout_range = DayRange.covering(
        window.following(horizon) for window in windows.values()
    )
    clients, outcome = _with_holdout_activity(
        history.clients(history.bits.days), history.bits, holdout_range
    )

    def build_actual_columns(window: DayRange) -> list[Column]:
        return [outcome.within(window.following(horizon)).count().alias("actual")]

    patterns = patterns_per_window(
        clients, history.bits, "run_date", windows, build_actual_columns
    )
    scored = with_posterior(
        patterns,
        ParamsBy("run_date", params),
        model_days,
        expected=model.expected_active_days(horizon),
    )
    return aggregate(
        with_placeholder_rows(scored, "run_date", params),
        ["run_date"],
        **_ERROR_METRICS,
    )


def calibration(dataset: Trial, params: ModelParams, horizon: int) -> DataFrame:
    """Compute mean actual and expected active days separately by ``recency``, ``frequency`` and ``n``."""
    stack_args = ", ".join(f"'{name}', int({name})" for name in PATTERN_COLUMNS)
    unpivoted = dataset.active_days(params, horizon).selectExpr(
        f"stack({len(PATTERN_COLUMNS)}, {stack_args}) AS (axis, axis_value)",
        "actual",
        "expected",
    )
    return aggregate(
        unpivoted,
        ["axis", "axis_value"],
        n_clients="count(*)",
        mean_actual="avg(actual)",
        mean_expected="avg(expected)",
    )


def reliability_table(
    dataset: Trial, params: ModelParams, bins: int = 10, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Compute returning client counts and the Brier score per equal-width bin of return probability."""
    binned = dataset.returns(params, horizon).withColumn(
        "bin", F.expr(f"least(int({bins} * prob_mau), {bins - 1})")
    )
    return aggregate(
        binned,
        ["bin"],
        n_clients="count(*)",
        n_returned="count_if(returned)",
        mean_prob="avg(prob_mau)",
        brier="avg(pow(prob_mau - int(returned), 2))",
    )


def returns_by_days_inactive(
    dataset: Trial, params: ModelParams, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Compare actual and expected returning clients by days since last activity.

    ``wrongly_written_off`` is the return rate among clients inactive for at least that many days,
    which is the false discovery rate of a churn rule with that inactivity threshold.
    """
    clients = dataset.returns(params, horizon).withColumn(
        "silent_days", F.expr("n - recency")
    )
    inactivity_counts = aggregate(
        clients,
        ["silent_days"],
        n_clients="count(*)",
        n_returned="count_if(returned)",
        n_expected="sum(prob_mau)",
    )
    over_clause = "OVER (ORDER BY silent_days DESC)"
    return inactivity_counts.selectExpr(
        "*",
        f"sum(n_returned) {over_clause} / sum(n_clients) {over_clause} AS wrongly_written_off",
    )


def ranking_auc(
    dataset: Trial, params: ModelParams, horizon: int = MONTH_DAYS
) -> DataFrame:
    """Compute the ROC AUC of two model scores and two baseline heuristics for predicting which clients return.

    Probabilities are rounded to nine decimals so that floating-point noise does not break ties.
    """
    score_exprs = {
        "prob_active": "round(prob_active, 9)",
        "prob_mau": "round(prob_mau, 9)",
        "frequency": "frequency",
        "max_day": "recency - n",
    }
    return area_under_curve(dataset.returns(params, horizon), score_exprs)


def area_under_curve(clients: DataFrame, score_exprs: Mapping[str, str]) -> DataFrame:
    """Compute ROC AUC per named score: the share of (returned, absent) pairs ranked correctly, with ties as half.

    Pairs are never materialised: clients are counted per score value, and a running sum is taken over those values.
    Scores must be functions of the pattern, which bounds their cardinality.
    """
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in score_exprs.items()
    )
    unpivoted = clients.selectExpr(
        f"stack({len(score_exprs)}, {stack_args}) AS (score, value)", "returned"
    )
    value_counts = aggregate(
        with_placeholder_rows(unpivoted, "score", score_exprs),
        ["score", "value"],
        returned="count_if(returned)",
        absent="count_if(NOT returned)",
    )
    negatives_below_expr = (
        "sum(absent) OVER (PARTITION BY score ORDER BY value) - absent / 2"
    )
    return aggregate(
        value_counts.withColumn("beaten", F.expr(negatives_below_expr)),
        ["score"],
        n_returned="sum(returned)",
        n_absent="sum(absent)",
        auc="try_divide(sum(returned * beaten), double(sum(returned)) * sum(absent))",
    )
