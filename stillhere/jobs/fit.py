"""Fit the model's four parameters on recent activity and publish them by run date."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stillhere.functions.keys import is_sampled
from stillhere.operators.evaluation import Trial, errors_by_model
from stillhere.operators.fitting import Fit, FitSpec, PatternTable, fit_groups_adaptive
from stillhere.operators.history import History, patterns_per_window
from stillhere.operators.patterns import pattern_counts, sample_clients, subset_counts
from stillhere.operators.rfn import summarise_clients
from stillhere.params import (
    DEFAULT_PENALIZER,
    DEFAULT_INITIAL_PARAMS,
    PARAM_COLUMNS,
    ModelParams,
)
from stillhere.periods import (
    FIT_HOLDOUT_DAYS,
    MODEL_DAYS,
    DayRange,
    TimeWindow,
    add_days,
    as_date,
    fit_window,
)
from stillhere.schemas import CLIENT_KEYS, RUN_DATE
from stillhere.session import checkpoint, run_concurrently, create_small_dataframe
from stillhere.sources.activity import ActivitySource
from stillhere.sources.population import Population
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.stores import ParamStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitOptions:
    """Fit job options. Defaults suit a very large population: 10% of one bucket, which must exceed 50,000 clients."""

    model_days: int = MODEL_DAYS
    population: Population = Population(sample_ids=42)
    sample_fraction: float = 0.1
    min_users: int = 50_000
    penalizer: float = DEFAULT_PENALIZER
    start: ModelParams = DEFAULT_INITIAL_PARAMS
    seed: int = 0

    def __post_init__(self) -> None:
        if self.model_days < 1:
            raise ValueError(
                f"the model window needs at least one day, got {self.model_days}"
            )
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"the sample fraction must be above 0 and at most 1, got {self.sample_fraction}"
            )
        self.spec()

    def spec(self) -> FitSpec:
        """Return the optimiser settings, which ``FitSpec`` validates on construction."""
        return FitSpec(self.penalizer, self.start, self.min_users)


@dataclass(frozen=True)
class FitReport:
    """Summary of a published fit. ``n_population``, the client count before sampling, is set only if requested."""

    run_date: date
    fit: Fit
    n_population: int | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        fit = self.fit
        row = (
            self.run_date,
            self.n_population,
            fit.n_users,
            fit.n_patterns,
            *fit.params,
            fit.objective,
        )
        counts_ddl = "n_population bigint, n_users bigint, n_patterns bigint"
        return create_small_dataframe(
            spark,
            [row],
            f"{RUN_DATE} date, {counts_ddl}, {PARAM_COLUMNS}, objective double",
        )


def run_fit(
    spark: SparkSession,
    run_date: date | str,
    source: ActivitySource,
    store: ParamStore,
    options: FitOptions = FitOptions(),
    count_population: bool = False,
) -> FitReport:
    """Fit on the days before ``run_date`` and publish for that date. Raise without writing if there are too few clients.

    Unsampled clients are filtered out at the scan, unless ``count_population`` requires counting them too.
    """
    window = fit_window(run_date, options.model_days)
    summary = summarise_clients(source.read(spark, window, options.population), window)
    in_sample = is_sampled(CLIENT_KEYS, options.sample_fraction, options.seed)
    n_population = None
    if count_population:
        table = PatternTable(subset_counts(summary, n_custs=in_sample, n_all=lit(True)))
        (n_population,) = table.frame.agg(F.sum("n_all")).first()
    else:
        table = PatternTable(pattern_counts(summary.where(in_sample)))
    fit = table.fit(options.spec())
    store.publish(run_date, fit.params)
    return FitReport(as_date(run_date), fit, n_population)


def backfill_fits(
    spark: SparkSession,
    run_dates: Iterable[date | str],
    source: ActivitySource,
    store: ParamStore,
    options: FitOptions = FitOptions(),
) -> DataFrame:
    """Fit and publish each date missing from the store, like ``run_fit`` but in parallel and from a single scan.

    Dates with too few clients are skipped. The result has one row per date, including previously published dates.
    """
    windows = {
        run_date: fit_window(run_date, options.model_days)
        for run_date in sorted(map(as_date, run_dates))
    }
    span = DayRange.covering(windows.values())
    activity = sample_clients(
        source.read(spark, span, options.population),
        options.sample_fraction,
        options.seed,
    )
    history = History.of(activity, span)
    patterns = checkpoint(
        pattern_counts(
            patterns_per_window(history.frame, history.bits, RUN_DATE, windows),
            RUN_DATE,
        )
    )
    n_users = dict(patterns.groupBy(RUN_DATE).sum("n_custs").collect())

    completed_dates = [run_date for run_date in windows if store.is_finished(run_date)]
    fits = fit_groups_adaptive(
        patterns.where(~col(RUN_DATE).isin(completed_dates)), RUN_DATE, options.spec()
    )
    new_params = {
        row[RUN_DATE]: ModelParams.from_row(row)
        for row in fits.where("alpha IS NOT NULL").collect()
    }
    run_concurrently(
        spark,
        lambda run_date: store.publish(run_date, new_params[run_date]),
        new_params,
    )

    published = new_params | {
        run_date: row.params
        for run_date, row in store.in_force_on(completed_dates).items()
    }
    for run_date in windows.keys() - published.keys():
        log.warning(
            "skipped %s, which has only %d clients", run_date, n_users.get(run_date, 0)
        )
    rows = [
        (day, n_users.get(day, 0), day in published, *published.get(day, [None] * 4))
        for day in windows
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"{RUN_DATE} date, n_users bigint, published boolean, {PARAM_COLUMNS}",
    )


def promote_if_better(
    spark: SparkSession,
    holdout_start: date | str,
    source: ActivitySource,
    incumbent_store: ParamStore,
    store: ParamStore,
    options: FitOptions = FitOptions(),
    holdout_days: int = FIT_HOLDOUT_DAYS,
) -> DataFrame:
    """Fit a candidate and publish it only if it outperforms the parameters in effect at the time on the holdout.

    Models are compared by RMSE over all clients in the population; a tie keeps the incumbent. A promoted
    candidate takes effect the day after the holdout ends, the first day on which the result is known.
    """
    window = TimeWindow(holdout_start, options.model_days, holdout_days)
    incumbent = incumbent_store.in_force(window.model.last).params
    with ScratchSpace(spark, "promotion") as scratch:
        history = History.of(
            source.read(spark, window.span, options.population), window.span
        ).saved(scratch)
        sample = sample_clients(
            history.summary(window.model), options.sample_fraction, options.seed
        )
        models = {
            "candidate": PatternTable(pattern_counts(sample))
            .fit(options.spec())
            .params,
            "incumbent": incumbent,
        }
        errors = errors_by_model(Trial.of(history, window.model), models, holdout_days)
        rmse = dict(errors.select("model", "rmse").collect())
    best_model = "candidate" if rmse["candidate"] < rmse["incumbent"] else "incumbent"
    if best_model == "candidate":
        store.publish(add_days(window.holdout.last, 1), models[best_model])
    rows = [
        (name, *params, rmse[name], name == best_model)
        for name, params in models.items()
    ]
    return create_small_dataframe(
        spark, rows, f"model string, {PARAM_COLUMNS}, rmse double, chosen boolean"
    )
