"""Scoring job that publishes profiles for recently active clients using the effective model parameters."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillhere.jobs.fit import FitOptions, run_fit
from stillhere.operators.history import History
from stillhere.operators.outages import find_outages, score_with_outage_correction
from stillhere.operators.rfn import MAX_PACKED_DAYS, summarise_clients
from stillhere.operators.scoring import HORIZONS, pattern_scores, profiles
from stillhere.params import ModelParams
from stillhere.periods import (
    MODEL_DAYS,
    MONTH_DAYS,
    WEEK_DAYS,
    DayRange,
    as_date,
    scoring_window,
)
from stillhere.schemas import DIMENSIONS, HISTORY
from stillhere.session import LayoutTransform, run_concurrently
from stillhere.sources.activity import ActivitySource
from stillhere.sources.population import ALL_SAMPLES, Population
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.stores import DatePartitionedStore, ParamStore, ProfileStore

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

# Each date in a shared scan adds a copy of the dimensions to every client row, so backfills run in batches.
DATES_PER_SCAN = 14


@dataclass(frozen=True)
class ScoreOptions:
    model_days: int = MODEL_DAYS
    population: Population = ALL_SAMPLES
    dims: Sequence[str] = DIMENSIONS
    horizons: Sequence[int] = HORIZONS
    mau_days: int = MONTH_DAYS

    def __post_init__(self) -> None:
        if min(self.model_days, self.mau_days, *self.horizons) < 1:
            raise ValueError("the model window and every horizon need at least one day")
        object.__setattr__(self, "dims", tuple(self.dims))
        object.__setattr__(self, "horizons", tuple(self.horizons))


@dataclass(frozen=True)
class ScoreRun:
    """All inputs, other than activity data, that determine a date's profiles. Stored alongside the profiles."""

    run_date: date | str
    params: ModelParams
    options: ScoreOptions = ScoreOptions()

    @classmethod
    def of_published(cls, store: ProfileStore, run_date: date | str) -> ScoreRun:
        settings = store.settings(run_date)
        params = ModelParams(*settings.pop("params"))
        population = Population.of(json.loads(settings.pop("population")))
        return cls(run_date, params, ScoreOptions(population=population, **settings))

    @property
    def window(self) -> DayRange:
        return scoring_window(self.run_date, self.options.model_days)

    @property
    def keeps_days(self) -> bool:
        """Whether profiles can store their daily activity for later correction. Longer windows must be rescored."""
        return len(self.window) <= MAX_PACKED_DAYS

    def settings(self) -> dict | None:
        settings = {
            **vars(self.options),
            "population": str(self.options.population),
            "params": [*self.params],
        }
        return settings if self.keeps_days else None

    def summary(self, spark: SparkSession, source: ActivitySource) -> DataFrame:
        activity = source.read(
            spark, self.window, self.options.population, self.options.dims
        )
        if self.keeps_days:
            return History.of(activity, self.window, self.options.dims).summary(
                keep_days=True
            )
        return summarise_clients(activity, self.window, self.options.dims)

    def profiles(self, summary: DataFrame) -> DataFrame:
        return profiles(
            summary,
            self.params,
            self.options.model_days,
            self.options.horizons,
            self.options.mau_days,
        )

    def publish(self, source: ActivitySource, store: ProfileStore) -> None:
        """Score and publish the profiles. The write layout is applied before the score columns widen the rows."""
        scored = self.profiles(store.arrange(self.summary(store.spark, source)))
        store.publish(self.run_date, scored, self.settings(), arranged=True)


def score_clients(
    spark: SparkSession,
    run_date: date | str,
    source: ActivitySource,
    params: ModelParams,
    options: ScoreOptions = ScoreOptions(),
) -> DataFrame:
    """Return the profiles for the window ending on ``run_date`` without publishing them."""
    run = ScoreRun(run_date, params, options)
    return run.profiles(run.summary(spark, source).drop(HISTORY))


@contextmanager
def score_dates(
    spark: SparkSession,
    run_dates: Iterable[date | str],
    source: ActivitySource,
    params: ParamStore,
    options: ScoreOptions = ScoreOptions(),
    arrange: LayoutTransform | None = None,
) -> Iterator[list[tuple[ScoreRun, DataFrame]]]:
    """Score each date with its effective parameters in one source scan, and yield the (run, profiles) pairs.

    The profiles keep the layout applied by ``arrange`` and are only readable inside the ``with`` block.
    """
    runs = [
        ScoreRun(day, entry.params, options)
        for day, entry in params.in_force_on(map(as_date, run_dates)).items()
    ]
    span = DayRange.covering(run.window for run in runs)
    history = History.of(
        source.read(spark, span, options.population, options.dims), span, options.dims
    )
    with ScratchSpace(spark, "clients") as scratch:
        summaries = history.summaries([run.window for run in runs], scratch, arrange)
        yield [(run, run.profiles(summary)) for run, summary in zip(runs, summaries)]


def run_score(
    spark: SparkSession,
    run_date: date | str,
    source: ActivitySource,
    params: ParamStore,
    store: ProfileStore,
    options: ScoreOptions = ScoreOptions(),
) -> DataFrame:
    """Publish and read back the profiles for ``run_date``. Raise before writing if no parameters are in effect."""
    effective = params.in_force(run_date)
    log.info(
        "scoring %s with %s of %s", run_date, effective.params, effective.valid_from
    )
    ScoreRun(run_date, effective.params, options).publish(source, store)
    published = store.read(run_date)
    log.info("read back: %s", published.take(PREVIEW_ROWS))
    return published


def backfill_scores(
    spark: SparkSession,
    run_dates: Iterable[date | str],
    source: ActivitySource,
    params: ParamStore,
    store: ProfileStore,
    options: ScoreOptions = ScoreOptions(),
) -> list[date]:
    """Publish profiles for missing or partially written dates and return those dates. Completed dates are skipped."""

    def publish_run(scored_run: tuple[ScoreRun, DataFrame]) -> None:
        run, client_profiles = scored_run
        store.publish(run.run_date, client_profiles, run.settings(), arranged=True)

    pending_dates = sorted(
        day for day in set(map(as_date, run_dates)) if not store.is_finished(day)
    )
    for start in range(0, len(pending_dates), DATES_PER_SCAN):
        batch_dates = pending_dates[start : start + DATES_PER_SCAN]
        with score_dates(
            spark, batch_dates, source, params, options, store.arrange
        ) as runs:
            run_concurrently(spark, publish_run, runs)
    return pending_dates


def score_around_outages(
    spark: SparkSession,
    run_date: date | str,
    source: ActivitySource,
    params: ParamStore,
    options: ScoreOptions = ScoreOptions(),
) -> tuple[list[date], DataFrame]:
    """Return the window's outage dates, and scores that treat inactivity on those dates as missing data."""
    window = scoring_window(run_date, options.model_days)
    model_params = params.in_force(run_date).params
    span = window.widened(before=WEEK_DAYS)
    with ScratchSpace(spark, "outage-scores") as scratch:
        history = History.of(source.read(spark, span, options.population), span).saved(
            scratch
        )
        outages = find_outages(history, window)
        log.info("outages in %s: %s", window, ", ".join(map(str, outages)) or "none")
        return outages, scratch.result(
            score_with_outage_correction(
                history, window, outages, model_params, options.mau_days
            )
        )


def fit_then_score(
    spark: SparkSession,
    run_date: date | str,
    source: ActivitySource,
    params: ParamStore,
    store: ProfileStore,
    fit_options: FitOptions = FitOptions(),
    score_options: ScoreOptions = ScoreOptions(),
) -> DataFrame:
    """Fit the model unless the date's parameters are already published, then score with the stored parameters."""
    if not params.is_finished(run_date):
        run_fit(spark, run_date, source, params, fit_options)
    return run_score(spark, run_date, source, params, store, score_options)


def publish_pattern_scores(
    spark: SparkSession,
    run_date: date | str,
    params: ParamStore,
    store: DatePartitionedStore,
    options: ScoreOptions = ScoreOptions(),
) -> DataFrame:
    """Publish a lookup table of scores for every possible pattern under the parameters' effective date."""
    effective = params.in_force(run_date)
    lookup_table = pattern_scores(
        spark, effective.params, options.model_days, options.horizons, options.mau_days
    )
    return store.write(effective.valid_from, lookup_table)
