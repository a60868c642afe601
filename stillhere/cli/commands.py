"""CLI subcommands. Each validates its arguments and returns a deferred action, so bad options fail before Spark starts."""

from __future__ import annotations

import csv
import sys
from argparse import Namespace
from collections.abc import Callable
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stillhere.cli import options
from stillhere.cli.options import Options, optional, required
from stillhere.jobs.dimensions import DimensionHistory
from stillhere.jobs.fit import backfill_fits, promote_if_better, run_fit
from stillhere.jobs.gate import DriftGate, score_with_drift_check
from stillhere.jobs.late import DELIVERY_ORDER, ClientDayTable, rescore_late_clients
from stillhere.jobs.load import load_days
from stillhere.jobs.requests import preflight_fits, run_score_requests
from stillhere.jobs.rolling import CurrentProfiles, RollingHistory
from stillhere.jobs.score import (
    ScoreOptions,
    backfill_scores,
    fit_then_score,
    run_score,
    score_around_outages,
)
from stillhere.jobs.summary import client_summary
from stillhere.operators.evaluation import Trial
from stillhere.operators.history import History
from stillhere.operators.segment_models import SegmentEvaluation
from stillhere.periods import MONTH_DAYS, DayRange, TimeWindow, add_days, scoring_window
from stillhere.plans.catalog import all_plans
from stillhere.schemas import DIMENSIONS, REQUEST_SCHEMA
from stillhere.sources import files
from stillhere.sources.activity import (
    ActivitySource,
    DeliverySource,
    LakeSource,
    WarehouseSource,
)
from stillhere.sources.stores import ParamStore, ProfileStore
from stillhere.streaming.base import StreamJob
from stillhere.streaming.clients import (
    ScoreStream,
    SpellStream,
    SummaryStream,
    UnexpectedReturnStream,
)
from stillhere.streaming.ledgers import (
    ClientDayStream,
    DailyActiveStream,
    LatenessStream,
)

SparkAction = Callable[[SparkSession], object]
ActionBuilder = Callable[[Namespace], SparkAction]


class Command(NamedTuple):
    prepare: ActionBuilder
    options: Options


COMMANDS: dict[str, Command] = {}


def command(
    name: str, *option_groups: Options
) -> Callable[[ActionBuilder], ActionBuilder]:
    """Register a command with its options. The decorated function's docstring is used as the help text."""

    def register(prepare: ActionBuilder) -> ActionBuilder:
        COMMANDS[name] = Command(
            prepare, {flag: group[flag] for group in option_groups for flag in group}
        )
        return prepare

    return register


@command("fit", options.RUN_DATE, options.SOURCE, options.FIT)
def _fit(args: Namespace) -> SparkAction:
    """Fit the model on the days before the run date and publish its parameters under that date."""
    source = options.source(args)
    fit_options = options.build_fit_options(args)
    return lambda spark: run_fit(
        spark, args.run_date, source, ParamStore(spark, args.params), fit_options
    )


@command("score", options.RUN_DATE, options.SOURCE, options.SCORE)
def _score(args: Namespace) -> SparkAction:
    """Score the clients of the days up to the run date with the newest parameters and publish their profiles."""
    source = options.source(args)
    score_options = options.build_score_options(args)
    return lambda spark: run_score(
        spark, args.run_date, source, *_create_stores(spark, args), score_options
    )


@command("fit-and-score", options.RUN_DATE, options.SOURCE, options.FIT, options.SCORE)
def _fit_and_score(args: Namespace) -> SparkAction:
    """Fit, unless the run date has parameters already, and then score."""
    source = options.source(args)
    job_options = (options.build_fit_options(args), options.build_score_options(args))
    return lambda spark: fit_then_score(
        spark, args.run_date, source, *_create_stores(spark, args), *job_options
    )


@command("promote", options.RUN_DATE, options.SOURCE, options.FIT, options.REPORT)
def _promote(args: Namespace) -> SparkAction:
    """Fit, and publish only if that predicts the week from the run date better than the stored parameters."""
    source = options.source(args)
    fit_options = options.build_fit_options(args)

    def action(spark: SparkSession) -> None:
        store = ParamStore(spark, args.params)
        _write_report(
            args,
            promote_if_better(spark, args.run_date, source, store, store, fit_options),
        )

    return action


@command(
    "backfill-fits", options.RUN_DATES, options.SOURCE, options.FIT, options.REPORT
)
def _backfill_fits(args: Namespace) -> SparkAction:
    """Fit those of the run dates that have no parameters yet."""
    source = options.source(args)
    fit_options = options.build_fit_options(args)
    dates = options.run_dates(args)
    return lambda spark: _write_report(
        args,
        backfill_fits(
            spark, dates, source, ParamStore(spark, args.params), fit_options
        ),
    )


@command("backfill-scores", options.RUN_DATES, options.SOURCE, options.SCORE)
def _backfill_scores(args: Namespace) -> SparkAction:
    """Score those of the run dates that are missing or half written."""
    source = options.source(args)
    score_options = options.build_score_options(args)
    dates = options.run_dates(args)
    return lambda spark: backfill_scores(
        spark, dates, source, *_create_stores(spark, args), score_options
    )


@command(
    "score-gated",
    options.RUN_DATES,
    options.SOURCE,
    options.SCORE,
    options.REPORT,
    required("--quarantine", "the store for held runs, on the profiles' file system"),
    optional(
        "--max-shift",
        "hold a run that moves more of the clients",
        type=float,
        default=DriftGate.max_shift,
    ),
)
def _score_gated(args: Namespace) -> SparkAction:
    """Score the run dates in order, and publish those whose scores stay close to the last published ones."""
    source = options.source(args)
    score_options = options.build_score_options(args)
    dates = options.run_dates(args)

    def action(spark: SparkSession) -> None:
        param_store, profile_store = _create_stores(spark, args)
        drift_gate = DriftGate(
            profile_store, ProfileStore(spark, args.quarantine), args.max_shift
        )
        _write_report(
            args,
            score_with_drift_check(
                spark, dates, source, param_store, drift_gate, score_options
            ),
        )

    return action


@command(
    "score-outages",
    options.RUN_DATE,
    options.SOURCE,
    options.PARAMS,
    options.WINDOW_LENGTH,
    options.OUTPUT,
)
def _score_outages(args: Namespace) -> SparkAction:
    """Print the days on which data was lost, and write scores that take silence on those days as unknown."""
    source = options.source(args)
    score_options = ScoreOptions(args.model_days, options.population(args))

    def action(spark: SparkSession) -> None:
        outages, scores_df = score_around_outages(
            spark, args.run_date, source, ParamStore(spark, args.params), score_options
        )
        scores_df.write.parquet(args.output)
        print(*outages, sep="\n")

    return action


@command(
    "compare-segments",
    options.RUN_DATE,
    options.SOURCE,
    options.WINDOW_LENGTH,
    options.OUTPUT,
    optional("--segment", "the column whose values get a fit each", default="country"),
    optional(
        "--holdout-days",
        "the days after the run date to judge by",
        type=int,
        default=TimeWindow.holdout_days,
    ),
)
def _compare_segments(args: Namespace) -> SparkAction:
    """Score under each segment's own fit and under the shared one, and write the fits, the errors and the clients."""
    source = options.source(args)
    population = options.population(args)
    dims = [args.segment]
    window = TimeWindow(add_days(args.run_date, 1), args.model_days, args.holdout_days)

    def action(spark: SparkSession) -> None:
        history = History.of(
            source.read(spark, window.span, population, dims), window.span, dims
        )
        evaluation = SegmentEvaluation.of(
            Trial.of(history, window.model), args.segment, window.holdout_days
        )
        evaluation.write_reports(args.output)
        evaluation.clients().write.parquet(files.child(args.output, "clients"))

    return action


@command("check-fit-requests", options.REQUESTS, options.REPORT)
def _check_fit_requests(args: Namespace) -> SparkAction:
    """Say of each requested fit whether it is valid and has enough clients."""
    return lambda spark: _write_report(
        args, preflight_fits(spark, *_load_requests(spark, args))
    )


@command(
    "run-score-requests",
    options.REQUESTS,
    options.PARAMS,
    options.PROFILES,
    options.REPORT,
)
def _run_score_requests(args: Namespace) -> SparkAction:
    """Run each valid scoring request and report on all of them."""
    return lambda spark: _write_report(
        args,
        run_score_requests(
            spark, *_load_requests(spark, args), *_create_stores(spark, args)
        ),
    )


@command("summary", options.SOURCE, options.SUMMARY)
def _summary(args: Namespace) -> SparkAction:
    """Write each client's recency, frequency and opportunities, optionally with its days in a holdout."""
    summary_args = (
        options.source(args),
        options.build_time_window(args),
        options.population(args),
        args.dims,
    )
    return lambda spark: client_summary(
        spark, *summary_args, args.holdout, args.historical
    ).write.parquet(args.output)


@command(
    "roll",
    options.RUN_DATE,
    options.SOURCE,
    options.WINDOW_LENGTH,
    required("--state", "the state's folder"),
)
def _roll(args: Namespace) -> SparkAction:
    """Carry the stored days of each client forward to the run date, reading only the days that are new."""
    source = options.source(args)
    population = options.population(args)
    window = scoring_window(args.run_date, args.model_days)
    return lambda spark: RollingHistory(
        spark, args.state, source, len(window), population
    ).advance_to(window.last)


@command(
    "track-dimensions",
    options.SOURCE,
    required(
        "--days", "the new days, like 2024-07-01..2024-07-07", type=DayRange.parse
    ),
    required("--table", "the folder of the history"),
)
def _track_dimensions(args: Namespace) -> SparkAction:
    """Extend the dated versions of each client's dimensions by some later days."""
    source = options.source(args)
    population = options.population(args)
    read_new_rows = partial(
        source.read, days=args.days, population=population, dims=DIMENSIONS
    )
    return lambda spark: DimensionHistory(spark, args.table).extend(
        read_new_rows(spark)
    )


@command(
    "update-current",
    options.RUN_DATE,
    options.PROFILES,
    required("--table", "the folder of current profiles"),
)
def _update_current(args: Namespace) -> SparkAction:
    """Upsert a published run date into the table of one current profile per client."""

    def action(spark: SparkSession) -> None:
        CurrentProfiles(spark, args.table).apply(
            args.run_date, ProfileStore(spark, args.profiles).read(args.run_date)
        )

    return action


@command(
    "load",
    options.TABLE,
    required("--table", "the folder of the typed table"),
    required("--quarantine", "the folder for rejected rows"),
    required("--name", "this load's name in the quarantine"),
    options.REPORT,
)
def _load(args: Namespace) -> SparkAction:
    """Validate raw lake rows and load them into a typed table with one folder per day."""
    lake = options.table(args)
    return lambda spark: _write_report(
        args, load_days(lake.raw(spark), args.table, args.quarantine, args.name)
    )


@command(
    "merge-late",
    options.DELIVERIES,
    options.POPULATION,
    required("--table", "the folder of the table of client days"),
    optional("--base", "Parquet lake rows to load first, replacing their days"),
    options.COMPACT,
)
def _merge_late(args: Namespace) -> SparkAction:
    """Upsert late and corrected rows into the table of one row per client and day."""
    population = options.population(args)

    def action(spark: SparkSession) -> None:
        table = ClientDayTable(spark, args.table)
        if args.base:
            table.load(LakeSource(args.base).read(spark, None, population, DIMENSIONS))
        table.merge(
            DeliverySource(args.deliveries).read(
                spark, None, population, (*DELIVERY_ORDER, *DIMENSIONS)
            )
        )
        if args.compact:
            table.compact()

    return action


@command(
    "rescore-late",
    options.RUN_DATE,
    options.DELIVERIES,
    options.PROFILES,
    options.COMPACT,
    options.REPORT,
)
def _rescore_late(args: Namespace) -> SparkAction:
    """Correct a published date for the clients that late deliveries have changed, and report on those."""

    def action(spark: SparkSession) -> None:
        store = ProfileStore(spark, args.profiles, args.write_tasks)
        _write_report(
            args,
            rescore_late_clients(
                spark, args.run_date, DeliverySource(args.deliveries), store
            ),
        )
        if args.compact:
            store.compact(args.run_date)

    return action


_ACTIVITY_STREAM = {
    **options.STREAM,
    **options.LAYOUT,
    **options.TABLE,
    **options.POPULATION,
}


@command("stream-summaries", _ACTIVITY_STREAM, options.RUN_DATE, options.WINDOW_LENGTH)
def _stream_summaries(args: Namespace) -> SparkAction:
    """Keep the client summaries of a run date current as activity arrives."""
    return _build_stream_action(
        args,
        _bind_activity_source(
            args, SummaryStream, days=scoring_window(args.run_date, args.model_days)
        ),
    )


@command(
    "stream-scores",
    _ACTIVITY_STREAM,
    options.RUN_DATE,
    options.WINDOW_LENGTH,
    options.PARAMS,
)
def _stream_scores(args: Namespace) -> SparkAction:
    """Keep the scores of a run date current as activity arrives."""
    job_factory = _bind_activity_source(
        args, ScoreStream, days=scoring_window(args.run_date, args.model_days)
    )
    return _build_stream_action(
        args,
        lambda spark: job_factory(
            spark, params=ParamStore(spark, args.params).in_force(args.run_date).params
        ),
    )


@command(
    "stream-spells",
    _ACTIVITY_STREAM,
    required("--days", "like 2024-01-01..2024-08-04", type=DayRange.parse),
)
def _stream_spells(args: Namespace) -> SparkAction:
    """Track each client's unbroken spells as a monthly user."""
    return _build_stream_action(
        args, _bind_activity_source(args, SpellStream, days=args.days)
    )


@command("stream-returns", _ACTIVITY_STREAM, options.RUN_DATE, options.PROFILES)
def _stream_returns(args: Namespace) -> SparkAction:
    """Raise an alert for each client that the run date's profiles had written off but that comes back."""
    job_factory = _bind_activity_source(
        args,
        UnexpectedReturnStream,
        days=DayRange.starting(add_days(args.run_date, 1), MONTH_DAYS),
    )
    return _build_stream_action(
        args,
        lambda spark: job_factory(
            spark, scores=ProfileStore(spark, args.profiles).read(args.run_date)
        ),
    )


@command("stream-daily-active", _ACTIVITY_STREAM)
def _stream_daily_active(args: Namespace) -> SparkAction:
    """Count rows and clients per day and country as they arrive."""
    return _build_stream_action(args, _bind_activity_source(args, DailyActiveStream))


@command("stream-client-days", options.STREAM, options.TABLE, options.POPULATION)
def _stream_client_days(args: Namespace) -> SparkAction:
    """Turn arriving lake rows into a table that has each client and day once."""
    lake = options.table(args)
    population = options.population(args)
    return _build_stream_action(
        args,
        lambda spark: ClientDayStream(spark, lake, args.folder, population=population),
    )


@command("stream-lateness", options.STREAM, options.DELIVERIES)
def _stream_lateness(args: Namespace) -> SparkAction:
    """Watch how late deliveries are and how far back they reach."""
    return _build_stream_action(
        args,
        lambda spark: LatenessStream(
            spark, DeliverySource(args.deliveries), args.folder
        ),
    )


@command(
    "plan",
    {
        "name": {
            "choices": sorted(all_plans()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        }
    },
    required("--data-dir", "the folder that holds each table as <name>.parquet"),
    options.REPORT,
)
def _plan(args: Namespace) -> SparkAction:
    """Run a ready-made plan over a folder of tables, and print or save its result."""
    plan = all_plans()[args.name]
    return lambda spark: _write_report(args, plan(spark, args.data_dir))


def _create_stores(
    spark: SparkSession, args: Namespace
) -> tuple[ParamStore, ProfileStore]:
    return ParamStore(spark, args.params), ProfileStore(
        spark, args.profiles, args.write_tasks
    )


def _load_requests(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, dict[str, ActivitySource]]:
    sources = {
        "lake": LakeSource(args.lake),
        "warehouse": WarehouseSource(args.warehouse),
    }
    return spark.read.schema(REQUEST_SCHEMA).parquet(args.requests), sources


def _bind_activity_source(
    args: Namespace, job_cls: type[StreamJob], **kwargs: object
) -> Callable[..., StreamJob]:
    source = options.table(args, args.source)
    population = options.population(args)
    return partial(
        job_cls, source=source, folder=args.folder, population=population, **kwargs
    )


def _build_stream_action(
    args: Namespace, job_factory: Callable[[SparkSession], StreamJob]
) -> SparkAction:
    return lambda spark: job_factory(spark).start(args.interval).awaitTermination()


def _write_report(args: Namespace, report_df: DataFrame) -> None:
    """Write a report to Parquet, or print it in full as CSV, fetching one partition at a time."""
    if args.output:
        report_df.write.parquet(args.output)
    else:
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([report_df.columns], report_df.toLocalIterator())
        )
