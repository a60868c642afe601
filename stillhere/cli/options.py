"""Shared CLI options and helpers that build library objects from the parsed arguments."""

from __future__ import annotations

from argparse import Namespace
from datetime import date
from typing import Any

from stillhere.jobs.fit import FitOptions
from stillhere.jobs.score import ScoreOptions
from stillhere.params import PARAM_NAMES, ModelParams
from stillhere.periods import MODEL_DAYS, DayRange, TimeWindow
from stillhere.sources.activity import ActivitySource, TableSource
from stillhere.sources.population import ALL_SAMPLES, Population
from stillhere.sources.registry import LAYOUTS, open_source, open_table

# Maps each flag to its keyword arguments for ``add_argument``.
Options = dict[str, dict[str, Any]]


def required(flag: str, help: str, **kwargs: Any) -> Options:
    return optional(flag, help, required=True, **kwargs)


def optional(flag: str, help: str, **kwargs: Any) -> Options:
    return {flag: {"help": help, **kwargs}}


RUN_DATE = required("--run-date", "as yyyy-MM-dd", type=date.fromisoformat)
RUN_DATES = required(
    "--run-dates",
    "dates, or ranges like 2024-06-24..2024-06-30",
    type=DayRange.parse,
    nargs="+",
)
WINDOW_LENGTH = optional(
    "--model-days", "the length of the model window", type=int, default=MODEL_DAYS
)
PARAMS = required("--params", "the folder of the parameter store")
PROFILES = {
    **required("--profiles", "the folder of the profile store"),
    **optional(
        "--write-tasks",
        "the tasks that write a date; without it, one per shuffle partition",
        type=int,
    ),
}
DELIVERIES = required("--deliveries", "the Parquet table of late rows")
OUTPUT = required("--output", "a new Parquet folder")
REPORT = optional(
    "--output",
    "a new Parquet folder for the report; without it, the whole report is printed",
)
COMPACT = optional(
    "--compact",
    "then move all changes into the folders, for plain readers",
    action="store_true",
)

TABLE = {
    **required(
        "--location", "the activity's path, or its table name if the format is 'table'"
    ),
    **optional(
        "--format", "a Spark data source, or 'table' for the catalog", default="parquet"
    ),
    **optional(
        "--reader-option",
        "for Spark's reader",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
    ),
}
LAYOUT = optional("--source", "the activity's layout", choices=LAYOUTS, default="lake")
POPULATION = {
    **optional("--app-name", "the application to model", default=Population.app_name),
    **optional("--channel", "the channel to model", default=Population.channel),
    **optional(
        "--sample-ids",
        "buckets in 0..99, or none for all; if left out, a fit reads bucket 42",
        nargs="*",
    ),
    **optional("--countries", "keep only rows from these countries", nargs="*"),
    **optional(
        "--where",
        "a column and the values that it may hold",
        nargs="+",
        action="append",
        default=[],
    ),
    **optional(
        "--where-null",
        "columns that must be null, or hold a value given with --where",
        nargs="*",
        default=[],
    ),
}
SOURCE = {
    **LAYOUT,
    **TABLE,
    **optional("--staging-dir", "where the warehouse's extract is staged"),
    **optional(
        "--reuse-staged",
        "read a matching extract that has not expired, if there is one",
        action="store_true",
    ),
    **POPULATION,
}

FIT = {
    **PARAMS,
    **WINDOW_LENGTH,
    **optional(
        "--sample-fraction",
        "the share of clients to fit",
        type=float,
        default=FitOptions.sample_fraction,
    ),
    **optional(
        "--seed", "decides which clients are drawn", type=int, default=FitOptions.seed
    ),
    **optional(
        "--min-users",
        "refuse unless there are more clients than this",
        type=int,
        default=FitOptions.min_users,
    ),
    **optional(
        "--penalizer",
        "the weight of the parameters' squares",
        type=float,
        default=FitOptions.penalizer,
    ),
    **optional(
        "--start",
        "the first guess",
        type=float,
        nargs=4,
        default=[*FitOptions.start],
        metavar=PARAM_NAMES,
    ),
}
SCORE = {
    **PARAMS,
    **PROFILES,
    **WINDOW_LENGTH,
    **optional(
        "--dims",
        "columns to copy from each client's first day",
        nargs="*",
        default=ScoreOptions.dims,
    ),
    **optional(
        "--horizons",
        "days ahead to expect activity for",
        type=int,
        nargs="*",
        default=ScoreOptions.horizons,
    ),
}
SUMMARY = {
    **optional(
        "--holdout-start", "the day after the model window", type=date.fromisoformat
    ),
    **optional("--days-from-today", "the same day, counted from today", type=int),
    **optional(
        "--model-days",
        "the length of the model window",
        type=int,
        default=TimeWindow.model_days,
    ),
    **optional(
        "--holdout-days",
        "the length of the holdout",
        type=int,
        default=TimeWindow.holdout_days,
    ),
    **optional(
        "--holdout", "add each client's active days in the holdout", action="store_true"
    ),
    **optional(
        "--historical",
        "count rows instead of days and skip the holdout's last day",
        action="store_true",
    ),
    **optional(
        "--dims", "columns to copy from each client's first day", nargs="*", default=()
    ),
    **OUTPUT,
}
REQUESTS = {
    **required("--requests", "the Parquet table of requested runs"),
    **required("--lake", "the Parquet table of the lake"),
    **required("--warehouse", "the Parquet table of the warehouse"),
}
STREAM = {
    **required("--folder", "where the stream keeps its checkpoint and its tables"),
    **optional(
        "--interval",
        "look for new files this often, such as '10 minutes'; without it, stop once caught up",
    ),
}


def source(args: Namespace) -> ActivitySource:
    reader_options = dict(args.reader_option)
    return open_source(
        args.source,
        args.location,
        args.staging_dir,
        args.format,
        reader_options,
        args.reuse_staged,
    )


def table(args: Namespace, layout: str = "lake") -> TableSource:
    return open_table(layout, args.location, args.format, dict(args.reader_option))


def population(args: Namespace, default: Population = ALL_SAMPLES) -> Population:
    sample_ids = default.sample_ids if args.sample_ids is None else args.sample_ids
    filters = {column: [None] for column in args.where_null}
    for column, *values in args.where:
        if not values:
            raise ValueError(f"--where {column} needs at least one value")
        filters.setdefault(column, []).extend(values)
    return Population(args.app_name, args.channel, sample_ids, args.countries, filters)


def build_fit_options(args: Namespace) -> FitOptions:
    fit_population = population(args, FitOptions.population)
    initial_params = ModelParams(*args.start)
    return FitOptions(
        args.model_days,
        fit_population,
        args.sample_fraction,
        args.min_users,
        args.penalizer,
        initial_params,
        args.seed,
    )


def build_score_options(args: Namespace) -> ScoreOptions:
    return ScoreOptions(args.model_days, population(args), args.dims, args.horizons)


def run_dates(args: Namespace) -> list[date]:
    return sorted({day for day_range in args.run_dates for day in day_range})


def build_time_window(args: Namespace) -> TimeWindow:
    if (args.holdout_start is None) == (args.days_from_today is None):
        raise ValueError("give either --holdout-start or --days-from-today")
    if args.holdout_start is None:
        return TimeWindow.from_today(
            args.days_from_today, args.model_days, args.holdout_days
        )
    return TimeWindow(args.holdout_start, args.model_days, args.holdout_days)
