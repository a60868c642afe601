"""Validate job requests from a scheduler and run the valid ones.

Requests come from a control table. Each valid row represents a whole Spark job, so they are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    when,
)

from stillhere.functions.daybits import WORD_DAYS
from stillhere.functions.days import parse_bucket, parse_iso_day, within
from stillhere.functions.terms import literal
from stillhere.jobs.fit import FitOptions
from stillhere.jobs.score import ScoreOptions, ScoreRun, score_clients
from stillhere.operators.history import pack_days, unpack_days
from stillhere.operators.reports import aggregate
from stillhere.periods import (
    FIT_HOLDOUT_DAYS,
    MODEL_DAYS,
    DayRange,
    fit_window,
    scoring_window,
)
from stillhere.schemas import CLIENT_KEYS, DAY, DIMENSIONS, N_BUCKETS
from stillhere.session import run_concurrently, create_small_dataframe
from stillhere.sources.activity import ActivitySource
from stillhere.sources.population import ALL_SAMPLES, Population
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.stores import ParamStore, ProfileStore

DEFAULT_SOURCE = "lake"


def validate_requests(
    requests: DataFrame,
    command: str,
    source_names: Iterable[str],
    default_sample_ids: Sequence[int],
) -> DataFrame:
    """Return the requests for ``command`` with defaults applied and the first validation error, if any, in ``fault``."""
    with_defaults = requests.where(col("command") == command).select(
        "request_id",
        parse_iso_day("submission_date").alias("run_date"),
        coalesce("model_win", lit(MODEL_DAYS)).alias("model_win"),
        coalesce("sample_ids", lit(list(default_sample_ids)).cast("array<int>")).alias(
            "sample_ids"
        ),
        coalesce("source_name", lit(DEFAULT_SOURCE)).alias("source_name"),
        coalesce("check_min_users", lit(FitOptions.min_users)).alias("min_users"),
    )
    error_code = (
        when(isnull("run_date"), "bad_date")
        .when(expr("model_win < 1"), "bad_window")
        .when(
            expr(
                f"exists(sample_ids, id -> id IS NULL OR id < 0 OR id >= {N_BUCKETS})"
            ),
            "bad_sample_ids",
        )
        .when(~col("source_name").isin(*source_names), "bad_source")
    )
    return with_defaults.withColumn("fault", error_code)


def preflight_fits(
    spark: SparkSession, requests: DataFrame, sources: Mapping[str, ActivitySource]
) -> DataFrame:
    """Dry-run each 'fit' request, reporting whether it is valid, its window, and whether it has enough clients."""
    validated = validate_requests(
        requests, "fit", sources, FitOptions.population.sample_ids
    )
    valid_requests = validated.where("fault IS NULL").collect()
    scans = []
    for name, source in sources.items():
        source_requests = [
            request for request in valid_requests if request.source_name == name
        ]
        scans += [
            (source, source_requests[i : i + WORD_DAYS])
            for i in range(0, len(source_requests), WORD_DAYS)
        ]
    results = run_concurrently(spark, lambda scan: _count_clients(spark, *scan), scans)
    counts = create_small_dataframe(
        spark,
        [row for rows in results for row in rows],
        "request_id bigint, n_users bigint",
    )
    return validated.join(counts, "request_id", "left").selectExpr(
        "request_id",
        "coalesce(fault, if(n_users > min_users, 'ready', 'too_few_users')) AS status",
        "if(fault IS NULL, date_sub(run_date, model_win), NULL) AS model_start",
        f"if(fault IS NULL, date_add(run_date, {FIT_HOLDOUT_DAYS - 1}), NULL) AS holdout_last",
        "n_users",
    )


def _count_clients(
    spark: SparkSession, source: ActivitySource, requests: Sequence[Row]
) -> list[tuple[int, int]]:
    """Count clients for up to 63 requests in one scan, using a bitmask of the windows each client is active in."""
    windows = [fit_window(request.run_date, request.model_win) for request in requests]
    activity = _read_for_requests(spark, source, requests, windows)
    bit_exprs, count_exprs = [], []
    for position, (request, days) in enumerate(zip(requests, windows)):
        bit_exprs.append(f"if({within(days)}, {2 ** position}L, 0L)")
        bucket_filter = (
            f"bucket IN ({', '.join(map(str, request.sample_ids))})"
            if request.sample_ids
            else "true"
        )
        count_exprs.append(
            f"count_if(getbit(seen_in, {position}) = 1 AND {bucket_filter})"
        )
    clients = aggregate(
        activity, CLIENT_KEYS, seen_in=f"bit_or({' | '.join(bit_exprs)})"
    )
    totals = (
        clients.withColumn("bucket", parse_bucket()).selectExpr(*count_exprs).first()
    )
    return [(request.request_id, total) for request, total in zip(requests, totals)]


def run_score_requests(
    spark: SparkSession,
    requests: DataFrame,
    sources: Mapping[str, ActivitySource],
    param_store: ParamStore,
    store: ProfileStore,
) -> DataFrame:
    """Run each valid 'score' request and report every request's status, client count and expected retained clients.

    Each source is scanned once. When requests share a date, only the latest is published, since it would overwrite
    the others anyway.
    """
    validated = sorted(
        validate_requests(requests, "score", sources, ()).collect(),
        key=lambda row: row.request_id,
    )
    params_by_date = param_store.in_force_on(
        (row.run_date for row in validated if row.fault is None), required=False
    )
    runnable = [
        row for row in validated if row.fault is None and row.run_date in params_by_date
    ]
    latest_ids = {request.run_date: request.request_id for request in runnable}

    def run_request(request: Row) -> tuple:
        model = params_by_date[request.run_date]
        should_publish = latest_ids[request.run_date] == request.request_id
        population = Population(sample_ids=request.sample_ids)
        source = extracts[request.source_name]
        options = ScoreOptions(
            request.model_win, population, DIMENSIONS if should_publish else ()
        )
        if should_publish:
            ScoreRun(request.run_date, model.params, options).publish(source, store)
            scored = store.read(request.run_date)
        else:
            scored = score_clients(
                spark, request.run_date, source, model.params, options
            )
        totals = scored.selectExpr("count(*)", "coalesce(sum(prob_active), 0D)").first()
        return (request.request_id, "done", model.valid_from, *totals)

    def extract_source(name: str) -> _PackedExtract:
        source_requests = [
            request for request in runnable if request.source_name == name
        ]
        windows = [
            scoring_window(request.run_date, request.model_win)
            for request in source_requests
        ]
        activity = _read_for_requests(
            spark, sources[name], source_requests, windows, DIMENSIONS
        )
        blocks = _with_day_span(pack_days(activity, (*CLIENT_KEYS, *DIMENSIONS)))
        filters = [
            _overlap_condition(blocks, days, request.sample_ids)
            for request, days in zip(source_requests, windows)
        ]
        return _PackedExtract(
            scratch.save(blocks.where(array_contains(array(*filters), True)))
        )

    source_names = sorted({request.source_name for request in runnable})
    with ScratchSpace(spark, "requests") as scratch:
        extracts = dict(
            zip(source_names, run_concurrently(spark, extract_source, source_names))
        )
        results = {
            row[0]: row for row in run_concurrently(spark, run_request, runnable)
        }
    rows = [
        results.get(
            row.request_id, (row.request_id, row.fault or "no_params", None, None, None)
        )
        for row in validated
    ]
    schema = "request_id bigint, status string, params_date date, n_clients bigint, expected_alive double"
    return create_small_dataframe(spark, rows, schema)


def _read_for_requests(
    spark: SparkSession,
    source: ActivitySource,
    requests: Sequence[Row],
    windows: Sequence[DayRange],
    dims: Sequence[str] = (),
) -> DataFrame:
    """Read the source once, covering the windows and sample buckets of all ``requests``."""
    can_filter_buckets = all(request.sample_ids for request in requests)
    buckets = (
        [bucket for request in requests for bucket in request.sample_ids]
        if can_filter_buckets
        else ()
    )
    return source.read(
        spark, DayRange.covering(windows), Population(sample_ids=buckets), dims
    )


@dataclass(frozen=True)
class _PackedExtract:
    """A shared source extract with days packed into bitmaps, which each request filters by window and bucket."""

    blocks: DataFrame

    def read(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        blocks = self.blocks.where(
            _overlap_condition(self.blocks, days, population.sample_ids)
        )
        return unpack_days(blocks).where(within(days)).select(*CLIENT_KEYS, DAY, *dims)


def _with_day_span(blocks: DataFrame) -> DataFrame:
    """Add each row's first and last active day. Storing them as columns enables data skipping on date filters."""
    return blocks.selectExpr(
        "*",
        "date_add(block, bit_count(word ^ (word - 1)) - 1) AS min_day",
        "date_add(block, length(bin(word)) - 1) AS max_day",
    )


def _overlap_condition(
    blocks: DataFrame, days: DayRange, sample_ids: Sequence[int]
) -> Column:
    """Build a predicate for packed rows whose date range overlaps ``days`` and that match ``sample_ids``, if given."""
    overlaps = expr(
        f"min_day <= {literal(days.last)} AND max_day >= {literal(days.first)}"
    )
    return overlaps & Population.of({"sample_id": sample_ids}).admits(blocks)
