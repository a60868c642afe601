"""Model fit analyses: standard errors, sample size sensitivity, penalizer tuning and per-segment fits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
)

from stillhere.functions.days import parse_bucket
from stillhere.functions.likelihood import log_likelihood
from stillhere.functions.terms import quoted
from stillhere.operators.fitting import (
    FitSpec,
    WeightedMean,
    PatternTable,
    fit_groups_adaptive,
    fit_distributed,
)
from stillhere.operators.patterns import pattern_counts, subset_counts
from stillhere.operators.reports import aggregate
from stillhere.params import DEFAULT_PENALIZER, PARAM_COLUMNS, PARAM_NAMES, ModelParams
from stillhere.schemas import PATTERN_COLUMNS
from stillhere.session import checkpoint, create_small_dataframe

# A segment is fitted separately only if it has more clients than this.
MIN_SEGMENT_USERS = 30


def standard_errors(summary: DataFrame, spec: FitSpec = FitSpec()) -> DataFrame:
    """Fit the parameters and estimate their standard errors from the objective's exact Hessian at the optimum."""
    table = PatternTable(pattern_counts(summary))
    params = table.fit(spec).params
    optimum = table.objective(params.logs(), spec)
    relative_variances = np.diag(
        np.linalg.inv(table.n_users * (optimum.hessian - np.diag(optimum.gradient)))
    )
    std_errors = [
        value * variance**0.5 if variance > 0 else None
        for value, variance in zip(params, relative_variances)
    ]
    rows = zip(PARAM_NAMES, params, std_errors)
    return create_small_dataframe(
        summary.sparkSession,
        rows,
        "parameter string, estimate double, std_error double",
    )


def fit_by_segment(
    summary: DataFrame,
    segment_col: str,
    min_users: int = MIN_SEGMENT_USERS,
    spec: FitSpec = FitSpec(),
) -> DataFrame:
    """Fit parameters per ``segment_col`` value. Segments with at most ``min_users`` clients use the global fit."""
    return fit_global_and_segments(summary, segment_col, min_users, spec)[1]


def fit_global_and_segments(
    summary: DataFrame, segment_col: str, min_users: int, spec: FitSpec
) -> tuple[ModelParams, DataFrame]:
    """Return the global parameters and the per-segment fits described in ``fit_by_segment``."""
    patterns = checkpoint(pattern_counts(summary, segment_col))
    global_params = (
        PatternTable(aggregate(patterns, PATTERN_COLUMNS, n_custs="sum(n_custs)"))
        .fit(spec)
        .params
    )
    fits = fit_groups_adaptive(
        patterns, segment_col, replace(spec, start=global_params, min_users=min_users)
    )
    return global_params, fits.select(
        quoted(segment_col),
        "n_users",
        (col("n_users") > min_users).alias("own_fit"),
        *(
            coalesce(name, lit(value)).alias(name)
            for name, value in zip(PARAM_NAMES, global_params)
        ),
    )


def tune_penalizer(
    summary: DataFrame, is_validation: Column, penalizers: Sequence[float]
) -> DataFrame:
    """Fit each penalizer with the ``is_validation`` clients held out, and flag the lowest validation loss.

    Losses are mean negative log-likelihoods without the penalty. Ties go to the larger penalizer.
    """
    is_validation = coalesce(is_validation, lit(False))
    patterns = subset_counts(
        summary, n_custs=~is_validation, n_validating=is_validation
    )
    specs = [FitSpec(penalizer) for penalizer in sorted(set(map(float, penalizers)))]
    candidates = patterns.withColumn("fit", explode(lit(list(range(len(specs))))))
    fits = fit_distributed(
        candidates,
        specs,
        WeightedMean(_negative_log_likelihood),
        WeightedMean(_negative_log_likelihood, "n_validating"),
    )
    rows = [
        (spec.penalizer, *params_and_losses)
        for spec, (_, *params_and_losses) in zip(specs, fits, strict=True)
    ]
    schema = (
        f"penalizer double, {PARAM_COLUMNS}, train_loss double, validation_loss double"
    )
    rank_window = Window.orderBy(asc_nulls_last("validation_loss"), desc("penalizer"))
    return create_small_dataframe(summary.sparkSession, rows, schema).withColumn(
        "chosen", row_number().over(rank_window) == 1
    )


def sample_size_curve(
    summary: DataFrame,
    bucket_counts: Sequence[int],
    min_users: int = MIN_SEGMENT_USERS,
    spec: FitSpec = FitSpec(),
) -> DataFrame:
    """Fit on the first ``k`` sample buckets for each given ``k``, and evaluate each fit's objective on all clients."""
    sizes = sorted(set(bucket_counts))
    bucket = parse_bucket()
    patterns = subset_counts(
        summary, n_all=lit(True), **{f"below_{size}": bucket < size for size in sizes}
    )
    count_columns = ", ".join(f"below_{size}" for size in sizes)
    samples = patterns.selectExpr(
        *PATTERN_COLUMNS,
        "n_all",
        f"posexplode(array({count_columns})) AS (fit, n_custs)",
    )
    full_objective = WeightedMean(
        lambda params, batch: _negative_log_likelihood(params, batch)
        + spec.penalizer * params @ params,
        "n_all",
    )
    fits = fit_distributed(
        samples, [replace(spec, min_users=min_users)] * len(sizes), full_objective
    )
    schema = f"n_buckets int, n_users bigint, {PARAM_COLUMNS}, full_objective double"
    return create_small_dataframe(
        summary.sparkSession,
        [(size, *fit) for size, fit in zip(sizes, fits, strict=True)],
        schema,
    )


def rank_params(
    summary: DataFrame,
    params_by_date: Mapping[date, ModelParams],
    penalizer: float = DEFAULT_PENALIZER,
) -> DataFrame:
    """Rank dated parameter sets by their objective on these clients, in one pass. Ties go to the earlier date."""

    def compute_batch_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            client_counts = batch["n_custs"].to_numpy()
            yield pd.DataFrame(
                (
                    day,
                    params.penalty(penalizer),
                    client_counts.sum(),
                    client_counts @ log_likelihood(np.array([*params]), batch),
                )
                for day, params in params_by_date.items()
            )

    schema = "params_date date, penalty double, clients bigint, total double"
    metrics = aggregate(
        pattern_counts(summary).mapInPandas(compute_batch_totals, schema),
        ["params_date"],
        n_users="sum(clients)",
        log_likelihood="sum(total)",
        objective="max(penalty) - sum(total) / sum(clients)",
    )
    return metrics.withColumn(
        "fit_rank", row_number().over(Window.orderBy("objective", "params_date"))
    )


def _negative_log_likelihood(params: np.ndarray, patterns: pd.DataFrame) -> np.ndarray:
    return -log_likelihood(params, patterns)
