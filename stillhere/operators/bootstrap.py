"""Bootstrap confidence intervals for the forecast share of returning clients."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile

from stillhere.functions import likelihood, model
from stillhere.operators.fitting import (
    FitSpec,
    WeightedMean,
    PatternTable,
    fit_distributed,
)
from stillhere.operators.patterns import pattern_counts
from stillhere.operators.scoring import with_posterior
from stillhere.periods import MODEL_DAYS, MONTH_DAYS
from stillhere.schemas import PATTERN_COLUMNS
from stillhere.session import create_small_dataframe

_RESAMPLES_PER_DRAW = 50


def bootstrap_return_share_interval(
    summary: DataFrame,
    window_days: int = MODEL_DAYS,
    horizon: int = MONTH_DAYS,
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = 0,
    spec: FitSpec = FitSpec(),
) -> DataFrame:
    """Estimate the mean probability of returning within ``horizon`` days, with a percentile bootstrap interval."""
    table = PatternTable(pattern_counts(summary))
    params = table.fit(spec).params
    scored = with_posterior(
        table.frame, params, window_days, prob_mau=model.return_chance(horizon)
    )
    estimate = scored.selectExpr("sum(n_custs * prob_mau) / sum(n_custs) AS estimate")
    shares = bootstrap_return_shares(
        table.frame, horizon, n_resamples, seed, replace(spec, start=params)
    )
    return estimate.unionByName(shares, allowMissingColumns=True).agg(
        F.max("estimate").alias("estimate"),
        percentile("share", (1 - confidence_level) / 2).alias("lower_bound"),
        percentile("share", (1 + confidence_level) / 2).alias("upper_bound"),
    )


def bootstrap_return_shares(
    patterns: DataFrame, horizon: int, n_resamples: int, seed: int, spec: FitSpec
) -> DataFrame:
    """Refit the model on each ``resample`` and return its expected ``share`` of returning clients.

    ``patterns`` should be checkpointed. The result is deterministic across clusters and retries.
    """
    mean_return_prob = WeightedMean(partial(likelihood.return_chance, days=horizon))
    fits = fit_distributed(
        resample_patterns(patterns, n_resamples, seed),
        [spec] * n_resamples,
        mean_return_prob,
    )
    return create_small_dataframe(
        patterns.sparkSession,
        enumerate(share for *_, share in fits),
        "resample int, share double",
    )


def resample_patterns(patterns: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Generate pattern counts for bootstrap resamples of the original sample size, indexed by the ``fit`` column.

    Sampling clients with replacement is a multinomial draw over their pattern counts, so no client rows are read. The
    draw has two stages, first across frequencies and then within each one, so that no task needs all patterns.
    """
    frequencies, client_counts = np.array(
        sorted(patterns.groupBy("frequency").sum("n_custs").collect())
    ).T
    frequency_draws = np.random.default_rng(seed).multinomial(
        client_counts.sum(), client_counts / client_counts.sum(), n_resamples
    )
    sizes_by_frequency = dict(zip(frequencies.tolist(), frequency_draws.T, strict=True))

    def resample_group(key: tuple[int, int], counts: pd.DataFrame) -> pd.DataFrame:
        frequency, batch_start = map(int, key)
        counts = counts.sort_values(list(PATTERN_COLUMNS))
        rng = np.random.default_rng(
            np.random.SeedSequence(seed, spawn_key=(frequency, batch_start))
        )
        probabilities = counts["n_custs"].to_numpy() / counts["n_custs"].sum()
        draws = rng.multinomial(
            sizes_by_frequency[frequency][
                batch_start : batch_start + _RESAMPLES_PER_DRAW
            ],
            probabilities,
        )
        resample_idx, row_idx = draws.nonzero()
        return counts.iloc[row_idx].assign(
            n_custs=draws[resample_idx, row_idx], fit=batch_start + resample_idx
        )

    batch_starts_expr = (
        f"explode(sequence(0, {n_resamples - 1}, {_RESAMPLES_PER_DRAW})) AS fit"
    )
    exploded = patterns.selectExpr(*PATTERN_COLUMNS, "n_custs", batch_starts_expr)
    repartitioned = exploded.repartition(
        patterns.sparkSession.sparkContext.defaultParallelism, "frequency", "fit"
    )
    return repartitioned.groupBy("frequency", "fit").applyInPandas(
        resample_group, exploded.schema
    )
