"""Prediction intervals for each client's future active days, from the model's full predictive distribution."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from stillhere.operators.evaluation import Trial
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS
from stillhere.schemas import CLIENT_KEYS
from stillhere.session import checkpoint_to_parquet


def active_day_prediction_intervals(
    dataset: Trial,
    params: ModelParams,
    horizon: int = MONTH_DAYS,
    coverage: float = 0.9,
) -> DataFrame:
    """Compute each client's central prediction interval for active days over ``horizon`` and compare it with actuals.

    ``days_low``, ``days_median`` and ``days_high`` are quantiles. ``prob_within`` is the interval's probability, at
    least ``coverage``. ``outcome`` says whether the actual count, ``n_holdout``, is 'below', 'within' or 'above' it.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"the coverage must lie between 0 and 1, got {coverage}")
    # Checkpoint so that Spark chooses the join strategy from the table's actual size.
    tails = checkpoint_to_parquet(
        _tail_probabilities(
            dataset.clients.sparkSession, params, len(dataset.window), horizon
        ),
        "day-distributions",
    )
    clients = (
        dataset.scored(params)
        .withColumn("n_holdout", dataset.actual_days(horizon))
        .join(tails, ["frequency", "n"])
    )
    thresholds = {
        "days_low": (1 + coverage) / 2,
        "days_median": 0.5,
        "days_high": (1 - coverage) / 2,
    }
    return clients.selectExpr(
        *CLIENT_KEYS,
        *(
            f"size(filter(tail, more -> prob_active * more > {prob!r}D)) AS {name}"
            for name, prob in thresholds.items()
        ),
        "if(days_low = 0, 1D, prob_active * tail[days_low - 1]) - prob_active * tail[days_high] AS prob_within",
        "n_holdout",
        "if(n_holdout < days_low, 'below', if(n_holdout > days_high, 'above', 'within')) AS outcome",
    )


def _tail_probabilities(
    spark: SparkSession, params: ModelParams, window_days: int, horizon: int
) -> DataFrame:
    """Compute ``tail[k]``, P(active days > k) for a client that has not churned, per ``frequency`` and ``n``."""

    def compute_tails(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for n in (n for batch in batches for n in batch["id"]):
            prob_at_least = np.cumsum(
                _active_day_distributions(params, n, horizon)[:, ::-1], axis=1
            )[:, ::-1]
            tail_probs = np.pad(prob_at_least[:, 1:], [(0, 0), (0, 1)])
            yield pd.DataFrame(
                {"frequency": np.arange(n + 1), "n": n, "tail": list(tail_probs)}
            )

    return spark.range(window_days).mapInPandas(
        compute_tails, "frequency bigint, n int, tail array<double>"
    )


def _active_day_distributions(params: ModelParams, n: int, horizon: int) -> np.ndarray:
    """Compute the distribution of future active days for each frequency at age ``n`` by daily forward recursion."""
    alpha, beta, gamma, delta = params
    active_days = np.arange(n + 1)[:, None] + np.arange(horizon + 1)
    alive_mass, churned_mass = np.zeros((2, n + 1, horizon + 1))
    alive_mass[:, 0] = 1
    for age in range(n, n + horizon):
        churn_prob = gamma / (gamma + delta + age)
        usage_rate = (alpha + active_days) / (alpha + beta + age)
        churned_mass += alive_mass * churn_prob
        alive_mass = (1 - churn_prob) * (
            alive_mass * (1 - usage_rate) + np.roll(alive_mass * usage_rate, 1, axis=1)
        )
    return churned_mass + alive_mass
