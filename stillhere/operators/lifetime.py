"""Estimates of each client's remaining lifetime and discounted future activity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, pandas_udf

from stillhere.functions import model
from stillhere.functions.terms import quoted
from stillhere.operators.scoring import with_posterior
from stillhere.params import ModelParams
from stillhere.periods import MODEL_DAYS
from stillhere.schemas import CLIENT_KEYS

# Days with a discount factor below this no longer affect a double-precision sum.
_EPSILON = 1e-17


def remaining_lifetime(
    summary: DataFrame,
    params: ModelParams,
    window_days: int = MODEL_DAYS,
    max_days: int = 3650,
    daily_discount: float = 0.999,
    keys: Sequence[str] = CLIENT_KEYS,
) -> DataFrame:
    """Estimate each client's median days until churn and discounted active days over its remaining lifetime.

    ``median_days_left`` is the first day on which the survival probability is at most 0.5: 0 for a client
    that has probably churned already, null if that day is more than ``max_days`` away. The churn hazard
    depends only on age, so both metrics are looked up in age-indexed curves shared by all clients.
    """
    if not 0 < daily_discount < 1:
        raise ValueError(
            f"the daily discount must lie between 0 and 1, got {daily_discount}"
        )
    lifetime_by_age = lit(_discounted_lifetime(params, window_days, daily_discount))
    return with_posterior(
        summary, params, window_days, daily_rate=model.USAGE_RATE
    ).select(
        *map(quoted, keys),
        _median_days(
            _cumulative_hazard(params, window_days + max_days), max_days
        ).alias("median_days_left"),
        (col("daily_rate") * get(lifetime_by_age, "n")).alias("discounted_days"),
    )


def _cumulative_hazard(params: ModelParams, max_age: int) -> np.ndarray:
    """Return a new client's negative log survival probability at each age from 0 to ``max_age``."""
    return np.r_[
        0.0, np.cumsum(np.log1p(params.gamma / (params.delta + np.arange(max_age))))
    ]


def _discounted_lifetime(
    params: ModelParams, window_days: int, daily_discount: float
) -> np.ndarray:
    """Return the expected discounted remaining lifetime in days, given survival to each age in the window."""
    hazard = _cumulative_hazard(
        params, window_days + math.ceil(math.log(_EPSILON, daily_discount))
    )
    log_discounted_survival = np.arange(len(hazard)) * math.log(daily_discount) - hazard
    log_tail_sums = np.logaddexp.accumulate(log_discounted_survival[::-1])[::-1]
    return np.exp(
        log_tail_sums[1 : window_days + 1] - log_discounted_survival[:window_days]
    )


def _median_days(hazard: np.ndarray, max_days: int) -> Column:
    """Find the median days left in the cumulative hazard, using a UDF because Spark has no built-in binary search."""

    @pandas_udf("int")
    def median_days(prob_active: pd.Series, n: pd.Series) -> pd.Series:
        age = n.where(prob_active.notna(), 0).astype(int)
        days = (
            np.searchsorted(
                hazard, hazard[age] + np.log(np.maximum(2 * prob_active, 1))
            )
            - age
        )
        return days.where(days <= max_days).astype("Int32")

    return median_days("prob_active", "n")
