"""Penalised maximum-likelihood fitting on pattern counts, without collecting them to the driver.

``PatternTable`` distributes one fit across the cluster, with one Spark job per optimiser step, and ``fit_distributed``
lets several fits share those jobs. ``fit_groups_in_tasks`` runs any number of small fits in parallel, each within a
single task. All of them optimise in log space to keep the parameters positive.
"""

from __future__ import annotations

import logging
import operator
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from stillhere.errors import InsufficientClientsError
from stillhere.functions.likelihood import log_likelihood_derivatives
from stillhere.functions.newton import Derivatives, minimise, minimise_batch
from stillhere.functions.terms import quoted
from stillhere.params import (
    DEFAULT_PENALIZER,
    DEFAULT_INITIAL_PARAMS,
    PARAM_COLUMNS,
    ModelParams,
)
from stillhere.session import cached, checkpoint, create_small_dataframe

log = logging.getLogger(__name__)

# Tasks process patterns in batches of this size to bound the memory used by their derivatives.
_BATCH_ROWS = 300_000


class WeightedMean(NamedTuple):
    """A per-pattern metric under given parameters, averaged using the client counts in the ``weights`` column."""

    figure: Callable[[np.ndarray, pd.DataFrame], np.ndarray]
    weights: str = "n_custs"


@dataclass(frozen=True)
class FitSpec:
    """Settings for minimising the mean negative log-likelihood plus an L2 penalty scaled by ``penalizer``.

    Optimisation is initialised at ``start`` and runs only if there are more than ``min_users`` clients.
    """

    penalizer: float = DEFAULT_PENALIZER
    start: ModelParams = DEFAULT_INITIAL_PARAMS
    min_users: int = 0

    def __post_init__(self) -> None:
        if self.min_users < 0 or not self.penalizer >= 0:
            raise ValueError(
                "neither the minimum number of clients nor the penalizer can be negative"
            )

    def objective(
        self, log_params: np.ndarray, log_likelihood: Derivatives, n_users: int
    ) -> Derivatives:
        """Compute the objective and its derivatives at ``log_params`` from the log-likelihood summed over clients."""
        penalty = self.penalizer * np.exp(2 * log_params)
        return Derivatives(
            penalty.sum() - log_likelihood.value / n_users,
            2 * penalty - log_likelihood.gradient / n_users,
            np.diag(4 * penalty) - log_likelihood.hessian / n_users,
        )


@dataclass(frozen=True)
class Fit:
    params: ModelParams
    objective: float
    n_users: int
    n_patterns: int


class PatternTable:
    """Pattern counts checkpointed to shared storage for the repeated passes of a fit."""

    def __init__(self, patterns: DataFrame) -> None:
        self.frame = checkpoint(patterns)
        counts = self.frame.selectExpr(
            "coalesce(sum(n_custs), 0L)", "count_if(n_custs > 0)"
        )
        self.n_users, self.n_patterns = counts.first()

    def fit(self, spec: FitSpec = FitSpec()) -> Fit:
        """Fit the model parameters, usually converging in about five passes."""
        log.info("found %d clients in %d patterns", self.n_users, self.n_patterns)
        if self.n_users <= spec.min_users:
            raise InsufficientClientsError(
                f"a fit needs more than {spec.min_users:,} clients, found {self.n_users:,}"
            )
        log_params, optimum = minimise(
            lambda x: self.objective(x, spec), spec.start.logs()
        )
        return Fit(
            ModelParams(*np.exp(log_params)),
            optimum.value,
            self.n_users,
            self.n_patterns,
        )

    def objective(self, log_params: np.ndarray, spec: FitSpec) -> Derivatives:
        """Evaluate the objective in one shuffle-free pass. Each task returns 21 numbers: value, gradient and Hessian."""

        def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield pd.DataFrame(
                {
                    "total": [
                        _flatten_derivatives(
                            _sum_log_likelihood_derivatives(log_params, batches)
                        )
                    ]
                }
            )

        totals = [
            total
            for (total,) in self.frame.mapInPandas(
                sum_partition, "total array<double>"
            ).collect()
        ]
        return spec.objective(
            log_params, _unflatten_derivatives(np.sum(totals, axis=0)), self.n_users
        )


def fit_distributed(
    patterns: DataFrame, specs: Sequence[FitSpec], *metrics: WeightedMean
) -> list[tuple]:
    """Fit each spec to the patterns whose ``fit`` column equals its index, sharing one pass per optimiser step.

    Returns one tuple per spec: the client count, the four parameters and the ``metrics`` at those parameters. All but
    the count are None if there are too few clients, and a metric is None if its total weight is zero. Each task holds
    one batch of patterns at a time.
    """
    # Co-locate patterns with the same fit and frequency, since they share most of their computation.
    n_partitions = patterns.sparkSession.sparkContext.defaultParallelism
    with cached(
        patterns.repartition(n_partitions, "fit", "frequency").sortWithinPartitions(
            "fit", "frequency"
        )
    ) as repartitioned:
        n_users = Counter(dict(repartitioned.groupBy("fit").sum("n_custs").collect()))

        def evaluate_objectives(
            log_params_by_fit: Mapping[int, np.ndarray],
        ) -> dict[int, Derivatives]:
            totals = _sum_by_fit(
                repartitioned,
                log_params_by_fit,
                lambda x, batch: _flatten_derivatives(
                    _sum_log_likelihood_derivatives(x, [batch])
                ),
            )
            return {
                fit_id: specs[fit_id].objective(
                    log_params_by_fit[fit_id],
                    _unflatten_derivatives(totals[fit_id]),
                    n_users[fit_id],
                )
                for fit_id in log_params_by_fit
            }

        def compute_weighted_sums(
            log_params: np.ndarray, batch: pd.DataFrame
        ) -> np.ndarray:
            params = np.exp(log_params)
            return np.ravel(
                [
                    (
                        batch[weight_col] @ metric_fn(params, batch),
                        batch[weight_col].sum(),
                    )
                    for metric_fn, weight_col in metrics
                ]
            )

        initial_log_params = {
            fit_id: spec.start.logs()
            for fit_id, spec in enumerate(specs)
            if n_users[fit_id] > spec.min_users
        }
        solutions = {
            fit_id: log_params
            for fit_id, (log_params, _) in minimise_batch(
                evaluate_objectives, initial_log_params
            ).items()
        }
        metric_sums = (
            _sum_by_fit(repartitioned, solutions, compute_weighted_sums)
            if metrics
            else dict.fromkeys(solutions, np.empty(0))
        )

    def build_result(fit_id: int) -> list:
        if fit_id not in solutions:
            return [None] * (4 + len(metrics))
        means = (
            total / weight if weight else None
            for total, weight in metric_sums[fit_id].reshape(-1, 2)
        )
        return [*np.exp(solutions[fit_id]), *means]

    return [(n_users[fit_id], *build_result(fit_id)) for fit_id in range(len(specs))]


def fit_groups_in_tasks(
    patterns: DataFrame, group_col: str, spec: FitSpec = FitSpec()
) -> DataFrame:
    """Fit each group within a single task, returning ``n_users`` and the parameters (null if too few clients).

    Group size is bounded by the window length rather than the client count: a country with a third of all
    clients still has at most 288,100 patterns in a 120-day window.
    """

    def fit_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        n_users = group["n_custs"].sum()
        params = fit_in_task(group, spec) if n_users > spec.min_users else [None] * 4
        return pd.DataFrame([(*key, n_users, *params)])

    schema = f"{quoted(group_col)} {patterns.schema[group_col].dataType.simpleString()}, n_users bigint, {PARAM_COLUMNS}"
    # Groups are small but expensive to fit, so set the partition count to stop AQE from coalescing them by size.
    repartitioned = patterns.repartition(
        patterns.sparkSession.sparkContext.defaultParallelism, quoted(group_col)
    )
    return repartitioned.groupBy(quoted(group_col)).applyInPandas(fit_group, schema)


def fit_groups_adaptive(
    patterns: DataFrame,
    group_col: str,
    spec: FitSpec = FitSpec(),
    task_patterns: int = _BATCH_ROWS,
) -> DataFrame:
    """Fit each group with a strategy chosen by size, since the number of patterns is cubic in the window length.

    Groups with more than ``task_patterns`` patterns use ``fit_distributed``; the rest use ``fit_groups_in_tasks``.
    ``patterns`` should be checkpointed.
    """
    key = col(quoted(group_col))
    large_keys = [
        value
        for value, _ in patterns.groupBy(key)
        .count()
        .where(col("count") > task_patterns)
        .collect()
    ]
    is_large = reduce(operator.or_, map(key.eqNullSafe, large_keys), lit(False))
    small_fits = fit_groups_in_tasks(patterns.where(~is_large), group_col, spec)
    if not large_keys:
        return small_fits
    fit_id_expr = coalesce(
        *(
            when(key.eqNullSafe(value), fit_id)
            for fit_id, value in enumerate(large_keys)
        )
    )
    large_fits = fit_distributed(
        patterns.where(is_large).withColumn("fit", fit_id_expr),
        [spec] * len(large_keys),
    )
    rows = [(value, *fit) for value, fit in zip(large_keys, large_fits, strict=True)]
    return small_fits.union(
        create_small_dataframe(patterns.sparkSession, rows, small_fits.schema.toDDL())
    )


def fit_in_task(patterns: pd.DataFrame, spec: FitSpec) -> np.ndarray:
    """Fit alpha, beta, gamma and delta to the in-memory pattern counts of a single task."""
    n_users = patterns["n_custs"].sum()
    observed = patterns[patterns["n_custs"] > 0]
    batches = [
        observed.iloc[start : start + _BATCH_ROWS]
        for start in range(0, len(observed), _BATCH_ROWS)
    ]
    log_params, _ = minimise(
        lambda x: spec.objective(
            x, _sum_log_likelihood_derivatives(x, batches), n_users
        ),
        spec.start.logs(),
    )
    return np.exp(log_params)


def _sum_by_fit(
    patterns: DataFrame,
    log_params_by_fit: Mapping[int, np.ndarray],
    batch_fn: Callable[[np.ndarray, pd.DataFrame], np.ndarray],
) -> dict[int, np.ndarray]:
    """Sum ``batch_fn`` over each given fit's patterns at that fit's log parameters, without a shuffle."""

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_sums = defaultdict(float)
        for batch in batches:
            for fit_id, group in batch[
                batch["fit"].isin(list(log_params_by_fit))
            ].groupby("fit"):
                partial_sums[fit_id] += batch_fn(log_params_by_fit[fit_id], group)
        if partial_sums:
            yield pd.DataFrame(partial_sums.items())

    totals = defaultdict(float)
    for fit_id, total in patterns.mapInPandas(
        sum_partition, "fit int, total array<double>"
    ).collect():
        totals[fit_id] += np.array(total)
    return totals


def _flatten_derivatives(derivatives: Derivatives) -> np.ndarray:
    return np.concatenate([np.ravel(part) for part in derivatives])


def _unflatten_derivatives(flat: np.ndarray) -> Derivatives:
    return Derivatives(flat[0], flat[1:5], flat[5:].reshape(4, 4))


def _sum_log_likelihood_derivatives(
    log_params: np.ndarray, batches: Iterable[pd.DataFrame]
) -> Derivatives:
    """Sum the log-likelihood and its derivatives at ``log_params``, weighting each pattern by its client count."""
    value = 0.0
    gradient = np.zeros(4)
    hessian = np.zeros((4, 4))
    for batch in batches:
        client_counts = batch["n_custs"].to_numpy(float)
        per_pattern = log_likelihood_derivatives(np.exp(log_params), batch)
        value += client_counts @ per_pattern.value
        gradient += client_counts @ per_pattern.gradient
        hessian += np.tensordot(client_counts, per_pattern.hessian, axes=1)
    return Derivatives(value, gradient, hessian)
