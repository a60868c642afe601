"""Rollups of client scores into forecasts and monitoring metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from stillhere.functions.days import parse_bucket
from stillhere.functions.terms import quoted
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import PROBABILITIES, expected_days_column
from stillhere.periods import MONTH_DAYS
from stillhere.schemas import N_BUCKETS


def segment_forecast(
    scored: DataFrame, dims: Sequence[str], horizon: int = MONTH_DAYS
) -> DataFrame:
    """Roll up expected surviving clients, MAU and active days for each prefix of ``dims`` and the grand total.

    ``grain`` names the prefix, such as 'country_os', 'country' or 'all', which distinguishes totals from null values.
    """
    totals = scored.rollup(*map(quoted, dims)).agg(
        expr("bit_count(grouping_id()) AS rolled_up"),
        expr("count(*) AS n_clients"),
        expr("sum(prob_active) AS expected_alive"),
        expr("sum(prob_mau) AS expected_mau"),
        expr(f"sum({expected_days_column(horizon)}) AS expected_days"),
    )
    grains = [
        "_".join(dims[:prefix_len]) or "all" for prefix_len in range(len(dims), -1, -1)
    ]
    return totals.select(get(lit(grains), "rolled_up").alias("grain"), "*").drop(
        "rolled_up"
    )


def forecast_by_bucket(scored: DataFrame) -> DataFrame:
    """Return each sample bucket's expected MAU and its ratio to the mean across buckets."""
    clients = scored.select(parse_bucket().alias("bucket"), "prob_mau")
    buckets = scored.sparkSession.range(0, N_BUCKETS, 1, 1).selectExpr(
        "int(id) AS bucket"
    )
    totals = aggregate(
        clients.unionByName(buckets, allowMissingColumns=True),
        ["bucket"],
        n_clients="count(prob_mau)",
        expected_mau="coalesce(sum(prob_mau), 0D)",
    )
    return totals.where("bucket IS NOT NULL").selectExpr(
        "string(bucket) AS sample_id",
        "n_clients",
        "expected_mau",
        f"try_divide({N_BUCKETS} * expected_mau, sum(expected_mau) OVER ()) AS ratio_to_total",
    )


def score_quantiles(
    scored: DataFrame, quantiles: Sequence[float], rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of each score with mergeable sketches whose size depends only on ``rank_error``."""
    quantiles_sql = (
        f"array({', '.join(f'{float(quantile)}D' for quantile in quantiles)})"
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in PROBABILITIES)
    unpivoted = scored.selectExpr(
        f"stack({len(PROBABILITIES)}, {stack_args}) AS (score, value)"
    )
    estimates = aggregate(
        unpivoted,
        ["score"],
        estimates=f"percentile_approx(value, {quantiles_sql}, {int(1 / rank_error)})",
    )
    return estimates.selectExpr(
        "score",
        f"inline(arrays_zip({quantiles_sql}, estimates)) AS (quantile, estimate)",
    )
