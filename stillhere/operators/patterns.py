"""Activity patterns: the (recency, frequency, n) triples that are the model's sufficient statistics for a client."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from stillhere.functions.keys import is_sampled
from stillhere.functions.terms import quoted
from stillhere.schemas import CLIENT_KEYS, PATTERN_COLUMNS


def pattern_counts(summary: DataFrame, *by: str) -> DataFrame:
    """Count clients per pattern as ``n_custs``. A 120-day window has at most 288,100 patterns at any client count."""
    return summary.groupBy(*map(quoted, by), *PATTERN_COLUMNS).agg(
        expr("count(*) AS n_custs")
    )


def subset_counts(summary: DataFrame, /, **subsets: Column) -> DataFrame:
    """Count the clients matching each named condition, per pattern. The subsets may overlap."""
    return summary.groupBy(*PATTERN_COLUMNS).agg(
        *(count_if(cond).alias(name) for name, cond in subsets.items())
    )


def sample_clients(
    df: DataFrame, fraction: float, seed: int = 0, keys: Sequence[str] = CLIENT_KEYS
) -> DataFrame:
    """Sample clients with probability ``fraction``, keeping all their rows. Deterministic for a given seed.

    On a summary, Spark pushes the filter below the aggregation, so unsampled clients are never shuffled.
    """
    return df.where(is_sampled(keys, fraction, seed))


def generate_all_patterns(spark: SparkSession, window_days: int) -> DataFrame:
    """Generate every possible pattern for a window of ``window_days`` days."""
    pairs = spark.range(window_days**2).selectExpr(
        f"int(id % {window_days}) AS recency", f"int(id div {window_days}) AS n"
    )
    return pairs.where("recency <= n").selectExpr(
        "recency", "explode(sequence(least(1L, recency), recency)) AS frequency", "n"
    )
