"""Client summaries: recency, frequency and the number of opportunities to return, with optional holdout counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from stillhere.functions.days import within
from stillhere.functions.terms import quoted
from stillhere.operators.history import History, with_rfn
from stillhere.periods import DayRange
from stillhere.schemas import CLIENT_KEYS, DAY, SUMMARY_COLUMNS

# For longer windows, a day bitmap takes more space than the few distinct days it would encode.
MAX_PACKED_DAYS = 1000


def summarise_clients(
    activity: DataFrame,
    window: DayRange,
    dims: Sequence[str] = (),
    keys: Sequence[str] = CLIENT_KEYS,
    count_rows: bool = False,
) -> DataFrame:
    """Return one summary row per client active in ``window``.

    ``min_day`` and ``max_day`` are the first and last active days in the window, and ``recency`` is their difference.
    ``frequency`` counts active days after the first, and ``n`` the days from the first to the end of the window.
    ``dims`` come from the first day's minimum row, ordered by ``dims``. With ``count_rows`` every row counts as a
    day, so duplicate rows can push the frequency above the recency.
    """
    if not count_rows and len(window) <= MAX_PACKED_DAYS:
        return History.of(activity, window, dims, keys).summary()

    keys, dims = list(map(quoted, keys)), list(map(quoted, dims))
    df = activity.where(within(window))
    if dims:
        df = df.withColumn("earliest", struct(DAY, *dims))
    first_seen_aggs = [F.min("earliest").alias("earliest")] if dims else []
    n_days = count("*") if count_rows else count_distinct(DAY)
    clients = df.groupBy(*keys).agg(
        F.min(DAY).alias("min_day"),
        F.max(DAY).alias("max_day"),
        n_days.alias("n_days"),
        *first_seen_aggs,
    )
    return with_rfn(clients, window).selectExpr(
        *keys, *SUMMARY_COLUMNS, *(f"earliest.{name}" for name in dims)
    )


def holdout_counts(
    activity: DataFrame,
    holdout: DayRange,
    key: str = "client_id",
    count_rows: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count active days in ``holdout`` as ``n_holdout``, grouped by ``by`` and ``key``, across sample buckets."""
    non_null_df = activity.where(f"{quoted(key)} IS NOT NULL")
    summary = summarise_clients(
        non_null_df, holdout, keys=[*by, key], count_rows=count_rows
    )
    return summary.selectExpr(*map(quoted, (*by, key)), "frequency + 1 AS n_holdout")


def with_holdout(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``holdout_counts`` onto a summary. Clients with no holdout activity or a null id get 0."""
    joined_df = summary.join(counts, counts.columns[:-1], "left")
    return joined_df.selectExpr(
        *map(quoted, summary.columns), "coalesce(n_holdout, 0L) AS n_holdout"
    )
