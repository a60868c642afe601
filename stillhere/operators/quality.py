"""Data quality checks for the model's assumptions about its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from stillhere.functions.daybits import WORD_DAYS, DayBitmap
from stillhere.functions.days import build_calendar, parse_bucket
from stillhere.functions.terms import literal, quoted
from stillhere.operators.history import patterns_per_window, unpack_days
from stillhere.operators.reports import aggregate, with_placeholder_rows
from stillhere.periods import MODEL_DAYS, DayRange, scoring_window
from stillhere.schemas import CLIENT_KEYS, DAY, DIMENSIONS

# Frequent-items sketches are merged in two stages, so that no task receives one from every input split.
_MERGE_GROUPS = 256


def partition_health(activity: DataFrame, days: DayRange) -> DataFrame:
    """Return daily row, client and sample bucket counts, with a status of 'missing', 'low' or 'ok'.

    A day is 'low' if it has fewer than half as many clients as the same weekday a week earlier.
    """
    client_days = aggregate(
        activity, [DAY, *CLIENT_KEYS], n_rows="count(*)"
    ).withColumn("bucket", parse_bucket())
    bucket_counts = aggregate(
        client_days, [DAY, "bucket"], n_rows="sum(n_rows)", n_clients="count(*)"
    )
    daily_counts = aggregate(
        bucket_counts.unionByName(
            build_calendar(activity.sparkSession, days), allowMissingColumns=True
        ),
        [DAY],
        n_rows="coalesce(sum(n_rows), 0L)",
        n_clients="coalesce(sum(n_clients), 0L)",
        n_buckets="count(bucket)",
    )
    week_over_week = daily_counts.selectExpr(
        "*", f"lag(n_clients, 7) OVER (ORDER BY {DAY}) AS clients_week_before"
    )
    status = "CASE WHEN n_rows = 0 THEN 'missing' WHEN 2 * n_clients < clients_week_before THEN 'low' ELSE 'ok' END"
    return week_over_week.withColumn("status", expr(status))


def audit_duplicate_days(
    activity: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Report clients with duplicate rows for a day, and whether counting rows would give an impossible pattern.

    Rows for the same day conflict if they differ in ``dims``. Identical rows are aggregated first, which spreads a
    day's variants across tasks and leaves only a plain count for the next step.
    """
    variants = aggregate(activity, [*CLIENT_KEYS, DAY, *dims], rows="count(*)")
    client_days = aggregate(
        variants, [*CLIENT_KEYS, DAY], rows="sum(rows)", conflicting="count(*) > 1"
    )
    clients = aggregate(
        client_days,
        CLIENT_KEYS,
        n_rows="sum(rows)",
        n_days="count(*)",
        max_rows_per_day="max(rows)",
        conflicting_days="count_if(conflicting)",
        impossible=f"sum(rows) - 1 > datediff(max({DAY}), min({DAY}))",
    )
    return clients.where("n_rows > n_days")


def dimension_stability(
    activity: DataFrame, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Count the clients with zero, one or multiple distinct non-null values for each dimension."""
    variants = activity.select(*CLIENT_KEYS, *map(quoted, dims)).distinct()
    change_exprs = {
        f"changes_{index}": f"min({name}) != max({name})"
        for index, name in enumerate(map(quoted, dims))
    }
    dim_structs = (
        struct(
            lit(name).alias("dimension"),
            expr("true AS seen"),
            expr(f"{column} AS changes"),
        )
        for name, column in zip(dims, change_exprs)
    )
    change_flags = aggregate(variants, CLIENT_KEYS, **change_exprs).select(
        inline(array(*dim_structs))
    )
    return aggregate(
        with_placeholder_rows(change_flags, "dimension", dims),
        ["dimension"],
        n_clients="count(seen)",
        n_unknown="count(seen) - count(changes)",
        n_stable="count_if(NOT changes)",
        n_changing="count_if(changes)",
    )


def reconcile_sources(
    lake: DataFrame, warehouse: DataFrame, days: DayRange
) -> DataFrame:
    """Count each day's active clients found in both sources, only in the lake and only in the warehouse."""
    clients, lake_bits, warehouse_bits = _day_bits_per_source(lake, warehouse, days)
    blocks = ", ".join(
        f"struct({literal(block.first)} AS block, {left} AS lake, {right} AS warehouse, {left} | {right} AS word)"
        for block, left, right in zip(
            days.split(WORD_DAYS), lake_bits.words, warehouse_bits.words
        )
    )
    return aggregate(
        unpack_days(clients.selectExpr(f"inline(array({blocks}))")),
        [DAY],
        in_both="count_if(getbit(lake & warehouse, position) = 1)",
        lake_only="count_if(getbit(warehouse, position) = 0)",
        warehouse_only="count_if(getbit(lake, position) = 0)",
    )


def find_stale_run_dates(
    existing_df: DataFrame,
    late_df: DataFrame,
    run_dates: DayRange,
    model_days: int = MODEL_DAYS,
) -> DataFrame:
    """Count the active days that late-arriving rows add to each run date's window, and the clients affected."""
    windows = {run_date: scoring_window(run_date, model_days) for run_date in run_dates}
    clients, existing_bits, late_bits = _day_bits_per_source(
        existing_df, late_df, DayRange.covering(windows.values())
    )
    added_bits = late_bits.without(existing_bits)
    added_patterns = patterns_per_window(
        clients.where(added_bits.any()), added_bits, "run_date", windows
    )
    return aggregate(
        with_placeholder_rows(added_patterns, "run_date", windows),
        ["run_date"],
        n_clients_changed="count(frequency)",
        n_days_gained="coalesce(sum(frequency + 1), 0L)",
    )


def _day_bits_per_source(
    left: DataFrame, right: DataFrame, days: DayRange
) -> tuple[DataFrame, DayBitmap, DayBitmap]:
    """Build a day bitmap per client for each of two sources. Aggregating their union avoids joining activity rows."""
    tagged_dfs = [
        df.selectExpr(
            "client_id", "string(sample_id) AS sample_id", DAY, f"{source} AS source"
        )
        for source, df in enumerate((left, right))
    ]
    left_bits = DayBitmap.named(days, "one")
    right_bits = DayBitmap.named(days, "other")
    day_bit = DayBitmap.of_row(days)
    aggs = [
        *left_bits.union_of(day_bit.only_if("source = 0")),
        *right_bits.union_of(day_bit.only_if("source = 1")),
    ]
    return (
        DataFrame.union(*tagged_dfs).groupBy(*CLIENT_KEYS).agg(*aggs),
        left_bits,
        right_bits,
    )


def delivery_lateness(counts: DataFrame) -> DataFrame:
    """Summarise volume, lag and distinct activity days per ``received_day``, from daily ``n_deliveries`` counts."""
    lag = f"datediff(received_day, {DAY})"
    return aggregate(
        counts,
        ["received_day"],
        n_deliveries="sum(n_deliveries)",
        n_bad_day=f"sum(if({DAY} IS NULL, n_deliveries, 0))",
        n_over_week=f"sum(if({lag} > 7, n_deliveries, 0))",
        max_lag_days=f"max({lag})",
        days_touched=f"count(DISTINCT {DAY})",
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every ``client_id`` with at least ``min_share`` of the rows with an id, and none with under half that.

    A frequent-items sketch finds them in one scan without shuffling ids. Tracking ``16 / min_share`` ids bounds
    the error at a quarter of ``min_share``, so the threshold is set to three quarters of it.
    """
    max_tracked = int(16 / min_share)
    top_k = int(2 / min_share)
    ids = df.where("client_id IS NOT NULL").selectExpr(
        "client_id", f"spark_partition_id() % {_MERGE_GROUPS} AS part"
    )
    sketches = aggregate(
        ids,
        ["part"],
        sketch=f"approx_top_k_accumulate(client_id, {max_tracked})",
        n_rows="count(*)",
    )
    # Spark fails when combining zero sketches; grouping by a constant key yields no groups for empty input.
    sketches = sketches.withColumn("part", lit(0))
    merged = aggregate(
        sketches,
        ["part"],
        sketch=f"approx_top_k_combine(sketch, {max_tracked})",
        n_rows="sum(n_rows)",
    )
    counts = merged.selectExpr(
        "n_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return counts.where(f"count >= {0.75 * min_share}D * n_rows").selectExpr(
        "item AS client_id", "count AS rows_estimate"
    )
