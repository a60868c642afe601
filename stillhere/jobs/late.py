"""Merge late-arriving activity into the daily table and correct published scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from stillhere.functions.daybits import DayBitmap
from stillhere.functions.keys import null_safe_join_condition, semi_join
from stillhere.functions.terms import quoted
from stillhere.jobs.score import ScoreRun
from stillhere.operators.history import History, by_week, deduplicate_daily_activity
from stillhere.operators.reports import aggregate
from stillhere.schemas import CLIENT_KEYS, DAY, DIMENSIONS, HISTORY
from stillhere.sources.activity import ActivitySource
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.stores import ProfileStore
from stillhere.sources.tables import (
    PartitionedTable,
    UpsertTable,
    build_partition_filter,
)

# Ordering columns for deduplicating deliveries per client and day; the highest value takes precedence.
DELIVERY_ORDER = ("received_at", "delivery_id")

_KEY = (*CLIENT_KEYS, DAY)


class ClientDayTable:
    """A day-partitioned table with exactly one row per client and day, updated by upserting late deliveries."""

    def __init__(
        self, spark: SparkSession, path: str, dims: Sequence[str] = DIMENSIONS
    ) -> None:
        self._dims = dims
        string_fields = ", ".join(
            f"{quoted(name)} string" for name in (*CLIENT_KEYS, *dims)
        )
        schema = f"{string_fields}, received_at timestamp_ntz, delivery_id bigint, {DAY} date"
        self._table = UpsertTable(
            PartitionedTable(spark, path, schema, DAY, compression="zstd"), _KEY
        )

    def read(self) -> DataFrame:
        """Read the table. ``delivery_id`` and ``received_at`` are null for rows that no delivery has replaced."""
        return self._table.read().select(
            *_KEY, *map(quoted, self._dims), "delivery_id", "received_at"
        )

    def load(self, activity: DataFrame) -> None:
        """Overwrite the day partitions in ``activity``, keeping the row whose dimensions sort first for each key."""
        self.compact()
        deduplicated = deduplicate_daily_activity(
            activity, self._dims, arrange=by_week
        ).selectExpr(
            "*",
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
            "CAST(NULL AS BIGINT) AS delivery_id",
        )
        self._table.base.replace_partitions(deduplicated, arranged=True)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert deliveries, writing only the changed rows.

        Each stored row records its source delivery, so merging is idempotent and independent of order and batching.
        """
        struct_fields = ", ".join(map(quoted, (*DELIVERY_ORDER, *self._dims)))
        latest = aggregate(
            deliveries, _KEY, last=f"max(struct({struct_fields}))"
        ).select(*_KEY, "last.*")
        with ScratchSpace(deliveries.sparkSession, "deliveries") as scratch:
            # Only upserts store deliveries, so the staleness check is unnecessary before the first upsert.
            if self._table.has_had_upserts():
                latest = self._newer_than_stored(scratch.save(latest))
            self._table.upsert(latest)

    def compact(self) -> None:
        """Compact merged deliveries into the day partitions so that readers bypassing ``read`` can see them."""
        self._table.compact()

    def _newer_than_stored(self, latest: DataFrame) -> DataFrame:
        stored_deliveries = self._table.read().where(
            build_partition_filter(latest, DAY) & isnotnull("delivery_id")
        )
        old = semi_join(stored_deliveries, latest, _KEY).alias("old")
        is_stale = expr(
            "(old.received_at, old.delivery_id) >= (new.received_at, new.delivery_id)"
        )
        return latest.alias("new").join(
            old, null_safe_join_condition("old", "new", _KEY) & is_stale, "anti"
        )


def rescore_late_clients(
    spark: SparkSession,
    run_date: date | str,
    deliveries: ActivitySource,
    store: ProfileStore,
) -> DataFrame:
    """Rescore a published date for clients that are new or gain an active day from ``deliveries``.

    Late days are merged into each profile's stored history, which is then scored with the options and parameters
    of the original run. No other activity is read and only corrected profiles are written. The update is
    idempotent and independent of delivery order and batching. Returns the frequency and return probability,
    before and after, of the clients changed by this call.
    """
    run = ScoreRun.of_published(store, run_date)
    dims = run.options.dims
    stored = store.read(run_date, with_history=True)
    activity = deliveries.read(spark, run.window, run.options.population, dims)
    with ScratchSpace(spark, "corrections") as scratch:
        history = History.of(_align_sample_ids(activity, stored), run.window, dims)
        late = scratch.save(history.summary(keep_days=True))
        known = semi_join(stored, late, CLIENT_KEYS)
        joined = late.alias("late").join(
            known.alias("known"),
            null_safe_join_condition("late", "known", CLIENT_KEYS),
            "left",
        )
        corrected = scratch.result(run.profiles(_merge_late_summaries(joined, history)))
        store.upsert(run_date, corrected.drop("frequency_before", "prob_mau_before"))
    return corrected.where("NOT frequency <=> frequency_before").selectExpr(
        *CLIENT_KEYS,
        "frequency_before",
        "frequency AS frequency_after",
        "prob_mau_before",
        "prob_mau AS prob_mau_after",
    )


def _align_sample_ids(activity: DataFrame, stored: DataFrame) -> DataFrame:
    """Cast ``sample_id`` to the stored type. Warehouse runs store numeric ids, so non-numeric strings become null."""
    return activity.withColumn(
        "sample_id", col("sample_id").try_cast(stored.schema["sample_id"].dataType)
    )


def _merge_late_summaries(joined: DataFrame, history: History) -> DataFrame:
    """Merge each client's ``late`` and ``known`` active days and return only the summaries that change."""
    days = history.bits.days
    dims = list(map(quoted, history.dims))
    late_days, known_days = (
        DayBitmap.of_array(days, f"{side}.{HISTORY}.days") for side in ("late", "known")
    )
    late_key, known_key = (
        f"({', '.join(f'{side}.{name}' for name in ('min_day', *dims))})"
        for side in ("late", "known")
    )
    # On the same first day, the original source takes precedence; among deliveries, the row that sorts first does.
    use_late = f"if(known.{HISTORY}.began_late, {late_key} < {known_key}, late.min_day < known.min_day) IS NOT FALSE"
    merged = joined.where(expr(use_late) | late_days.without(known_days).any()).select(
        *(f"late.{name}" for name in CLIENT_KEYS),
        *history.bits.assigned(late_days.with_days_of(known_days)),
        *(
            expr(f"if({use_late}, late.{name}, known.{name}) AS {name}")
            for name in dims
        ),
        expr(f"{use_late} OR known.{HISTORY}.began_late AS began_late"),
        expr("known.frequency AS frequency_before"),
        expr("known.prob_mau AS prob_mau_before"),
    )
    return history.described(
        merged,
        days,
        history.kept_days(days, "began_late"),
        "frequency_before",
        "prob_mau_before",
    )
