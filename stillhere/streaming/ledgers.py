"""Streaming jobs that deduplicate records no matter how late they arrive.

Tracking every key in Spark's state store would cause unbounded state growth. Instead, these jobs record seen keys
in a time-partitioned Parquet table. They look up a batch's keys only in the partitions it touches, and write only
new records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stillhere.functions.days import parse_compact_day
from stillhere.functions.keys import semi_join, anti_join
from stillhere.operators.history import pack_days, unpack_days
from stillhere.operators.quality import delivery_lateness
from stillhere.operators.reports import aggregate
from stillhere.schemas import CLIENT_KEYS, DAY, LAKE_DAY
from stillhere.session import cached
from stillhere.sources.activity import with_string_sample_ids
from stillhere.sources.layered import BATCH, LayeredTable
from stillhere.sources.tables import PartitionedTable, build_partition_filter
from stillhere.streaming.base import ActivityStream, StreamJob


class ClientDayStream(ActivityStream):
    """Deduplicates the lake by client and day into daily partitions. Rows without a valid date are quarantined."""

    @cached_property
    def quarantine(self) -> LayeredTable:
        return LayeredTable(
            self.spark, self.path("quarantine"), lambda df: df.drop(BATCH)
        )

    def rows(self) -> DataFrame:
        return self.source.restrict(
            self.source.raw_stream(self.spark, list(self.population.where)),
            self.population,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.where(parse_compact_day(LAKE_DAY).isNull())
        self.quarantine.add(
            rejected_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        deduplicated_df = unpack_days(
            pack_days(self.source.extract(batch_df, None, self.population), CLIENT_KEYS)
        )
        with cached(deduplicated_df.select(*CLIENT_KEYS, DAY)) as client_days_df:
            self._table().append_missing(client_days_df, (*CLIENT_KEYS, DAY))

    def read(self) -> DataFrame:
        return self._table().read()

    def quarantined(self) -> DataFrame:
        return self.quarantine.read()

    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.path("table"),
            f"client_id string, sample_id string, {DAY} date",
            DAY,
        )


class DailyActiveStream(ActivityStream):
    """Maintains row counts and exact distinct client counts per day and country. Late rows update their event date.

    Each batch records the client days not seen in earlier batches in the ledger, as day bitmaps. Only those are
    added to the client counts, and a replayed batch finds the same ones.
    """

    _GROUP = (DAY, "country")
    _ENTRY = (*CLIENT_KEYS, "country", "block")

    @cached_property
    def table(self) -> LayeredTable:
        return LayeredTable(self.spark, self.path("table"), self._total)

    @cached_property
    def ledger(self) -> LayeredTable:
        return LayeredTable(self.spark, self.path("ledger"), self._all_days, "block")

    def rows(self) -> DataFrame:
        return with_string_sample_ids(
            self.source.read_stream(self.spark, None, self.population, ["country"])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(pack_days(batch_df, (*CLIENT_KEYS, "country"))) as bitmaps_df:
            seen_df = _lookup_ledger_entries(
                self.ledger, bitmaps_df, self._ENTRY, "block"
            ).withColumnRenamed("word", "earlier")
            combined_df = bitmaps_df.unionByName(seen_df, allowMissingColumns=True)
            unseen_df = aggregate(
                combined_df,
                self._ENTRY,
                word="bit_or(word) & ~coalesce(bit_or(earlier), 0L)",
            )
            self.ledger.add(unseen_df.where("word != 0"), batch_id)
        row_counts_df = batch_df.selectExpr(
            *self._GROUP, "1L AS n_rows", "0L AS n_clients"
        )
        client_counts_df = unpack_days(self.ledger.read_batch(batch_id)).selectExpr(
            *self._GROUP, "0L", "1L"
        )
        self.table.add(self._total(row_counts_df.union(client_counts_df)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _total(self, counts_df: DataFrame) -> DataFrame:
        return aggregate(
            counts_df, self._GROUP, n_rows="sum(n_rows)", n_clients="sum(n_clients)"
        )

    def _all_days(self, entries_df: DataFrame) -> DataFrame:
        return aggregate(entries_df, self._ENTRY, word="bit_or(word)")


class LatenessStream(StreamJob):
    """Tracks the delivery count, lateness and number of past days affected for each arrival date."""

    _GROUP = ("received_day", DAY)

    @cached_property
    def table(self) -> LayeredTable:
        """Delivery counts by arrival date and event date."""
        return LayeredTable(self.spark, self.path("table"), self._total)

    @cached_property
    def ledger(self) -> LayeredTable:
        return LayeredTable(
            self.spark, self.path("ledger"), lambda df: df.drop(BATCH), "received_day"
        )

    def rows(self) -> DataFrame:
        return self.source.raw_stream(self.spark).select(
            "delivery_id",
            parse_compact_day(LAKE_DAY).alias(DAY),
            expr("date(received_at) AS received_day"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deliveries_df:
            seen_df = _lookup_ledger_entries(
                self.ledger, deliveries_df, ["delivery_id"], "received_day"
            )
            self.ledger.add(
                anti_join(deliveries_df, seen_df, ["delivery_id"]), batch_id
            )
        self.table.add(
            self._total(
                self.ledger.read_batch(batch_id).withColumn("n_deliveries", lit(1))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return delivery_lateness(self.table.read())

    def _total(self, counts_df: DataFrame) -> DataFrame:
        return aggregate(counts_df, self._GROUP, n_deliveries="sum(n_deliveries)")


def _lookup_ledger_entries(
    ledger: LayeredTable, batch_df: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Return the ledger entries matching the keys in ``batch_df``, which should be cached."""
    if not ledger.exists():
        return batch_df.limit(0)
    return ledger.read(
        lambda df: semi_join(
            df.where(build_partition_filter(batch_df, partition_col)), batch_df, keys
        )
    )
