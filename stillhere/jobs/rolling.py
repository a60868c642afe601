"""Tables that are updated incrementally on each run instead of being rebuilt."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stillhere.functions.daybits import DayBitmap
from stillhere.functions.terms import literal
from stillhere.operators.history import History
from stillhere.operators.reports import aggregate
from stillhere.periods import MODEL_DAYS, as_date, scoring_window
from stillhere.schemas import CLIENT_KEYS
from stillhere.sources import files
from stillhere.sources.activity import ActivitySource, with_string_sample_ids
from stillhere.sources.population import ALL_SAMPLES, Population
from stillhere.sources.settings import require_settings
from stillhere.sources.stores import DatePartitionedStore
from stillhere.sources.tables import SnapshotTable


@dataclass(frozen=True)
class RollingHistory:
    """Each client's active days in a sliding window, stored as daily snapshots under ``path``.

    Each snapshot is the previous day's bitmap shifted by one bit, plus the new day's activity. The daily run thus
    reads one day instead of 120, and can still find a client's first active day after the previous one expires.
    The state only covers the population it was initialised with, so a different population is rejected.
    """

    spark: SparkSession
    path: str
    source: ActivitySource
    model_days: int = MODEL_DAYS
    population: Population = ALL_SAMPLES

    def advance_to(self, last_day: date | str) -> History:
        """Roll forward from the last completed snapshot. If there is none, read the full window once."""
        self._require_same_settings()
        last_day = as_date(last_day)
        snapshot_date = self._store.last_finished(last_day)
        history = (
            self.rebuild(last_day)
            if snapshot_date is None
            else self.read(snapshot_date)
        )
        while history.bits.days.last < last_day:
            history = self._advance(history)
        return history

    def rebuild(self, last_day: date | str) -> History:
        """Recompute a day's snapshot from the source, for example to pick up late-arriving rows."""
        self._require_same_settings()
        window = scoring_window(last_day, self.model_days)
        return self._save(
            History.of(self.source.read(self.spark, window, self.population), window)
        )

    def read(self, last_day: date | str) -> History:
        bits = DayBitmap.named(scoring_window(last_day, self.model_days))
        return History(self.spark.read.parquet(self._store.current(last_day)), bits)

    def _require_same_settings(self) -> None:
        require_settings(self.spark, self._store.path, population=self.population)

    @property
    def _store(self) -> DatePartitionedStore:
        """The snapshot store. Bit positions depend on the window length, so each length has its own directory."""
        return DatePartitionedStore(
            self.spark, files.child(self.path, f"model_days={self.model_days}")
        )

    def _advance(self, history: History) -> History:
        new_day = history.bits.days.following(1)
        bits = DayBitmap.named(scoring_window(new_day.last, self.model_days))
        shifted = history.frame.select(
            *CLIENT_KEYS, *bits.assigned(history.bits.within(bits.days))
        ).where(bits.any())
        activity = self.source.read(self.spark, new_day, self.population)
        incoming = activity.select(
            *CLIENT_KEYS, *bits.assigned(DayBitmap.of_row(bits.days))
        )
        return self._save(
            History(
                shifted.union(incoming).groupBy(*CLIENT_KEYS).agg(*bits.union_of()),
                bits,
            )
        )

    def _save(self, history: History) -> History:
        return History(
            self._store.write(history.bits.days.last, history.frame), history.bits
        )


class CurrentProfiles:
    """One row per client ever scored, with its first and last run dates and its latest ``scores``.

    Sample ids are stored as strings so that lake and warehouse runs update the same clients.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scores: Sequence[str] = ("prob_active", "prob_mau"),
    ) -> None:
        self._table = SnapshotTable(spark, path)
        self._scores = scores

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, run_date: date | str, profiles: DataFrame) -> None:
        """Upsert a run. An older run never overwrites newer scores; a rerun of a client's latest date does."""
        day = literal(as_date(run_date))
        updates = profiles.selectExpr(
            *CLIENT_KEYS,
            f"{day} AS first_scored",
            f"{day} AS last_scored",
            *self._scores,
        )
        self._table.update(with_string_sample_ids(updates), self._merge)

    def _merge(self, stored: DataFrame, updates: DataFrame) -> DataFrame:
        combined = stored.withColumn("is_new", lit(0)).unionByName(
            updates.withColumn("is_new", lit(1))
        )
        score_exprs = {
            name: f"max_by({name}, 2 * unix_date(last_scored) + is_new)"
            for name in self._scores
        }
        return aggregate(
            combined,
            CLIENT_KEYS,
            first_scored="min(first_scored)",
            last_scored="max(last_scored)",
            **score_exprs,
        )
