"""Stateful streaming jobs with one state row per client.

The state is a small, fixed-size streaming aggregate per client, regardless of row count. ``bit_or`` and
``min`` are insensitive to ordering and duplicates, which makes late data and restarts safe.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stillhere.functions.daybits import DayBitmap
from stillhere.functions.model import param_exprs
from stillhere.functions.terms import literal
from stillhere.operators.audience import with_activity_spells
from stillhere.operators.history import History
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import profiles
from stillhere.params import PARAM_NAMES, ModelParams
from stillhere.periods import MONTH_DAYS, DayRange
from stillhere.schemas import CLIENT_KEYS, DAY, SUMMARY_COLUMNS
from stillhere.session import cached
from stillhere.sources import files
from stillhere.sources.layered import LayeredTable, keep_latest_per_key
from stillhere.streaming.base import ActivityStream


@dataclass(kw_only=True)
class ClientStream(ActivityStream):
    """Upserts one row per client in each micro-batch, writing only the clients with activity within ``days``."""

    days: DayRange

    output_mode = "update"

    @cached_property
    def table(self) -> LayeredTable:
        return LayeredTable(
            self.spark, self.path("table"), keep_latest_per_key(CLIENT_KEYS)
        )

    def settings(self) -> dict[str, object]:
        return {**super().settings(), "days": self.days}

    def activity(self) -> DataFrame:
        return self.source.read_stream(self.spark, self.days, self.population)

    def rows(self) -> DataFrame:
        return History.of(self.activity(), self.days).frame

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.describe(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def describe(self, updated_df: DataFrame) -> DataFrame:
        """Build the output rows for the clients whose state was updated by a micro-batch."""


class SummaryStream(ClientStream):
    """Maintains each client's recency, frequency and opportunities within a window."""

    def describe(self, updated_df: DataFrame) -> DataFrame:
        return History(updated_df, DayBitmap.named(self.days)).summary()


@dataclass(kw_only=True)
class ScoreStream(SummaryStream):
    """Maintains the scores for a run date whose window is still receiving data.

    Each stored row records its model parameters. Restarting with different ones first rescores all stored clients.
    """

    params: ModelParams

    def prepare(self) -> None:
        if self.table.exists():
            params_match = " AND ".join(
                f"{name} = {literal(value)}"
                for name, value in zip(PARAM_NAMES, self.params)
            )
            if not self.table.read(
                lambda df: df.where(f"NOT ({params_match})")
            ).isEmpty():
                self.table.replace(
                    self._scored(
                        self.table.read().withColumnRenamed("num_opportunities", "n")
                    )
                )

    def describe(self, updated_df: DataFrame) -> DataFrame:
        return self._scored(super().describe(updated_df))

    def read(self) -> DataFrame:
        return super().read().drop(*PARAM_NAMES)

    def _scored(self, summary_df: DataFrame) -> DataFrame:
        scored_df = profiles(
            summary_df.select(*CLIENT_KEYS, *SUMMARY_COLUMNS),
            self.params,
            len(self.days),
        )
        return scored_df.selectExpr("*", *param_exprs(self.params))


@dataclass(kw_only=True)
class SpellStream(ClientStream):
    """Sessionizes activity into spells. A client's spells share one row because late data can merge two of them."""

    max_gap: int = MONTH_DAYS

    def settings(self) -> dict[str, object]:
        return {**super().settings(), "max_gap": self.max_gap}

    def describe(self, updated_df: DataFrame) -> DataFrame:
        return with_activity_spells(
            updated_df, DayBitmap.named(self.days), self.max_gap
        ).select(*CLIENT_KEYS, "spells")

    def read(self) -> DataFrame:
        """Return one row per spell, flagged ``lapsed`` if it ended at least ``max_gap`` days before the range ends."""
        spells_df = super().read().selectExpr(*CLIENT_KEYS, "inline(spells)")
        return spells_df.selectExpr(
            "*",
            f"datediff({literal(self.days.last)}, spell_end) >= {self.max_gap} AS lapsed",
        )


@dataclass(kw_only=True)
class UnexpectedReturnStream(ClientStream):
    """Emits one alert, with the earliest ``return_day``, per returning client that ``scores`` predicted had churned.

    The first run persists the clients with ``prob_mau`` below ``threshold``; restarts reuse that list.
    """

    scores: DataFrame
    threshold: float = 0.1

    def settings(self) -> dict[str, object]:
        return {**super().settings(), "threshold": self.threshold}

    def prepare(self) -> None:
        if not files.is_finished(self.spark, self.path("written_off")):
            files.replace_folder(self._written_off(), self.path("written_off"))

    def rows(self) -> DataFrame:
        return aggregate(
            self.activity().where("client_id IS NOT NULL"),
            ["client_id"],
            return_day=f"min({DAY})",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only after the whole batch is consumed, which a join alone does not guarantee.
        with cached(batch_df) as returned_df:
            super().write_batch(returned_df, batch_id)

    def describe(self, updated_df: DataFrame) -> DataFrame:
        churned_df = updated_df.sparkSession.read.schema(
            self._written_off().schema
        ).parquet(self.path("written_off"))
        return updated_df.join(churned_df, "client_id").select(
            *CLIENT_KEYS, "prob_mau", "return_day"
        )

    def _written_off(self) -> DataFrame:
        return self.scores.where(col("prob_mau") < self.threshold).select(
            *CLIENT_KEYS, "prob_mau"
        )
