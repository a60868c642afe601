"""Base classes for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stillhere.sources import files
from stillhere.sources.activity import TableSource
from stillhere.sources.population import ALL_SAMPLES, Population
from stillhere.sources.settings import require_settings


@dataclass
class StreamJob(ABC):
    """A streaming job that reads ``source`` and stores its checkpoint and tables under ``folder``.

    Activity can arrive weeks late, so jobs set no watermark and drop no late rows. Batch writes are idempotent,
    so a job restarted on the same folder resumes with exactly-once semantics.
    """

    spark: SparkSession
    source: TableSource
    folder: str

    output_mode: ClassVar[str] = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. '10 minutes'). If omitted, stop once caught up."""
        require_settings(
            self.spark, self.folder, columns=self.source.schema, **self.settings()
        )
        self.prepare()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.rows().writeStream.outputMode(self.output_mode).trigger(**trigger)
        return (
            writer.option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.read()

    def path(self, *parts: str) -> str:
        return files.child(self.folder, *parts)

    def settings(self) -> dict[str, object]:
        """Return the settings the saved state depends on. Restarting on a folder with different settings fails."""
        return {}

    def prepare(self) -> None:
        """Prepare the stored tables for this run, before its first micro-batch."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame that feeds ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""


@dataclass(kw_only=True)
class ActivityStream(StreamJob):
    """A streaming job restricted to one population."""

    population: Population = ALL_SAMPLES

    def settings(self) -> dict[str, object]:
        return {"population": self.population}
