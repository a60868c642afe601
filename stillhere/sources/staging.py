"""Temporary staging of warehouse extracts, so a job and its retries only need to query the warehouse once."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from stillhere.errors import InvalidExtractError
from stillhere.functions.days import compact
from stillhere.periods import DayRange, add_days
from stillhere.sources import files
from stillhere.sources.activity import ActivitySource
from stillhere.sources.population import ALL_SAMPLES, Population

log = logging.getLogger(__name__)

_METADATA_FILE = "_EXTRACT"


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class StagedSource:
    """Reads ``source`` through a staging table in ``staging_dir`` that is named after its date range.

    With ``reuse``, ``source`` is skipped if the staged table passes ``read_staged`` validation. Otherwise the range
    is staged again and the table is overwritten, so concurrent jobs each need their own ``staging_dir``.
    """

    source: ActivitySource
    staging_dir: str
    lifetime: timedelta = timedelta(hours=4)
    reuse: bool = False
    clock: Callable[[], datetime] = field(default=_now, repr=False)

    def read(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        if self.reuse:
            try:
                return self.read_staged(spark, days, population, dims)
            except InvalidExtractError as error:
                log.info("staging afresh: %s", error)
        return self.stage(spark, days, population, dims)

    def stage(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Stage the extract, write its metadata and expiration time, and return the staged rows."""
        extract_df = self.source.read(spark, days, population, dims)
        table_path = self.table(days)
        files.replace_folder(extract_df, table_path)
        expiry = self.clock() + self.lifetime
        metadata = {
            **_build_extract_metadata(population, dims),
            "schema": extract_df.schema.toDDL(),
            "expires_at": expiry.isoformat(),
        }
        files.write_text(
            spark, files.child(table_path, _METADATA_FILE), json.dumps(metadata)
        )
        log.info("staged %s at %s until %s", days, table_path, expiry)
        return spark.read.schema(extract_df.schema).parquet(table_path)

    def read_staged(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Read a staged extract. Raise ``InvalidExtractError`` if it is missing, expired or for a different query."""
        table_path = self.table(days)
        if not (metadata := _read_extract_metadata(spark, table_path)):
            raise InvalidExtractError(f"{table_path} holds no finished extract")
        if self.clock() >= datetime.fromisoformat(metadata["expires_at"]):
            raise InvalidExtractError(
                f"{table_path} expired at {metadata['expires_at']}"
            )
        for name, expected in _build_extract_metadata(population, dims).items():
            if metadata[name] != expected:
                raise InvalidExtractError(
                    f"{table_path} was staged with the {name} {metadata[name]}, not {expected}"
                )
        return spark.read.schema(metadata["schema"]).parquet(table_path)

    def table(self, days: DayRange) -> str:
        """Return the staging path for ``days``, named by its inclusive start date and exclusive end date."""
        return files.child(
            self.staging_dir,
            f"activity_{compact(days.first)}_{compact(add_days(days.last, 1))}",
        )

    def expiries(self, spark: SparkSession) -> dict[str, datetime]:
        """Return each staged table's expiration time. Cleanup is left to the owner of the staging directory."""
        names = files.list_names(spark, self.staging_dir, "activity_")
        table_paths = (files.child(self.staging_dir, name) for name in names)
        metadata_by_path = {
            path: _read_extract_metadata(spark, path) for path in table_paths
        }
        return {
            path: datetime.fromisoformat(meta["expires_at"])
            for path, meta in metadata_by_path.items()
            if meta
        }


def _build_extract_metadata(
    population: Population, dims: Sequence[str]
) -> dict[str, object]:
    return {"population": str(population), "dimensions": list(dims)}


def _read_extract_metadata(spark: SparkSession, table_path: str) -> dict | None:
    metadata_path = files.child(table_path, _METADATA_FILE)
    return (
        json.loads(files.read_text(spark, metadata_path))
        if files.exists(spark, metadata_path)
        else None
    )
