"""Activity sources. Whatever their layout, each yields ``client_id, sample_id, submission_date`` and dimensions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stillhere.functions.days import compact_day_to_date, is_compact_day, within
from stillhere.functions.terms import quoted
from stillhere.periods import DayRange, add_days
from stillhere.schemas import (
    CLIENT_KEYS,
    DAY,
    DELIVERY_SCHEMA,
    LAKE_DAY,
    LAKE_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from stillhere.sources import files
from stillhere.sources.population import ALL_SAMPLES, Population

CATALOG_TABLE = "table"
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class ActivitySource(Protocol):
    def read(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Read the population's rows for ``days`` without deduplicating them."""


@dataclass(frozen=True)
class TableSource(ABC):
    """An activity table backed by flat or date-partitioned files in any Spark format, a connector, or a catalog table.

    ``location`` is a path, or a table name when ``format`` is ``"table"``.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    # Each layout defines its schema, its date column, the date format of its partition values,
    # and a SQL expression that returns that column as a date.
    schema: ClassVar[str]
    day_column: ClassVar[str]
    day_format: ClassVar[str]
    day: ClassVar[str]

    def read(
        self,
        spark: SparkSession,
        days: DayRange | None,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Read the population's rows for ``days``, or for all valid dates if ``days`` is ``None``."""
        return self.extract(
            self.raw(spark, [*dims, *population.where], days), days, population, dims
        )

    def raw(
        self,
        spark: SparkSession,
        dims: Sequence[str] = (),
        days: DayRange | None = None,
    ) -> DataFrame:
        """Read the raw table. File formats use the declared schema, with extra dimensions read as strings.

        Partitions outside ``days`` are pruned up front to avoid listing years of unrelated files.
        """
        reader = spark.read.options(**self.options)
        if self.format == CATALOG_TABLE:
            return reader.table(self.location)
        if self.format in FILE_FORMATS:
            reader = reader.schema(self._schema_with(dims))
            if days and (partition_paths := self._day_folders(spark, days)):
                return reader.load(partition_paths, self.format, basePath=self.location)
        return reader.load(self.location, self.format)

    def raw_stream(self, spark: SparkSession, dims: Sequence[str] = ()) -> DataFrame:
        """Read the raw table as a stream of incoming files."""
        reader = spark.readStream.options(**self.options)
        if self.format == CATALOG_TABLE:
            return reader.table(self.location)
        return reader.load(
            files.to_stream_path(spark, self.location),
            self.format,
            self._schema_with(dims),
        )

    def read_stream(
        self,
        spark: SparkSession,
        days: DayRange | None,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Return the streaming equivalent of ``read``."""
        return self.extract(
            self.raw_stream(spark, [*dims, *population.where]), days, population, dims
        )

    def extract(
        self,
        raw_df: DataFrame,
        days: DayRange | None,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        """Filter and project raw rows, batch or streaming."""
        filtered_df = self.restrict(raw_df, population).where(self._on_days(days))
        return filtered_df.selectExpr(
            *CLIENT_KEYS, f"{self.day} AS {DAY}", *map(quoted, dims)
        )

    def restrict(self, raw_df: DataFrame, population: Population) -> DataFrame:
        """Filter raw rows to the given population."""
        return raw_df.where(population.admits(raw_df))

    def _day_folders(self, spark: SparkSession, days: DayRange) -> list[str]:
        def may_be_in_range(value: str) -> bool:
            try:
                return datetime.strptime(value, self.day_format).date() in days
            except ValueError:
                return True

        partition_values = filter(
            may_be_in_range,
            files.list_partition_values(spark, self.location, self.day_column),
        )
        return [
            files.child(self.location, f"{self.day_column}={value}")
            for value in partition_values
        ]

    def _schema_with(self, dims: Sequence[str]) -> str:
        declared_columns = {column.split()[0] for column in self.schema.split(",")}
        extra_columns = (
            name for name in dict.fromkeys(dims) if name not in declared_columns
        )
        return ", ".join(
            [self.schema, *(f"{quoted(name)} string" for name in extra_columns)]
        )

    @abstractmethod
    def _on_days(self, days: DayRange | None) -> str:
        """Return a SQL predicate matching ``days``, or any valid date if ``days`` is ``None``."""


class LakeSource(TableSource):
    """The all-string layout, with yyyyMMdd dates. Rows without a valid date never count as activity."""

    schema = LAKE_SCHEMA
    day_column = LAKE_DAY
    day_format = "%Y%m%d"
    day = compact_day_to_date(LAKE_DAY)

    def _on_days(self, days: DayRange | None) -> str:
        return is_compact_day(f"string({LAKE_DAY})", days)


class WarehouseSource(TableSource):
    """The typed layout, with a numeric sample id and a native date column."""

    schema = WAREHOUSE_SCHEMA
    day_column = DAY
    day_format = "%Y-%m-%d"
    day = DAY

    def _on_days(self, days: DayRange | None) -> str:
        return f"{DAY} IS NOT NULL" if days is None else within(days)


class DeliverySource(LakeSource):
    """Late-arriving lake rows, each with a ``delivery_id`` and a ``received_at`` timestamp."""

    schema = DELIVERY_SCHEMA


@dataclass(frozen=True)
class CutoverSource:
    """Reads ``retired`` before ``switch_day`` and ``current`` from that day on, casting sample ids to strings."""

    retired: ActivitySource
    current: ActivitySource
    switch_day: date

    def read(
        self,
        spark: SparkSession,
        days: DayRange,
        population: Population = ALL_SAMPLES,
        dims: Sequence[str] = (),
    ) -> DataFrame:
        source_ranges = (
            (self.retired, days.first, min(days.last, add_days(self.switch_day, -1))),
            (self.current, max(days.first, self.switch_day), days.last),
        )
        source_dfs = [
            with_string_sample_ids(
                source.read(spark, DayRange(first_day, last_day), population, dims)
            )
            for source, first_day, last_day in source_ranges
            if first_day <= last_day
        ]
        return reduce(DataFrame.unionByName, source_dfs)


def with_string_sample_ids(activity_df: DataFrame) -> DataFrame:
    """Cast sample ids to unpadded decimal strings so that client keys match across both layouts."""
    return activity_df.withColumn("sample_id", expr("string(sample_id)"))


def events_to_activity(
    events_df: DataFrame, key_column: str, timestamp_column: str, days: DayRange
) -> DataFrame:
    """Convert a timestamped event log to activity rows holding each event's key and calendar date."""
    key_column = quoted(key_column)
    timestamp_column = quoted(timestamp_column)
    in_range = f"{timestamp_column} >= '{days.first}' AND {timestamp_column} < '{add_days(days.last, 1)}'"
    return events_df.where(in_range).selectExpr(
        key_column, f"date({timestamp_column}) AS {DAY}"
    )
