"""Updatable Parquet tables that stay consistent if a job fails mid-write."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stillhere.functions.keys import semi_join, bloom_anti_join, anti_join
from stillhere.session import LayoutTransform, create_small_dataframe
from stillhere.sources import files
from stillhere.sources.layered import LayeredTable, keep_latest_per_key

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def build_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a predicate that prunes a table to the partitions in ``df``. Only the partition values are collected."""
    partition = col(partition_col).cast("string")
    values = [value for (value,) in df.select(partition).distinct().collect()]
    return (
        partition.isin(values) | partition.isNull()
        if None in values
        else partition.isin(values)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by the ``partition`` column. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: str
    partition: str
    arrange: LayoutTransform | None = None
    compression: str | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table as of the last committed write, even if some of its partitions are still staged."""
        if not self.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        if not (pending := self._folders(self._ready)):
            return reader.parquet(self.path)
        ready_df = reader.parquet(self._ready)
        other_paths = [
            files.child(self.path, name)
            for name in self._folders(self.path)
            if name not in pending
        ]
        return (
            ready_df.union(reader.option("basePath", self.path).parquet(*other_paths))
            if other_paths
            else ready_df
        )

    def replace_partitions(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df``.

        The data is written once to a staging directory and committed with a single rename. Replaced partitions
        are moved to a hidden directory. ``df`` may be derived from this table if it was read after ``recover``.
        Set ``arranged`` if each partition's rows are already clustered into a few tasks.
        """
        self.recover()
        staging_path = files.new_hidden_path(self.path, "draft")
        clustered_df = df if arranged else self._clustered(df)
        clustered_df.write.parquet(
            staging_path, partitionBy=self.partition, compression=self.compression
        )
        files.rename(self.spark, staging_path, self._ready)
        self.recover()

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not in the table yet. ``df`` must be unique by key."""
        if self.exists():
            existing_df = self.read().where(build_partition_filter(df, self.partition))
            df = anti_join(df, semi_join(existing_df, df, keys), keys)
        # Use a fresh attempt ID: a commit publishes all completed tasks with that ID, even those from a killed run.
        writer = self._clustered(df).write.option(
            "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31
        )
        writer.parquet(
            self.path,
            mode="append",
            partitionBy=self.partition,
            compression=self.compression,
        )

    def recover(self) -> None:
        """Move any partitions still staged by the last committed write into place."""
        if not files.exists(self.spark, self._ready):
            return
        existing_partitions = set(self._folders(self.path))
        for name in self._folders(self._ready):
            if name in existing_partitions:
                files.rename(
                    self.spark,
                    files.child(self.path, name),
                    files.child(self._ready, "_old", name),
                )
            files.rename(
                self.spark, files.child(self._ready, name), files.child(self.path, name)
            )
        files.rename(
            self.spark, self._ready, files.new_hidden_path(self.path, "replaced")
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition to avoid small files. By default, Spark splits partitions too large for a task."""
        return (
            self.arrange(df) if self.arrange else df.hint("rebalance", self.partition)
        )

    def _folders(self, parent: str) -> list[str]:
        return files.list_names(self.spark, parent, f"{self.partition}=")

    @property
    def _ready(self) -> str:
        return files.child(self.path, "_ready")


class UpsertTable:
    """A merge-on-read ``PartitionedTable`` with one row per key. Upserts write only changed rows, to ``_changes``.

    ``read`` applies the changes on top of the base table. ``compact`` writes them into the base partitions, making
    them visible to any Parquet reader.
    """

    def __init__(self, base: PartitionedTable, keys: Sequence[str]) -> None:
        self.base = base
        self._keys = keys
        self._changes = LayeredTable(
            base.spark, files.child(base.path, "_changes"), keep_latest_per_key(keys)
        )

    def has_had_upserts(self) -> bool:
        """Return whether an upsert ever ran. Stays true after ``compact``, which leaves an empty ``_changes`` batch."""
        return self._changes.exists()

    def has_changes(self) -> bool:
        return self._changes.exists() and not self._changes.read().isEmpty()

    def read(self) -> DataFrame:
        if not self._changes.exists():
            return self.base.read()
        changes_df = self._changes.read()
        return bloom_anti_join(self.base.read(), changes_df, self._keys).unionByName(
            changes_df
        )

    def upsert(self, changes_df: DataFrame) -> None:
        """Update or insert one row per key. ``changes_df`` may be derived from this table."""
        self._changes.add(changes_df)

    def compact(self) -> None:
        """Rewrite the partitions with pending changes. Reads return the same rows before, during and after."""
        if self.has_changes():
            self.base.recover()
            changes_df = self._changes.read()
            self.base.replace_partitions(
                self.read().where(
                    build_partition_filter(changes_df, self.base.partition)
                )
            )
            self._changes.replace(changes_df.limit(0))


class SnapshotTable:
    """A table that writes a full ``version=<n>`` snapshot on each update, suited to updates that change most rows.

    Readers use the latest committed version, so they never see a partial update. A writer retains the last two
    of the versions it wrote itself. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._own = files.ManagedFolders(spark)

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        versions = sorted(
            map(int, files.list_partition_values(self.spark, self.path, "version")),
            reverse=True,
        )
        return next(
            (
                version
                for version in versions
                if files.is_finished(self.spark, self._folder(version))
            ),
            None,
        )

    def read(self) -> DataFrame:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        return self.spark.read.parquet(self._folder(version))

    def update(self, changes_df: DataFrame, merge_fn: MergeFunction) -> None:
        """Write ``merge_fn(existing_df, changes_df)`` as the next version."""
        previous_version = self.version()
        version = 0
        snapshot_df = changes_df
        if previous_version is not None:
            existing_df = self.spark.read.schema(changes_df.schema).parquet(
                self._folder(previous_version)
            )
            version = previous_version + 1
            snapshot_df = merge_fn(existing_df, changes_df)
        files.replace_folder(snapshot_df, self._own.claim(self._folder(version)))
        self._own.remove_all_but(self._folder(version), self._folder(previous_version))

    def _folder(self, version: int | None) -> str:
        return files.child(self.path, f"version={version}")
