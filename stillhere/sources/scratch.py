"""Job-scoped intermediate tables, stored temporarily in the shared directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stillhere.session import new_run_path
from stillhere.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchSpace:
    """Context manager for intermediate tables that survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._label = label
        self._own = files.ManagedFolders(spark)
        self._folder = self._own.claim(new_run_path(spark, f"{label}-scratch"))
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._own.remove(self._folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for reuse within the ``with`` block."""
        return self._write(df, files.child(self._folder, str(next(self._numbers))))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that outlives the ``with`` block."""
        return self._write(df, new_run_path(self._spark, self._label))

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(folder)
        return self._spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection.

    With concurrent writes, only the one that enabled the setting disables it again.
    """
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
