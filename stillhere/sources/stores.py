"""Stores for published results, with one Parquet partition per run date. A rerun overwrites the whole partition."""

from __future__ import annotations

import json
import logging
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import StructType

from stillhere.errors import MissingParametersError, OtherSettings
from stillhere.functions.days import parse_bucket
from stillhere.functions.terms import literal
from stillhere.params import PARAM_COLUMNS, ModelParams
from stillhere.periods import as_date
from stillhere.schemas import CLIENT_KEYS, HISTORY, RUN_DATE
from stillhere.session import get_shuffle_partitions, create_small_dataframe
from stillhere.sources import files
from stillhere.sources.activity import with_string_sample_ids
from stillhere.sources.tables import PartitionedTable, UpsertTable

log = logging.getLogger(__name__)

_READY_PREFIX = "_ready-"


@dataclass(frozen=True)
class DatePartitionedStore:
    """Folders named ``submission_date_s3=<date>`` under ``path``.

    A date is written aside and renamed into place, so a run that fails leaves the store as it was. The folder that a
    rerun replaces is kept as ``_replaced-<date>-<id>``.
    """

    spark: SparkSession
    path: str

    def folder(self, run_date: date | str) -> str:
        return files.child(self.path, f"{RUN_DATE}={as_date(run_date)}")

    def current(self, run_date: date | str) -> str:
        """Return the path to read for a date: its partition, or its ready directory if ``adopt`` was interrupted."""
        ready_path = self._ready(run_date)
        return (
            ready_path
            if files.exists(self.spark, ready_path)
            else self.folder(run_date)
        )

    def is_finished(self, run_date: date | str) -> bool:
        """Return whether the partition is committed, as opposed to missing or partially written."""
        return files.is_finished(self.spark, self.current(run_date))

    def dates(self) -> list[date]:
        """List all partition dates, committed or not, oldest first."""
        return sorted(
            {
                *map(
                    as_date,
                    files.list_partition_values(self.spark, self.path, RUN_DATE),
                ),
                *self._ready_dates(),
            }
        )

    def last_finished(self, max_date: date = date.max) -> date | None:
        return next(
            (
                day
                for day in reversed(self.dates())
                if day <= max_date and self.is_finished(day)
            ),
            None,
        )

    def write(self, run_date: date | str, df: DataFrame) -> DataFrame:
        """Overwrite the ``run_date`` partition with ``df`` and return the stored rows."""
        draft_path = files.new_hidden_path(self.path, "draft")
        df.write.parquet(draft_path)
        self.adopt(run_date, draft_path)
        return self.spark.read.schema(df.schema).parquet(self.folder(run_date))

    def adopt(self, run_date: date | str, draft_path: str) -> None:
        """Promote a fully written directory on the same file system to the ``run_date`` partition."""
        self._move_into_place(run_date)
        files.rename(self.spark, draft_path, self._ready(run_date))
        self._move_into_place(run_date)

    def _move_into_place(self, run_date: date | str) -> None:
        ready_path = self._ready(run_date)
        partition_path = self.folder(run_date)
        if files.exists(self.spark, ready_path):
            if files.exists(self.spark, partition_path):
                files.rename(
                    self.spark,
                    partition_path,
                    files.new_hidden_path(self.path, f"replaced-{as_date(run_date)}"),
                )
            files.rename(self.spark, ready_path, partition_path)

    def _ready(self, run_date: date | str) -> str:
        return files.child(self.path, f"{_READY_PREFIX}{as_date(run_date)}")

    def _ready_dates(self) -> list[date]:
        return [
            as_date(name.removeprefix(_READY_PREFIX))
            for name in files.list_names(self.spark, self.path, _READY_PREFIX)
        ]


@dataclass(frozen=True)
class DatedParams:
    valid_from: date
    params: ModelParams


class ParamStore(DatePartitionedStore):
    """Stores one row of model parameters per date. Can also read an unpartitioned table with the same schema."""

    def read(self) -> DataFrame:
        schema = f"{RUN_DATE} date, {PARAM_COLUMNS}"
        if not files.exists(self.spark, self.path):
            return create_small_dataframe(self.spark, [], schema)
        params_df = self.spark.read.schema(schema).parquet(self.path)
        for day in self._ready_dates():
            ready_df = self.spark.read.schema(PARAM_COLUMNS).parquet(
                files.child(self._ready(day), "*.parquet")
            )
            params_df = params_df.where(col(RUN_DATE) != day).unionByName(
                ready_df.withColumn(RUN_DATE, lit(day))
            )
        return params_df

    def publish(self, run_date: date | str, params: ModelParams) -> None:
        self.write(
            run_date,
            create_small_dataframe(self.spark, [tuple(params)], PARAM_COLUMNS).coalesce(
                1
            ),
        )
        log.info("published %s to %s", params, self.folder(run_date))

    def newest(
        self, max_date: date | str = date.max, limit: int | None = None
    ) -> list[DatedParams]:
        """Return the latest ``limit`` rows (default: all) through ``max_date``, newest first, at most one per day."""
        params_df = self.read().where(f"{RUN_DATE} <= {literal(as_date(max_date))}")
        if limit is not None:
            params_df = params_df.orderBy(desc(RUN_DATE)).limit(limit)
        versions = [
            DatedParams(row[RUN_DATE], ModelParams.from_row(row))
            for row in params_df.collect()
        ]
        return sorted(versions, key=lambda version: version.valid_from, reverse=True)

    def in_force(self, run_date: date | str) -> DatedParams:
        """Return the latest parameters dated on or before ``run_date``."""
        versions = self.newest(run_date, 1)
        if not versions:
            raise MissingParametersError(
                f"{self.path} has no parameters dated {run_date} or earlier"
            )
        return versions[0]

    def in_force_on(
        self, run_dates: Iterable[date], required: bool = True
    ) -> dict[date, DatedParams]:
        """Look up the parameters as of each date in one read. Unmatched dates raise if ``required``, else are skipped."""
        versions = self.newest()[::-1]
        effective_dates = [version.valid_from for version in versions]
        params_by_date = {}
        for run_date in run_dates:
            if index := bisect_right(effective_dates, run_date):
                params_by_date[run_date] = versions[index - 1]
            elif required:
                raise MissingParametersError(
                    f"{self.path} has no parameters dated {run_date} or earlier"
                )
        return params_by_date


@dataclass(frozen=True)
class ProfileStore(DatePartitionedStore):
    """Stores scored client profiles, partitioned by run date and then by ``sample_id``.

    Only buckets 0 to 99 get their own partition: other strings have unbounded cardinality and may not be valid
    directory names. Rows with such ids go to the null partition, with the original id saved in ``odd_sample_id``
    and restored on read. Each date stores its schema so that partition type inference never turns '042' into 42.

    ``write_tasks`` is the number of tasks used to write a date. It defaults to the session's shuffle partition count.
    """

    write_tasks: int | None = None

    _ODD = "odd_sample_id"
    _SCHEMA_FILE = "_SCHEMA"
    _SETTINGS_FILE = "_SETTINGS"

    def is_finished(self, run_date: date | str) -> bool:
        partition_path = self.current(run_date)
        has_schema = files.exists(
            self.spark, files.child(partition_path, self._SCHEMA_FILE)
        )
        return has_schema and files.is_finished(self.spark, partition_path)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition clients for writing. This keeps file counts low but spreads skewed buckets across tasks."""
        return df.repartitionByRange(
            self.write_tasks or get_shuffle_partitions(self.spark),
            "sample_id",
            "client_id",
        )

    def publish(
        self,
        run_date: date | str,
        profiles_df: DataFrame,
        settings: Mapping | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the whole ``run_date`` partition, including sample partitions with no rows in ``profiles_df``."""
        self.adopt(run_date, self.draft(profiles_df, settings, arranged))
        log.info("published profiles to %s", self.folder(run_date))

    def draft(
        self,
        profiles_df: DataFrame,
        settings: Mapping | None = None,
        arranged: bool = False,
    ) -> str:
        """Write profiles to a directory hidden from the store's readers and return its path for ``adopt``.

        ``settings`` records the scoring configuration. Set ``arranged`` if ``arrange`` has already been applied.
        """
        draft_path = files.new_hidden_path(self.path, "draft")
        stored_df = self._to_stored(
            profiles_df if arranged else self.arrange(profiles_df)
        )
        stored_df.write.parquet(draft_path, partitionBy="sample_id")
        if settings:
            files.write_text(
                self.spark,
                files.child(draft_path, self._SETTINGS_FILE),
                json.dumps(settings),
            )
        files.write_text(
            self.spark,
            files.child(draft_path, self._SCHEMA_FILE),
            stored_df.schema.toNullable().toDDL(),
        )
        return draft_path

    def settings(self, run_date: date | str) -> dict:
        """Return the scoring settings recorded for ``run_date``."""
        settings_path = files.child(self._finished(run_date), self._SETTINGS_FILE)
        if not files.exists(self.spark, settings_path):
            raise OtherSettings(
                f"{self.folder(run_date)} does not record how it was scored; score the date again"
            )
        return json.loads(files.read_text(self.spark, settings_path))

    def upsert(self, run_date: date | str, profiles_df: DataFrame) -> None:
        """Upsert client profiles into a published partition, writing only the given rows."""
        table = self._table(self._finished(run_date))
        table.upsert(
            self._to_stored(profiles_df).to(StructType.fromDDL(table.base.schema))
        )

    def compact(self, run_date: date | str) -> None:
        """Compact a date's upserts into its sample partitions so that readers bypassing this class see them."""
        self._table(self._finished(run_date)).compact()

    def read(self, run_date: date | str, with_history: bool = False) -> DataFrame:
        """Read a date's profiles with upserts applied. Set ``with_history`` to include the activity history column."""
        return self._from_stored(
            self._table(self._finished(run_date)).read(), with_history
        )

    def read_draft(self, folder: str) -> DataFrame:
        return self._from_stored(self._table(folder).read())

    def read_all(self) -> DataFrame:
        """Read all committed partitions with ``submission_date_s3``. Sample ids are strings regardless of source."""
        dfs, paths_by_schema = [], defaultdict(list)
        for run_date in filter(self.is_finished, self.dates()):
            table = self._table(self.current(run_date))
            if table.base.path == self.folder(run_date) and not table.has_changes():
                paths_by_schema[table.base.schema].append(table.base.path)
            else:
                dfs.append(table.read().withColumn(RUN_DATE, lit(run_date)))
        for schema, paths in paths_by_schema.items():
            reader = self.spark.read.schema(f"{schema}, {RUN_DATE} date").option(
                "basePath", self.path
            )
            dfs.append(reader.parquet(*paths))
        if not dfs:
            raise FileNotFoundError(f"{self.path} holds no finished profiles")
        dfs = (with_string_sample_ids(self._from_stored(df)) for df in dfs)
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _finished(self, run_date: date | str) -> str:
        if not self.is_finished(run_date):
            raise FileNotFoundError(
                f"{self.folder(run_date)} holds no finished profiles"
            )
        return self.current(run_date)

    def _table(self, folder: str) -> UpsertTable:
        schema = files.read_text(self.spark, files.child(folder, self._SCHEMA_FILE))
        base_table = PartitionedTable(
            self.spark, folder, schema, "sample_id", self.arrange
        )
        return UpsertTable(base_table, (*CLIENT_KEYS, self._ODD))

    def _to_stored(self, profiles_df: DataFrame) -> DataFrame:
        is_invalid = parse_bucket().isNull()
        sample_id = col("sample_id")
        return profiles_df.withColumns(
            {
                "sample_id": when(~is_invalid, sample_id),
                self._ODD: when(is_invalid, sample_id),
            }
        )

    def _from_stored(
        self, stored_df: DataFrame, with_history: bool = False
    ) -> DataFrame:
        sample_id_expr = f"coalesce(sample_id, {self._ODD}) AS sample_id"
        profiles_df = stored_df.selectExpr(
            "client_id", sample_id_expr, f"* EXCEPT (client_id, sample_id, {self._ODD})"
        )
        return profiles_df if with_history else profiles_df.drop(HISTORY)
