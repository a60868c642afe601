"""Helpers to build small tables and to compare results."""

import itertools
import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stillhere.sources import files
from stillhere.sources.activity import LakeSource

PATTERN_SCHEMA = "recency int, frequency bigint, n int"
DEFAULT_DIMENSIONS = {
    "app_name": "Desktop",
    "channel": "release",
    "locale": "en-US",
    "normalized_channel": "release",
    "os": "Linux",
    "normalized_os_version": "6.1",
    "country": "IN",
}
_DIMENSION_FIELDS = [(name, pa.string()) for name in DEFAULT_DIMENSIONS]
LAKE = pa.schema(
    [(name, pa.string()) for name in ("client_id", "sample_id", "submission_date_s3")]
    + _DIMENSION_FIELDS
)
WAREHOUSE_SCHEMA = pa.schema(
    [
        LAKE[0],
        ("sample_id", pa.int64()),
        ("submission_date", pa.date32()),
        *_DIMENSION_FIELDS,
    ]
)
DELIVERY_SCHEMA = pa.schema(
    [("delivery_id", pa.int64()), ("received_at", pa.timestamp("us")), *LAKE]
)


def june(day: int) -> date:
    """Return the given day of June 2024. Out-of-range days roll over: 0 is May 31 and 31 is July 1."""
    return date(2024, 5, 31) + timedelta(day)


def make_lake_row(client_id, day, sample_id="1", **overrides) -> dict:
    date_str = day.isoformat().replace("-", "") if isinstance(day, date) else day
    return {
        "client_id": client_id,
        "sample_id": sample_id,
        "submission_date_s3": date_str,
        **DEFAULT_DIMENSIONS,
        **overrides,
    }


def make_warehouse_row(client_id, day, sample_id=1, **overrides) -> dict:
    return {
        "client_id": client_id,
        "sample_id": sample_id,
        "submission_date": day,
        **DEFAULT_DIMENSIONS,
        **overrides,
    }


def write_rows(path: Path, rows, schema=LAKE) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def make_lake_source(folder: Path, rows) -> LakeSource:
    return LakeSource(write_rows(folder / "lake.parquet", rows))


def list_subdirectories(folder) -> list[str]:
    return sorted(path.name for path in Path(folder).glob("*") if path.is_dir())


def get_parquet_mtimes(folder) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, to detect which files a job changed."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(data_dir, sql).columns)))


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark configs. They are unset on exit, so only use this for configs left at their defaults."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def physical_plan(frame) -> str:
    with settings(frame.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return frame._jdf.queryExecution().executedPlan().toString()


def count_rows_written(spark, job_group: str) -> tuple[int, int]:
    """Return the total output records and shuffle write records for a job group."""
    stages = get_stage_metrics(spark, job_group)
    return sum(stage.outputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def get_stage_metrics(spark, job_group: str) -> list:
    """Return the metrics for each executed stage in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = set()
    for job_id in tracker.getJobIdsForGroup(job_group):
        # In a long session Spark evicts skipped stages immediately. The retained stages must cover every completed task.
        retained_stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        tasks_per_stage = {
            stage.stageId: stage.numCompletedTasks
            for stage in retained_stages
            if stage.numCompletedTasks
        }
        assert (
            sum(tasks_per_stage.values())
            >= context.statusStore().job(job_id).numCompletedTasks()
        )
        stage_ids.update(tasks_per_stage)
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


class Stop(Exception):
    """Raised to simulate the application being killed."""


def inject_failure(target_class: type, method_name: str, after_call: bool = False):
    """Return a patch that raises ``Stop`` before the method runs, or right after it if ``after_call`` is set."""
    original = getattr(target_class, method_name)

    def fail(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise Stop

    return patch.object(target_class, method_name, fail)


def inject_failure_after_renames(count: int):
    """Return a patch that allows ``count`` directory renames and raises ``Stop`` on the next one."""
    original = files.rename
    call_counter = itertools.count()

    def rename(*args):
        if next(call_counter) == count:
            raise Stop
        original(*args)

    return patch.object(files, "rename", rename)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats use a relative tolerance of 1e-9."""
    expected_fields = [(field.name, field.type) for field in expected.schema]
    assert [(field.name, field.type) for field in actual.schema] == expected_fields
    float_cols = [
        name for name, dtype in expected_fields if pa.types.is_floating(dtype)
    ]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_cols:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        ), name
        actual_values, expected_values = (
            table[name].drop_null().to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-9,
            atol=1e-300,
            equal_nan=False,
            err_msg=name,
        )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of rows match, ignoring row order. Floats use a relative tolerance."""
    actual, expected = (_sorted_rows(rows) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=sort_key
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-300)
    return a == b
