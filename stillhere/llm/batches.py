"""Run Python over Arrow batches in bounded memory, and share models and caches between a worker's tasks."""

from __future__ import annotations

import ctypes
import pickle
import sys
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text is processed in slices of about this size to keep intermediate arrays small.
SLICE_BYTES = 2**19

# One array or list per result column.
Columns = Sequence[Any]


def normalize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``compute`` to slices of ``input_col``.

    Only ``input_col`` is serialized to Python, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_freed_memory()
        for values in batches:
            for row_slice in _split_by_size(
                values.flatten() if isinstance(values, pa.StructArray) else [values]
            ):
                yield _batch(compute(values[row_slice]), arrow_schema).to_struct_array()

    # Marked non-deterministic only to stop a downstream filter on a result column from re-evaluating the UDF.
    compute_udf = arrow_udf(process_partition, spark_schema).asNondeterministic()
    struct_name = temp_column_name()
    return _flatten_struct(
        df.withColumn(struct_name, compute_udf(input_col)),
        struct_name,
        spark_schema.names,
    )


def left_join_results(df: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of ``results`` (at most one row per key) onto ``df``. Unmatched rows get nulls.

    ``keys`` maps each join key column in ``results`` to the expression over ``df`` that it must equal.
    """
    names = [name for name in results.columns if name not in keys]
    struct_name = temp_column_name()
    aliases = {name: f"{struct_name}_{name}" for name in keys}
    left = df.withColumns({aliases[name]: expr for name, expr in keys.items()})
    right = results.select(
        *(col(name).alias(aliases[name]) for name in keys),
        struct(*names).alias(struct_name),
    )
    return _flatten_struct(
        left.join(right, list(aliases.values()), "left").drop(*aliases.values()),
        struct_name,
        names,
    )


def map_slices(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to each slice of ``df`` and return the resulting rows."""
    return map_partitions(df, lambda batches: map(compute, batches), schema)


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to an ordered iterator over each partition's slices and return the rows it yields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_freed_memory()
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _split_by_size(batch.columns)
        )
        for columns in compute(slices):
            yield _batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``key`` so that no group spans batches. Group sizes must be bounded."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        elif buffer and buffer[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def rows_to_columns(rows: Sequence[Sequence], n_columns: int) -> Columns:
    """Transpose ``rows`` into ``n_columns`` columns."""
    return list(zip(*rows, strict=True)) or [[]] * n_columns


def shared(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each worker loads it once, so its caches persist across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(value)))


class GenerationalCache:
    """Cache up to ``capacity`` results of ``compute``, which takes a list of keys and returns one value per key.

    Accessed keys move to the young generation. When it fills up, it replaces the old generation, which is evicted.
    """

    _LONGEST_KEY = 64

    def __init__(self, compute: Callable[[list], Iterable], capacity: int) -> None:
        self._compute = compute
        self._capacity = capacity
        self._young: dict[Hashable, Any] = {}
        self._old: dict[Hashable, Any] = {}

    def __call__(self, keys: Sequence) -> list:
        young, old = self._young, self._old
        updates = {key: old.get(key) for key in keys if key not in young}
        if misses := [key for key, value in updates.items() if value is None]:
            updates.update(zip(misses, self._compute(misses), strict=True))
        young.update(updates)
        values = [young[key] for key in keys]
        for key in misses:
            if len(key) > self._LONGEST_KEY:
                del young[key]
        if 2 * len(young) > self._capacity:
            self._young, self._old = {}, young
        return values


class _CloudpickleWrapper:
    """Unpickles to the wrapped object, whose classes are serialized with cloudpickle as they are for a task."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across stages and would otherwise retain each stage's peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _flatten_struct(df: DataFrame, struct_name: str, names: Sequence[str]) -> DataFrame:
    return df.withColumns({name: col(struct_name)[name] for name in names}).drop(
        struct_name
    )


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _split_by_size(columns: Sequence[pa.Array]) -> list[slice]:
    """Return consecutive row slices of about ``SLICE_BYTES`` of text each. Oversized rows are not split."""
    lengths = np.zeros(len(columns[0]), np.int64)
    for values in columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            lengths += pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((lengths.cumsum() - lengths) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(lengths)])]
