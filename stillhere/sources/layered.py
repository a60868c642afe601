"""A merge-on-read table that stores each batch as a small Parquet layer, so update cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lag, lit

from stillhere.functions.terms import quoted
from stillhere.sources import files

# Batch id column that a ``MergeFunction`` uses to order rows from different batches.
BATCH = "_batch"

# Merges rows from multiple batches into one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

_LAYERS_PER_COMPACTION = 8
_SCHEMA_FILE = "_SCHEMA"


def keep_latest_per_key(keys: Sequence[str]) -> MergeFunction:
    """Return the ``MergeFunction`` for upserts. Keys are unique within a layer, so window partitions stay small."""

    def deduplicate(df: DataFrame) -> DataFrame:
        # Use lag because rank would add a pre-shuffle sort of each layer, which has no duplicate keys to drop.
        newer_batch_id = lag(BATCH).over(
            Window.partitionBy(*map(quoted, keys)).orderBy(desc(BATCH))
        )
        return (
            df.withColumn(BATCH, newer_batch_id).where(f"{BATCH} IS NULL").drop(BATCH)
        )

    return deduplicate


class _Layer(NamedTuple):
    """A directory holding batches ``first`` through ``last``. Rewriting the same range increments ``revision``."""

    first: int
    last: int
    revision: int


class LayeredTable:
    """A table of numbered batches that ``merge_fn`` merges on read. Concurrent writers are not supported.

    Tiered compaction merges every eight layers of a tier into one, so write amplification is logarithmic and readers
    open few directories. Readers ignore uncommitted layers. One batch after compaction, a writer deletes the
    superseded layers it created; ``superseded`` lists those left by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFunction,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._combine = merge_fn
        self._partition = partition_by
        self._own = files.ManagedFolders(spark)

    def exists(self) -> bool:
        return bool(self._live())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the merged rows. ``key_filter`` may drop entire keys before the merge to reduce the shuffle."""
        if not (layers := self._live()):
            raise FileNotFoundError(f"{self.path} holds no finished batch")
        return self._combined(layers, key_filter)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of the latest batch, identified by ``batch_id``."""
        return self._combined(
            [layer for layer in self._live() if layer.first == layer.last == batch_id]
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch with one row per key. ``batch_id`` defaults to the next in sequence.

        Streaming queries pass their own batch id. A replayed batch is written to the noop sink, which lets Spark
        commit its streaming state without changing the table.
        """
        layers = self._live()
        next_batch_id = layers[0].last + 1 if layers else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id < next_batch_id:
            df.write.format("noop").mode("append").save()
            return
        self._write(df, batch_id, batch_id)
        self._own.remove_all_but(*map(self._folder, self._live()))
        compaction_span = 1
        while batch_id and batch_id % (compaction_span * _LAYERS_PER_COMPACTION) == 0:
            compaction_span *= _LAYERS_PER_COMPACTION
        if (
            len(
                layers_to_compact := [
                    layer
                    for layer in layers
                    if layer.first >= batch_id - compaction_span
                ]
            )
            > 1
        ):
            self._write(
                self._combined(layers_to_compact),
                layers_to_compact[-1].first,
                layers_to_compact[0].last,
            )

    def replace(self, df: DataFrame) -> None:
        """Replace all existing batches with ``df``, which may be derived from them."""
        layers = self._live()
        self._write(df, layers[-1].first, layers[0].last)

    def superseded(self) -> list[str]:
        """List obsolete layer directories, which a retention policy can delete while no writer is active."""
        return sorted(map(self._folder, set(self._stored()) - set(self._live())))

    def _combined(
        self, layers: Sequence[_Layer], key_filter: Callable = lambda df: df
    ) -> DataFrame:
        layer_dfs = []
        for layer in layers:
            schema = files.read_text(self.spark, self._schema_file(layer))
            layer_df = self.spark.read.schema(schema).parquet(self._folder(layer))
            layer_dfs.append(layer_df.withColumn(BATCH, lit(layer.last)))
        df = key_filter(reduce(DataFrame.unionByName, layer_dfs))
        return self._combine(df) if len(layers) > 1 else df.drop(BATCH)

    def _write(self, df: DataFrame, first_batch_id: int, last_batch_id: int) -> None:
        revisions = (
            layer.revision
            for layer in self._stored()
            if layer[:2] == (first_batch_id, last_batch_id)
        )
        layer = _Layer(first_batch_id, last_batch_id, max(revisions, default=-1) + 1)
        output_df = df.hint("rebalance", self._partition) if self._partition else df
        output_df.write.parquet(
            self._own.claim(self._folder(layer)), partitionBy=self._partition
        )
        files.write_text(
            self.spark, self._schema_file(layer), df.schema.toNullable().toDDL()
        )

    def _stored(self) -> list[_Layer]:
        return [
            _Layer(*map(int, name.split("_")))
            for name in files.list_partition_values(self.spark, self.path, "batches")
        ]

    def _live(self) -> list[_Layer]:
        """Return the minimal set of committed layers that covers each batch exactly once, newest first."""
        live_layers: list[_Layer] = []
        for layer in sorted(
            self._stored(),
            key=lambda layer: (-layer.last, layer.first, -layer.revision),
        ):
            if (not live_layers or layer.last < live_layers[-1].first) and files.exists(
                self.spark, self._schema_file(layer)
            ):
                live_layers.append(layer)
        return live_layers

    def _folder(self, layer: _Layer) -> str:
        return files.child(self.path, "batches=" + "_".join(map(str, layer)))

    def _schema_file(self, layer: _Layer) -> str:
        """Return the path of the layer's schema file, which is written last and doubles as the commit marker."""
        return files.child(self._folder(layer), _SCHEMA_FILE)
