"""Count tokens map-side using a broadcast table of frequent pre-tokens and a per-worker cache.

Individual pre-token occurrences are never shuffled or joined. To find frequent pre-tokens, each task aggregates its
texts into one fixed-size summary, and the summaries are merged by tree reduction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from stillhere.llm.arrays import as_objects, flatten_bytes, mix64, row_sums
from stillhere.llm.batches import (
    Columns,
    GenerationalCache,
    map_partitions,
    shared,
    normalize_text,
    with_computed_columns,
)
from stillhere.llm.piece_model import PieceModel

_SUMMARY_SCHEMA = "pre_tokens array<binary>, counts array<long>"
_SUMMARIES_PER_MERGE = 16


def count_tokens(
    docs: DataFrame, model_path: str, table_size: int = 2**17, cache_size: int = 2**19
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (SentencePiece token count) to ``docs``.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Both counts are 0 for null
    and empty texts. ``table_size`` limits the broadcast table's entries (under 70 bytes each), and ``cache_size``
    limits each worker's cache entries. Neither affects the counts. Rows are processed independently, so ids may be
    null or duplicated.
    """
    model = PieceModel(model_path)
    frequent_pre_tokens = find_frequent_pre_tokens(docs, model, table_size)
    counter = shared(
        docs.sparkSession, TokenCounter(model, frequent_pre_tokens, cache_size)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return pc.binary_length(texts), counter.value.count(texts)

    return with_computed_columns(
        docs, normalize_text(), count_batch, "n_bytes long, n_tokens long"
    )


def find_frequent_pre_tokens(docs: DataFrame, model: PieceModel, size: int) -> pa.Array:
    """Return up to ``size`` pre-tokens, including all whose relative frequency in the corpus exceeds ``1 / size``."""
    broadcast = shared(docs.sparkSession, model)

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenized_batches = (
            broadcast.value.pre_tokens(batch["text"]) for batch in batches
        )
        yield _build_misra_gries_summary(
            (
                (pre_tokens.distinct, np.bincount(pre_tokens.ids))
                for pre_tokens in tokenized_batches
            ),
            size,
        )

    summaries = map_partitions(
        docs.select(normalize_text().alias("text")),
        summarise_partition,
        _SUMMARY_SCHEMA,
    )
    n_summaries = summaries.rdd.getNumPartitions()
    while n_summaries > 1:
        n_summaries = -(-n_summaries // _SUMMARIES_PER_MERGE)
        summaries = map_partitions(
            summaries.repartition(n_summaries),
            partial(_merge, size=size),
            _SUMMARY_SCHEMA,
        )
    return pc.list_flatten(summaries.toArrow()["pre_tokens"]).combine_chunks()


class TokenCountTable:
    """An open-addressing hash table mapping short pre-tokens to token counts, using 17 bytes per slot.

    Each key is the pre-token itself, padded to 15 bytes and followed by its length, so lookups have no false positives.
    """

    LONGEST = 15

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray) -> None:
        n_slots = 1 << (2 * len(pre_tokens) - 1).bit_length()
        self._keys = np.zeros((n_slots, 2), np.uint64)
        self._lengths = np.zeros(n_slots, np.uint8)
        rows, keys, slots = self._locate(pre_tokens)
        while len(rows):
            _, first_idx = np.unique(slots, return_index=True)
            insert_idx = first_idx[self._lengths[slots[first_idx]] == 0]
            self._keys[slots[insert_idx]], self._lengths[slots[insert_idx]] = (
                keys[insert_idx],
                token_counts[rows[insert_idx]],
            )
            rows, keys, slots = (
                np.delete(values, insert_idx, 0)
                for values in (rows, keys, (slots + 1) % n_slots)
            )

    def get(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        token_counts = np.zeros(len(pre_tokens), np.int64)
        rows, keys, slots = self._locate(pre_tokens)
        while len(rows):
            stored_counts = self._lengths[slots]
            is_hit = (self._keys[slots] == keys).all(axis=1)
            token_counts[rows[is_hit]] = stored_counts[is_hit]
            needs_probe = ~is_hit & (stored_counts > 0)
            rows = rows[needs_probe]
            keys = keys[needs_probe]
            slots = (slots[needs_probe] + 1) % len(self._lengths)
        return token_counts

    def _locate(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, keys and initial probe slots of the pre-tokens short enough for the table."""
        data, offsets = flatten_bytes(pre_tokens)
        sizes = np.diff(offsets)
        rows = np.flatnonzero(sizes <= self.LONGEST)
        padded = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, 16)), 16)[
            offsets[rows]
        ]
        padded *= np.arange(16) < sizes[rows, None]
        padded[:, -1] = sizes[rows]
        keys = padded.view(np.uint64)
        return (
            rows,
            keys,
            (mix64(mix64(keys[:, 0]) + keys[:, 1]) % len(self._lengths)).astype(
                np.int64
            ),
        )


class TokenCounter:
    """Count tokens per pre-token using the lookup table, then the worker's cache, then SentencePiece as a fallback."""

    def __init__(
        self, model: PieceModel, frequent_pre_tokens: pa.Array, cache_size: int
    ) -> None:
        self._model = model
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=model.without_leading_space()
        )
        self._table = TokenCountTable(
            frequent_pre_tokens,
            np.array(self._encoded_lengths(as_objects(frequent_pre_tokens)), np.int64),
        )
        self._cache = GenerationalCache(self._encoded_lengths, cache_size)

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens = self._model.pre_tokens(texts)
        token_counts = self._table.get(pre_tokens.distinct)
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = self._cache(as_objects(pre_tokens.distinct.take(misses)))
        return row_sums(token_counts[pre_tokens.ids], pre_tokens.bounds)

    def _encoded_lengths(self, pre_tokens: list[bytes]) -> list[int]:
        return (
            list(map(len, self._processor.encode(pre_tokens, num_threads=1)))
            if pre_tokens
            else []
        )


def _merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Columns]:
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    yield _build_misra_gries_summary(
        ((pre_tokens.values, counts.values.to_numpy()) for pre_tokens, counts in rows),
        size,
    )


def _build_misra_gries_summary(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], size: int
) -> Columns:
    """Build a single-row Misra-Gries summary of pre-token counts, excluding pre-tokens too long for the table."""
    pre_tokens, counts = pa.array([], pa.large_binary()), np.zeros(0, np.int64)
    for new_pre_tokens, new_counts in partial_counts:
        fits_table = (
            pc.binary_length(new_pre_tokens).to_numpy() <= TokenCountTable.LONGEST
        )
        encoded = pa.concat_arrays(
            [pre_tokens, new_pre_tokens.filter(fits_table).cast(pa.large_binary())]
        ).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.append(counts, new_counts[fits_table])
        ).astype(np.int64)
        if len(counts) > size:
            counts -= np.partition(counts, -size - 1)[-size - 1]
        pre_tokens, counts = encoded.dictionary.filter(counts > 0), counts[counts > 0]
    return [
        pa.ListArray.from_arrays([0, len(counts)], values)
        for values in (pre_tokens, counts)
    ]
