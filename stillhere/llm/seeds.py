"""Join word k-mers (seeds) across texts to find shared passages.

A seed starts at every word, so one row per seed would be too expensive. Instead, seeds are shuffled in compressed
packets from each slice of texts to their hash bucket, and sent back if they also occur in another text. Each slice
deduplicates its seeds before sending them. Repetitive text can also have a run of shared seeds at every word, so the
runs of each text are packed into one binary value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillhere.llm.arrays import (
    GOLDEN_RATIO_64,
    as_binary,
    as_lists,
    as_objects,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    ngram_hashes,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
)
from stillhere.llm.batches import Columns, map_partitions, rebatch_by_group
from stillhere.session import get_shuffle_partitions
from stillhere.sources.scratch import ScratchSpace

# A text's runs, packed as ``_RUN_DTYPE`` records. If Spark repartitions between passes, a text gets one row per pass.
RUNS_SCHEMA = "text_id long, runs binary"
_RUN_DTYPE = np.dtype(
    {
        "names": [
            "position",
            "source",
            "source_position",
            "length",
            "n_holders",
            "is_echo",
        ],
        "formats": [np.int32, np.int64, np.int32, np.int32, np.int64, bool],
    }
)

# Start positions of a text's ``n_seeds`` full-length k-mers, as ranges of ``counts`` words starting at ``positions``.
_SPANNING_KMERS_SCHEMA = (
    "text_id long, positions array<int>, counts array<int>, n_seeds long"
)

# Texts are encoded as four bytes per word.
WORD_CODE_DTYPE = np.uint32
ENCODED_TEXT_SCHEMA = "text_id long, codes binary, n_words long"

# A compressed integer table, shuffled by ``key``. It holds either the seeds of slice ``origin`` or their duplicates.
_PACKET_SCHEMA = "key long, origin long, is_repeats boolean, table binary"

# Each slice sends one packet to each bucket. Both are large to avoid tiny packets on a large corpus.
_BUCKET_SEEDS = 2**19
_SLICE_WORDS = 2**19

# The hash space is split across this many passes, so only a fraction of the seeds is on disk at a time.
_PASSES = 2


def flatten_codes(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word codes of a binary array and their row offsets."""
    data, offsets = flatten_bytes(codes)
    return data.view(WORD_CODE_DTYPE), offsets // np.dtype(WORD_CODE_DTYPE).itemsize


def filter_texts_by_id(
    encoded_df: DataFrame, ids_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Semi-join the texts with ``ids_df``, which is materialized first so Spark can broadcast it if it is small."""
    return encoded_df.join(scratch.save(ids_df), "text_id", "semi")


class EncodedTexts:
    """A slice of texts, each with a ``text_id`` and its word ``codes``."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._ids = batch["text_id"].to_numpy()
        self._codes, self._bounds = flatten_codes(batch["codes"])

    def seeds(self, length: int, part: int) -> Columns:
        """Return the hash, text ID and position of each ``length``-word k-mer in pass ``part``, sorted in that order."""
        hashes, starts = ngram_hashes(self._codes, length), self._starts(length)
        starts = starts[
            np.flatnonzero(hashes.astype(np.uint8)[starts] % _PASSES == part)
        ]
        seeds = hashes[starts].view(np.int64)
        order = _stable_argsort(seeds)
        return seeds[order], *(column[order] for column in self._located(starts))

    def seeds_at(self, positions: pa.Array, counts: pa.Array, length: int) -> Columns:
        """Return the hash, text ID and position of ``counts`` consecutive k-mers starting at each of ``positions``."""
        range_starts = positions.flatten().to_numpy() + np.repeat(
            self._bounds[:-1], positions.value_lengths().to_numpy()
        )
        starts = concat_ranges(range_starts, counts.flatten().to_numpy())
        return ngram_hashes(self._codes, length)[starts].view(np.int64), *self._located(
            starts
        )

    def _starts(self, length: int) -> np.ndarray:
        """Return the flat start index of every ``length``-word k-mer that fits within a single text."""
        return concat_ranges(
            self._bounds[:-1], np.maximum(np.diff(self._bounds) - length + 1, 0)
        )

    def _located(self, flat_indices: np.ndarray) -> Columns:
        counts = np.diff(np.searchsorted(flat_indices, self._bounds))
        positions = (flat_indices - np.repeat(self._bounds[:-1], counts)).astype(
            np.int32
        )
        return np.repeat(self._ids, counts), positions


def find_shared_runs(
    encoded_df: DataFrame, length: int, context: int, scratch: ScratchSpace
) -> DataFrame:
    """Return every occurrence of the ``length``-word seeds shared by multiple texts, as ``RUNS_SCHEMA`` rows.

    Seeds that are consecutive wherever they occur are merged into one run. A run is therefore identical in all
    ``n_holders`` texts that contain it, and is keyed by its first occurrence (``source``, ``source_position``).
    Dropping the runs flagged ``is_echo`` preserves every distinct sequence of ``context`` runs in a text, while
    removing nearly all other runs from periodic text.
    """
    spark = encoded_df.sparkSession
    n_words = encoded_df.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = max(
        n_words // (_PASSES * _BUCKET_SEEDS), 2 * get_shuffle_partitions(spark)
    )
    passes = [partial(_every_seed, length=length, part=part) for part in range(_PASSES)]
    return _shuffle_seeds(encoded_df, passes, n_buckets, length, context, scratch)


def find_full_length_runs(
    encoded_df: DataFrame,
    runs_df: DataFrame,
    length: int,
    full_length: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find shared runs of the ``full_length``-word k-mers whose ``length``-word seeds are all in ``runs_df``.

    No other k-mer can occur in a second text. K-mers contained in a single run are skipped: they occur exactly where
    that run does, and the run is already an anchor.
    """

    def find_partition_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "text_id"):
            yield _find_spanning_kmers(batch, length, full_length)

    spanning_df = scratch.save(
        map_partitions(
            runs_df.repartition("text_id").sortWithinPartitions("text_id"),
            find_partition_kmers,
            _SPANNING_KMERS_SCHEMA,
        )
    )
    n_seeds = spanning_df.agg(F.sum("n_seeds")).first()[0] or 0
    n_buckets = max(
        n_seeds // _BUCKET_SEEDS, get_shuffle_partitions(encoded_df.sparkSession)
    )
    texts_df = filter_texts_by_id(
        encoded_df, spanning_df.select("text_id"), scratch
    ).join(spanning_df, "text_id")
    return _shuffle_seeds(
        texts_df,
        [partial(_iter_spanning_seeds, length=full_length)],
        n_buckets,
        full_length,
        1,
        scratch,
    )


def unpack_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch of ``RUNS_SCHEMA`` rows into a text ID and a record per run."""
    data, offsets = flatten_bytes(batch["runs"])
    return np.repeat(
        batch["text_id"].to_numpy(), np.diff(offsets) // _RUN_DTYPE.itemsize
    ), data.view(_RUN_DTYPE)


def unpack_sorted_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs and sort them by position within each text. The batch must be sorted by text ID."""
    text_ids, runs = unpack_runs(batch)
    return text_ids, runs.take(
        ((run_start_mask(text_ids).cumsum() << 32) + runs["position"]).argsort(
            kind="stable"
        )
    )


def _shuffle_seeds(
    texts_df: DataFrame,
    passes: list[Callable],
    n_buckets: int,
    length: int,
    context: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Shuffle seeds by hash and return the runs of shared seeds as ``RUNS_SCHEMA`` rows.

    Each callable in ``passes`` yields a task's seeds to ``_emit_seed_packets``, one slice at a time.
    """
    with ScratchSpace(texts_df.sparkSession, "seeds") as response_scratch:
        response_dfs = []
        for slices in passes:
            packets = map_partitions(
                texts_df,
                partial(_emit_seed_packets, slices=slices, n_buckets=n_buckets),
                _PACKET_SCHEMA,
            )
            response_dfs.append(
                response_scratch.save(
                    _map_packet_groups(packets, _reduce_seed_packets, _PACKET_SCHEMA)
                )
            )
        build_runs = partial(_build_runs, length=length, context=context)
        return scratch.save(
            _map_packet_groups(
                reduce(DataFrame.union, response_dfs), build_runs, RUNS_SCHEMA
            )
        )


def _every_seed(
    batches: Iterator[pa.RecordBatch], length: int, part: int
) -> Iterator[tuple[int, Columns]]:
    """Yield each slice's ID (its first text ID) and its sorted seeds for pass ``part``."""
    for batch in _rebatch_by_words(
        batches, lambda batch: batch["n_words"].sum().as_py()
    ):
        yield batch["text_id"][0].as_py(), EncodedTexts(batch.sort_by("text_id")).seeds(
            length, part
        )


def _find_spanning_kmers(
    batch: pa.RecordBatch, length: int, full_length: int
) -> Columns:
    """Return the k-mers that span multiple runs with no seed missing, as ``_SPANNING_KMERS_SCHEMA`` columns."""
    text_ids, runs = unpack_sorted_runs(batch)
    starts = (run_start_mask(text_ids).cumsum() << 32) + runs["position"]
    last_seed_offset = full_length - length
    ends = starts + runs["length"] - length + 1
    chain_offsets = run_offsets(starts - lengths_to_offsets(ends - starts)[:-1])
    range_starts, range_ends = np.maximum(starts, ends - last_seed_offset), np.minimum(
        ends, ends[chain_offsets[1:] - 1][row_indices(chain_offsets)] - last_seed_offset
    )
    text_ids, range_starts, counts = (
        column[range_starts < range_ends]
        for column in (text_ids, range_starts, range_ends - range_starts)
    )
    span_offsets = run_offsets(range_starts - lengths_to_offsets(counts)[:-1])
    text_ids, positions, counts = (
        text_ids[span_offsets[:-1]],
        range_starts[span_offsets[:-1]] % 2**32,
        row_sums(counts, span_offsets),
    )
    offsets = run_offsets(text_ids)
    return (
        text_ids[offsets[:-1]],
        as_lists(positions, offsets),
        as_lists(counts, offsets),
        row_sums(counts, offsets),
    )


def _iter_spanning_seeds(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[int, Columns]]:
    """Yield slices like ``_every_seed``, for texts with the ``_SPANNING_KMERS_SCHEMA`` columns.

    These seeds are sparse, so slices are sized by seed count rather than by text length.
    """
    seed_columns = (
        EncodedTexts(batch).seeds_at(batch["positions"], batch["counts"], length)
        for batch in batches
    )
    for batch in _rebatch_by_words(
        (
            pa.record_batch(list(columns), ["seed", "text_id", "position"])
            for columns in seed_columns
        ),
        len,
    ):
        seeds, text_ids, positions = map(np.asarray, batch.columns)
        order = text_ids.argsort(kind="stable")
        order = order[_stable_argsort(seeds[order])]
        yield int(text_ids[0]), (seeds[order], text_ids[order], positions[order])


def _emit_seed_packets(
    batches: Iterator[pa.RecordBatch], slices: Callable, n_buckets: int
) -> Iterator[Columns]:
    """Deduplicate each slice's seeds and emit separate packets for first occurrences and duplicates.

    A first occurrence carries the seed's text count within the slice and a checksum of its duplicates' positions.
    """
    for origin, (seeds, text_ids, positions) in slices(batches):
        if not len(seeds):
            continue
        is_first = run_start_mask(seeds)
        first_indices = np.flatnonzero(is_first)
        duplicate_indices = np.flatnonzero(~is_first)
        duplicate_groups = duplicate_indices - np.arange(len(duplicate_indices)) - 1
        n_texts = np.ones(len(first_indices), np.uint32)
        checksums = np.zeros(len(first_indices), np.uint32)
        np.add.at(
            n_texts,
            duplicate_groups,
            (text_ids[duplicate_indices] != text_ids[duplicate_indices - 1]).astype(
                np.uint32
            ),
        )
        np.add.at(
            checksums,
            duplicate_groups,
            _position_hashes(text_ids[duplicate_indices], positions[duplicate_indices]),
        )
        buckets = (((seeds[first_indices] >> 32) + 2**31) * n_buckets) >> 32
        yield _serialize_packets(
            buckets,
            origin,
            False,
            [
                text_ids[first_indices],
                positions[first_indices],
                seeds[first_indices],
                n_texts,
                checksums,
            ],
        )
        # Duplicates bypass the hash buckets by using a separate shuffle key.
        original_indices = first_indices[duplicate_groups]
        columns = [
            text_ids[duplicate_indices],
            positions[duplicate_indices],
            text_ids[original_indices],
            positions[original_indices],
        ]
        yield _serialize_packets(
            np.full(len(duplicate_indices), ~origin), origin, True, columns
        )


def _rebatch_by_words(
    batches: Iterator[pa.RecordBatch], count_words: Callable
) -> Iterator[pa.RecordBatch]:
    """Combine batches into slices of about ``_SLICE_WORDS`` words."""
    buffered, n_words = [], 0
    for batch in batches:
        buffered.append(batch)
        n_words += count_words(batch)
        if n_words >= _SLICE_WORDS:
            yield pa.concat_batches(buffered)
            buffered, n_words = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Presorting with indices packed into the low bits does most of the work much faster."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[hashes[order].argsort(kind="stable")]


def _reduce_seed_packets(packets: pa.RecordBatch) -> Iterator[Columns]:
    """Aggregate a bucket and send each shared seed's first occurrence, text count and checksum back to its slices."""
    if packets["is_repeats"][0].as_py():
        yield packets["origin"], *packets.columns[1:]
        return
    table, row_counts = _deserialize_packets(packets, 5)
    order = _stable_argsort(table[2])
    is_first = run_start_mask(table[2][order])
    order = order[~(is_first & np.roll(is_first, -1)) | (table[3] > 1)[order]]
    if not len(order):
        return
    order = order[np.lexsort((table[0, order], table[2, order]))]
    text_ids, positions, seeds, n_texts, checksums = table[:, order]
    first_indices = np.flatnonzero(run_start_mask(seeds))
    checksums = np.add.reduceat(
        checksums + _position_hashes(text_ids, positions), first_indices
    ).astype(np.uint32)
    aggregates = np.array(
        [
            text_ids[first_indices],
            positions[first_indices],
            np.add.reduceat(n_texts, first_indices),
            checksums,
        ]
    )
    responses = np.vstack(
        [text_ids, positions, aggregates[:, run_start_mask(seeds).cumsum() - 1]]
    )
    input_order = order.argsort()
    yield _serialize_packets(
        np.repeat(packets["origin"].to_numpy(), row_counts)[order[input_order]],
        None,
        False,
        responses[:, input_order],
    )


def _build_runs(
    packets: pa.RecordBatch, length: int, context: int
) -> Iterator[Columns]:
    """Join a slice's bucket responses to its duplicate seeds, then merge all occurrences into runs."""
    is_repeats = packets["is_repeats"].to_numpy(zero_copy_only=False)
    if is_repeats.all():
        return
    (table, _), (duplicates, _) = _deserialize_packets(
        packets.filter(~is_repeats), 6
    ), _deserialize_packets(packets.filter(is_repeats), 4)
    unique_ids = np.union1d(table[0], duplicates[2])
    response_keys, duplicate_keys = (
        (unique_ids.searchsorted(text_ids) << 32) + positions
        for text_ids, positions in (table[:2], duplicates[2:])
    )
    order = response_keys.argsort()
    match_indices = order[
        response_keys[order].searchsorted(duplicate_keys, "right") - 1
    ]
    table = np.hstack(
        [
            table,
            np.vstack([duplicates[:2], table[2:, match_indices]])[
                :, response_keys[match_indices] == duplicate_keys
            ],
        ]
    )
    text_ids, positions, source, source_positions, n_texts, checksums = table[
        :, np.lexsort(table[1::-1])
    ]
    is_run_start = run_start_mask(
        text_ids,
        source,
        source_positions - positions,
        positions - np.arange(len(text_ids)),
        n_texts,
    )
    is_run_start[1:] |= checksums[1:] != checksums[:-1].astype(
        np.uint32
    ) * GOLDEN_RATIO_64.astype(np.uint32)
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(text_ids)) + length - 1
    locations = (
        text_ids[run_starts],
        positions[run_starts],
        source[run_starts],
        source_positions[run_starts],
    )
    runs = np.rec.fromarrays(
        [
            *locations[1:],
            lengths,
            n_texts[run_starts],
            _repeated_run_mask(*locations, context),
        ],
        _RUN_DTYPE,
    )
    offsets = run_offsets(locations[0])
    yield locations[0][offsets[:-1]], as_binary(
        runs.view(np.uint8), offsets * _RUN_DTYPE.itemsize
    )


def _repeated_run_mask(
    text_ids: np.ndarray,
    positions: np.ndarray,
    source: np.ndarray,
    source_positions: np.ndarray,
    context: int,
) -> np.ndarray:
    """Flag runs for which every enclosing sequence of ``context`` runs occurred earlier in the same text."""
    run_hashes = np.zeros(len(text_ids), np.uint64)
    for column in (
        text_ids,
        np.where(run_start_mask(text_ids), 0, np.diff(positions, prepend=0)),
        source,
        source_positions,
    ):
        run_hashes = mix64(run_hashes + column.astype(np.uint64))
    # Padding makes the last text's trailing sequences unique. For every other text, the next text does that.
    _, first_indices = np.unique(
        ngram_hashes(np.pad(run_hashes, (0, context - 1)), context), return_index=True
    )
    keep_until = np.zeros(len(text_ids), np.int64)
    keep_until[first_indices] = first_indices + context
    return np.maximum.accumulate(keep_until) <= np.arange(len(text_ids))


def _position_hashes(text_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (text ID, position). Advancing one word multiplies a hash, and so any sum of hashes, by a constant."""
    return (
        mix64(text_ids.astype(np.uint64)).astype(np.uint32) | 1
    ) * GOLDEN_RATIO_64.astype(np.uint32) ** np.uint32(positions)


def _map_packet_groups(
    packets: DataFrame,
    group_fn: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Group packets by key and apply ``group_fn`` to each group."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "key"):
            for start, end in pairwise(run_offsets(batch["key"].to_numpy()).tolist()):
                yield from group_fn(batch[start:end])

    return map_partitions(
        packets.repartition("key").sortWithinPartitions("key"), apply_to_groups, schema
    )


def _serialize_packets(
    keys: np.ndarray, origin: int | None, is_repeats: bool, columns: Columns
) -> Columns:
    """Build one ``_PACKET_SCHEMA`` row per run of equal keys. Columns are split into byte planes to compress better."""
    offsets = run_offsets(keys)
    compressor = zstandard.ZstdCompressor(level=1)
    planes = np.zeros((len(columns), 8, len(keys)), np.uint8)
    for column_planes, column in zip(
        planes, map(np.ascontiguousarray, columns), strict=True
    ):
        for byte_index in np.flatnonzero(
            np.bitwise_or.reduce(column, keepdims=True).view(np.uint8)
        ):
            column_planes[byte_index] = column.view(np.uint8)[
                byte_index :: column.itemsize
            ]
    planes = planes.reshape(8 * len(columns), len(keys))
    payloads = [
        compressor.compress(planes[:, start:end].copy())
        for start, end in pairwise(offsets.tolist())
    ]
    return (
        keys[offsets[:-1]],
        [origin] * len(payloads),
        [is_repeats] * len(payloads),
        payloads,
    )


def _deserialize_packets(
    packets: pa.RecordBatch, n_columns: int
) -> tuple[np.ndarray, list[int]]:
    """Return the concatenated columns of all packets and the row count of each packet."""
    decompress = zstandard.ZstdDecompressor().decompress
    n_planes = 8 * n_columns
    chunks = [
        np.frombuffer(decompress(payload), np.uint8).reshape(n_planes, -1)
        for payload in as_objects(packets["table"])
    ]
    planes = np.hstack([np.empty((n_planes, 0), np.uint8), *chunks])
    columns = np.zeros((n_columns, planes.shape[1]), np.int64)
    for plane in np.flatnonzero(planes.max(axis=1, initial=0)):
        columns[plane // 8].view(np.uint8)[plane % 8 :: 8] = planes[plane]
    return columns, [chunk.shape[1] for chunk in chunks]
