"""Find match candidates beyond the first text containing a seed, which may have only a fragment of the passage."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, row_number

from stillhere.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    run_offsets,
)
from stillhere.llm.batches import Columns, map_slices, map_partitions, rebatch_by_group
from stillhere.llm.seeds import unpack_sorted_runs, unpack_runs
from stillhere.sources.scratch import ScratchSpace

# A 256-bit hashed bitset of the runs near a run. Collisions can only cause false-positive candidates.
_NEARBY_COLUMNS = [f"around{i}" for i in range(4)]
_NEARBY_SCHEMA = ", ".join(f"{column} long" for column in _NEARBY_COLUMNS)

# A run's bit in ``anywhere``, a 64-bit bitset of all the unresolved runs in a candidate text.
_SEED_BIT_EXPR = "shiftleft(1L, int(xxhash64(source, source_position) & 63))"

_SEED_KEY = ["source", "source_position"]
_RUN_COLUMNS = ["text_id", "position", "length", "n_holders", *_SEED_KEY]
_RUN_POSITION_SCHEMA = (
    "text_id long, position int, length int, source long, source_position int"
)
_UNRESOLVED_SCHEMA = f"""text_id long, position int, length int, n_holders long, source long, source_position int, n_tried long,
    aligned_to int, n_needed int, {_NEARBY_SCHEMA}"""
_OCCURRENCES_SCHEMA = f"source long, source_position int, holder long, places array<int>, anywhere long, {_NEARBY_SCHEMA}"

# Candidates are ranked within ID ranges of this size to avoid skew: no task gets all candidates of a frequent run.
_RANK_IDS = 2**16


@dataclass(frozen=True)
class CandidateSpans:
    """Finds spans of ``min_words`` words whose fragments occur in earlier texts.

    A span is unresolved (open) while at least ``min_shared`` of its words are covered by seeds from earlier texts, some
    of those words are outside every passage, and no single alignment covers them all. Each text containing a run is a
    candidate (``holder``) for it. A frequent line is resolved by its first candidate, since the others could not add a
    seed. For the same reason, a candidate is checked only if it may have enough seeds for an unresolved span.
    """

    seed_words: int
    min_words: int
    min_shared: int

    def open_runs(self, runs_df: DataFrame, alignments_df: DataFrame) -> DataFrame:
        """Return one row per shared run in an unresolved span, for texts that still have candidates to check.

        Only the candidates of probe runs need checking, because the other runs cannot form an unresolved span on their
        own. A run is a probe if ``n_needed`` is nonzero, and a candidate must contain that many of its nearby runs.
        """

        def find_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in rebatch_by_group(batches, "text_id"):
                text_ids, runs = unpack_sorted_runs(batch)
                table = np.array(
                    [
                        text_ids,
                        *(runs[name] for name in _RUN_COLUMNS[1:]),
                        np.zeros_like(text_ids),
                    ]
                )
                alignments = np.pad(
                    np.array(batch.columns[:3], np.int64), [(0, len(table) - 3), (0, 0)]
                )
                table = np.hstack(
                    [
                        table[:, text_ids != runs["source"]],
                        alignments[:, alignments[2] > 0],
                    ]
                )
                yield from self._open_runs(table[:, table[0].argsort(kind="stable")])

        combined_df = runs_df.selectExpr(
            "text_id", "0 AS position", "0 AS length", "runs"
        )
        combined_df = combined_df.union(
            alignments_df.selectExpr("text_id", "start", "end - start", "binary('')")
        )
        return map_partitions(
            _partition_by_text(combined_df), find_unresolved, _UNRESOLVED_SCHEMA
        )

    def still_open(
        self, unresolved_df: DataFrame, alignments_df: DataFrame, n_tried: int
    ) -> DataFrame:
        """Return the runs that remain unresolved after checking each probe's first ``n_tried`` candidates.

        Probes are reselected on each call, so a frequent run is skipped as soon as an alignment covers it.
        """

        def find_unresolved(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in rebatch_by_group(batches, "text_id"):
                yield from self._open_runs(np.array(batch.columns, np.int64))

        runs_df = unresolved_df.selectExpr(
            *_RUN_COLUMNS, f"if(n_needed > 0, {n_tried}, n_tried) AS n_tried"
        )
        # Encode each alignment as a run with ``n_holders`` set to 0.
        combined_df = runs_df.union(
            alignments_df.selectExpr(
                "text_id", "start", "end - start", "0", "0", "0", "0"
            )
        )
        return map_partitions(
            _partition_by_text(combined_df), find_unresolved, _UNRESOLVED_SCHEMA
        )

    def ranked_holders(
        self, runs_df: DataFrame, unresolved_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Rank the candidates of each unresolved run by text ID.

        Each row has the candidate (``holder``), the run's positions in it (``places``), a bitset of nearby runs and a
        zero-based ``rank``.
        """

        def drop_repeated_runs(batch: pa.RecordBatch) -> Columns:
            text_ids, runs = unpack_runs(batch)
            columns = text_ids, *(
                runs[name] for name in ("position", "length", *_SEED_KEY)
            )
            return [column[~runs["is_echo"]] for column in columns]

        def aggregate_occurrences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for batch in rebatch_by_group(batches, "text_id"):
                yield self._held(np.array(batch.columns, np.int64))

        run_keys_df = scratch.save(unresolved_df.select(*_SEED_KEY).distinct())
        matched_runs_df = map_slices(
            runs_df, drop_repeated_runs, _RUN_POSITION_SCHEMA
        ).join(run_keys_df, _SEED_KEY)
        matched_runs_df = _partition_by_text(matched_runs_df).selectExpr(
            "text_id", "position", "length", f"{_SEED_BIT_EXPR} AS bit", *_SEED_KEY
        )
        occurrences_df = map_partitions(
            matched_runs_df, aggregate_occurrences, _OCCURRENCES_SCHEMA
        )
        candidates_df = scratch.save(occurrences_df).withColumn(
            "ids", expr(f"holder div {_RANK_IDS}")
        )
        rank_in_range = (
            row_number().over(Window.partitionBy(*_SEED_KEY, "ids").orderBy("holder"))
            - 1
        )
        range_offset = F.sum("count").over(
            Window.partitionBy(*_SEED_KEY).orderBy("ids")
        ) - col("count")
        offsets_df = (
            candidates_df.groupBy(*_SEED_KEY, "ids")
            .count()
            .withColumn("before", range_offset)
        )
        candidates_df = candidates_df.join(offsets_df, [*_SEED_KEY, "ids"]).withColumn(
            "rank", col("before") + rank_in_range
        )
        return scratch.save(
            candidates_df.select(
                *_SEED_KEY, "holder", "places", "rank", "anywhere", *_NEARBY_COLUMNS
            )
        )

    def matches(
        self, unresolved_df: DataFrame, candidates_df: DataFrame, max_candidates: int
    ) -> DataFrame:
        """Return the ``runs`` near a text's probes that it shares with each new candidate in the first ``max_candidates``.

        Each run has its ``position`` and ``length`` in the text and its positions (``places``) in the candidate.
        Candidates that lack a probe's nearby runs are filtered within the join and produce no rows. The same applies to
        runs missing from a candidate and runs already matched in the pair's ``previous`` tile.
        """
        first_tile = f"position div {self.min_words}"
        last_tile = f"(position + length) div {self.min_words}"
        probes_df = unresolved_df.where(
            "n_needed > 0 AND n_holders - 1 > n_tried"
        ).selectExpr(
            "text_id",
            *_SEED_KEY,
            "n_tried",
            "n_needed",
            *_NEARBY_COLUMNS,
            f"explode(sequence({first_tile}, {last_tile})) AS tile",
        )
        n_common_bits = " + ".join(
            f"bit_count(probe.{column} & held.{column})" for column in _NEARBY_COLUMNS
        )
        probe_hits_df = (
            probes_df.distinct()
            .alias("probe")
            .join(
                candidates_df.where(f"rank < {max_candidates}").alias("held"), _SEED_KEY
            )
        )
        probe_hits_df = probe_hits_df.where(
            f"holder < text_id AND rank >= n_tried AND {n_common_bits} >= n_needed"
        )
        pairs_df = probe_hits_df.groupBy("text_id", "holder", "anywhere").agg(
            expr("sort_array(collect_set(tile)) AS tiles")
        )
        tiles_expr = "inline(transform(tiles, (tile, i) -> named_struct('tile', tile, 'previous', get(tiles, i - 1))))"
        pairs_df = pairs_df.selectExpr("text_id", "holder", "anywhere", tiles_expr)
        nearby_df = unresolved_df.withColumn(
            "tile", expr(f"explode(sequence({first_tile} - 1, {last_tile} + 1))")
        )
        occurrences_agg = expr(
            "collect_list(struct(position, length, aligned_to)) AS own"
        )
        nearby_df = nearby_df.groupBy("text_id", "tile", *_SEED_KEY).agg(
            occurrences_agg, expr(f"max({first_tile}) - 1 AS all_from")
        )
        run_filter = f"(anywhere & {_SEED_BIT_EXPR}) != 0 AND (previous IS NULL OR previous < all_from)"
        matches_df = (
            pairs_df.join(nearby_df, ["text_id", "tile"])
            .where(run_filter)
            .join(candidates_df, [*_SEED_KEY, "holder"])
        )
        matches_df = matches_df.select("text_id", "holder", inline("own"), "places")
        matches_df = matches_df.groupBy("text_id", "holder").agg(
            expr("sort_array(collect_set(struct(position, length, places))) AS runs"),
            expr("max(position + length) > min(aligned_to) AS is_new"),
        )
        word_counts_expr = "transform(runs, (run, i) -> least(run.length, get(runs, i + 1).position - run.position))"
        return matches_df.where(
            f"is_new AND aggregate({word_counts_expr}, 0, (a, b) -> a + b) >= {self.min_shared}"
        )

    def dense_seeds(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the starts of a candidate's seeds that are dense enough to match a span, even if edits double its length."""
        positions, first_indices = np.unique(positions, return_index=True)
        starts = concat_ranges(positions, lengths[first_indices] - self.seed_words + 1)
        unaligned_seeds = np.array([starts, starts, np.ones_like(starts)])
        return starts[
            replace(self, min_words=2 * self.min_words)._is_open(unaligned_seeds)
        ]

    def _open_runs(self, table: np.ndarray) -> Iterator[np.ndarray]:
        # Offset each text by a multiple of 2**32 so that positions from different texts never overlap.
        intervals = np.array(
            [(run_start_mask(table[0]).cumsum() << 32) + table[1], table[2]]
        )
        is_run = table[3] > 0
        if not is_run.any():
            return
        (positions, lengths), alignments = intervals[:, is_run], intervals[:, ~is_run]
        seed_counts = lengths - self.seed_words + 1
        starts = concat_ranges(positions, seed_counts)
        first_indices = lengths_to_offsets(seed_counts)[:-1]
        passages = alignments[:, alignments[1] >= self.min_words]
        is_uncovered = (
            _interval_coverage(passages, _interval_coverage(passages, starts))
            < starts + self.seed_words
        )
        seeds = np.array([starts, _interval_coverage(alignments, starts), is_uncovered])
        is_unresolved = np.logical_or.reduceat(self._is_open(seeds), first_indices)
        if not is_unresolved.any():
            return
        aligned_to = seeds[1, first_indices[is_unresolved]] % 2**32
        text_ids, _, _, n_texts, *run_key, n_tried = runs = table[
            :, np.flatnonzero(is_run)[is_unresolved]
        ]
        n_untried = np.maximum(n_texts - 1 - n_tried, 0)
        probes = self._probes(
            seeds[:, np.repeat(is_unresolved, seed_counts)],
            seed_counts[is_unresolved],
            run_key,
            n_untried,
        )
        yield np.vstack([runs, aligned_to, probes])[
            :, np.isin(text_ids, text_ids[probes[0] * n_untried > 0])
        ]

    def _probes(
        self,
        seeds: np.ndarray,
        seed_counts: np.ndarray,
        run_key: Columns,
        n_untried: np.ndarray,
    ) -> np.ndarray:
        """Return ``n_needed`` and the nearby-run bitset for each run. Consecutive repeats are evaluated as one block."""
        seed_offsets = lengths_to_offsets(seed_counts)
        starts = seeds[0]
        n_gaps = (np.diff(starts, prepend=0) > 1).cumsum()
        block_offsets = run_offsets(*run_key, n_untried, n_gaps[seed_offsets[:-1]])
        bits = np.repeat(_bits(*run_key), seed_counts)
        block_seed_offsets = seed_offsets[block_offsets]
        bitsets = _to_bitsets(bits)
        radius = self.min_words - self.seed_words
        window_starts = starts.searchsorted(starts[block_seed_offsets[:-1]] - radius)
        window_ends = starts.searchsorted(
            starts[block_seed_offsets[1:] - 1] + radius, "right"
        )
        n_words = np.ones(len(starts))
        n_words[block_seed_offsets[:-1]] = self.seed_words
        probes = np.zeros((1 + len(_NEARBY_COLUMNS), len(window_starts)), np.int64)
        is_skipped = np.zeros(len(starts), bool)
        for block in np.argsort(-n_untried[block_offsets[:-1]], kind="stable").tolist():
            block_slice = slice(*block_seed_offsets[block : block + 2])
            window = slice(window_starts[block], window_ends[block])
            is_skipped[block_slice] = True
            if self._has_open(seeds[:, window][:, is_skipped[window]]):
                is_skipped[block_slice] = False
                probes[0, block] = self._fewest_bits(
                    seeds[:, window],
                    bits[window],
                    n_words[window],
                    bits[block_slice.start],
                )
                probes[1:, block] = np.bitwise_or.reduce(bitsets[window])
        return np.repeat(probes, np.diff(block_offsets), axis=1)

    def _fewest_bits(
        self, seeds: np.ndarray, bits: np.ndarray, n_words: np.ndarray, probe_bit: int
    ) -> int:
        """Return a lower bound on the number of bits, including ``probe_bit``, whose seeds form an unresolved span."""
        words_per_bit = np.bincount(bits, n_words)
        n_missing, words_per_bit[probe_bit] = (
            self.min_shared - words_per_bit[probe_bit],
            0,
        )
        if n_missing <= 0 and self._has_open(seeds[:, bits == probe_bit]):
            return 1
        return 2 + np.sort(words_per_bit)[::-1].cumsum().searchsorted(n_missing)

    def _held(self, table: np.ndarray) -> Columns:
        text_ids, positions, lengths, run_masks, *run_key = table
        starts = (run_start_mask(text_ids).cumsum() << 32) + positions
        radius = 2 * (self.min_words - self.seed_words)
        window_starts = (starts + lengths).searchsorted(starts - radius)
        window_ends = starts.searchsorted(starts + lengths + radius, "right")
        bitsets = _to_bitsets(np.append(_bits(*run_key), 0))
        nearby_bitsets = np.bitwise_or.reduceat(
            bitsets, np.column_stack([window_starts, window_ends]).ravel()
        )[::2]
        order = np.lexsort((*run_key, text_ids))
        keys = [column[order] for column in (*run_key, text_ids)]
        offsets = run_offsets(*keys)
        nearby_bitsets = np.bitwise_or.reduceat(nearby_bitsets[order], offsets[:-1])
        text_bitsets = np.bitwise_or.reduceat(run_masks, run_offsets(text_ids)[:-1])[
            run_start_mask(text_ids).cumsum()[offsets[:-1]] - 1
        ]
        return (
            *(key[offsets[:-1]] for key in keys),
            as_lists(positions[order], offsets),
            text_bitsets,
            *nearby_bitsets.T,
        )

    def _has_open(self, seeds: np.ndarray) -> bool:
        return (
            seeds[0, -1] - seeds[0, 0] + self.seed_words >= self.min_shared
            and self._open_to(seeds).any()
        )

    def _is_open(self, seeds: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(self._open_to(seeds)) > np.arange(seeds.shape[1])

    def _open_to(self, seeds: np.ndarray) -> np.ndarray:
        """Return the exclusive end seed index of the span starting at each seed if it is unresolved, otherwise 0."""
        starts, aligned_to, is_uncovered = seeds
        ends = starts.searchsorted(starts + self.min_words - self.seed_words, "right")
        cumulative_words = lengths_to_offsets(
            np.minimum(np.diff(starts), self.seed_words)
        )
        cumulative_uncovered = lengths_to_offsets(is_uncovered)
        is_shared = (
            cumulative_words[ends - 1] - cumulative_words + self.seed_words
            >= self.min_shared
        )
        return ends * (
            is_shared
            & (cumulative_uncovered[ends] > cumulative_uncovered[:-1])
            & (aligned_to < starts[ends - 1] + self.seed_words)
        )


def _partition_by_text(df: DataFrame) -> DataFrame:
    return df.repartition("text_id").sortWithinPartitions("text_id", "position")


def _bits(sources: np.ndarray, source_positions: np.ndarray) -> np.ndarray:
    """Hash each run key to a bit index in the nearby-run bitset."""
    hashes = mix64(
        mix64(sources.astype(np.uint64)) + source_positions.astype(np.uint64)
    )
    return (hashes % np.uint64(64 * len(_NEARBY_COLUMNS))).astype(np.int64)


def _to_bitsets(bits: np.ndarray) -> np.ndarray:
    """Convert each bit index to a one-hot bitset, stored as a row of 64-bit integers."""
    bitsets = np.zeros((len(bits), len(_NEARBY_COLUMNS)), np.int64)
    bitsets[np.arange(len(bits)), bits // 64] = 1 << bits % 64
    return bitsets


def _interval_coverage(intervals: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the furthest end of any interval covering each position, or the position itself if none does.

    ``intervals`` holds starts and lengths, sorted by start.
    """
    starts, lengths = intervals
    ends = np.append(0, np.maximum.accumulate(starts + lengths))
    return np.maximum(ends[starts.searchsorted(positions, "right")], positions)
