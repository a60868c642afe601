"""Detect and remove passages that are exact or near duplicates of passages in earlier documents.

1. Deduplicate identical texts and encode each distinct text as a sequence of word codes.
2. Join each seed to its first occurrence, so a passage in n texts yields n matches instead of n squared.
   Short seeds, one per word position, detect edited passages. Where all short seeds repeat, full-length seeds are also
   used, so an earlier text containing only a fragment cannot mask an exact duplicate.
3. Build collinear chains from the matches of each text pair, using gap costs and a Fenwick tree.
4. Align the two word windows around each chain, provided they share enough words.
5. Join spans that have repeated seeds but no passage to increasing numbers of other texts containing those seeds, until
   they align or the candidates are exhausted. A candidate is paired only if it also contains the surrounding seeds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from stillhere.llm.arrays import (
    as_binary,
    as_objects,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from stillhere.llm.batches import (
    Columns,
    map_slices,
    map_partitions,
    temp_column_name,
    normalize_text,
    rows_to_columns,
    rebatch_by_group,
    with_computed_columns,
    left_join_results,
)
from stillhere.llm.chaining import (
    Aligner,
    Anchor,
    MaximalSpans,
    collinear_chains,
    may_align,
)
from stillhere.llm.copies import assign_text_ids, text_digest, with_text
from stillhere.llm.seeds import (
    ENCODED_TEXT_SCHEMA,
    WORD_CODE_DTYPE,
    flatten_codes,
    find_full_length_runs,
    filter_texts_by_id,
    find_shared_runs,
    unpack_runs,
)
from stillhere.llm.stretches import CandidateSpans
from stillhere.llm.words import TokenizedTexts, count_words
from stillhere.sources.scratch import ScratchSpace

_CHAIN_SCHEMA = "text_id long, source long, anchors array<array<int>>, low int, high int, source_low int, source_high int"
_PASSAGE_SCHEMA = "text_id long, source long, start int, end int, edits int"
_RESULT_SCHEMA = """text string, n_words long, n_removed_words long, has_repeat boolean,
    passages array<struct<start: int, end: int, n_words: int, identity: double, source_id: long>>"""

# Initial number of candidate sources per seed for an unresolved span, and the growth factor per iteration.
_FIRST_HOLDERS, _MORE_HOLDERS = 4, 16

# Number of fallback chains per output batch of a Python worker.
_BATCH_CHAINS = 2**11


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for duplicate passage detection.

    A duplicate has at least ``min_words`` words, an edit rate of at most ``100 - min_percent`` percent, and at most
    ``max_edits`` edits between two seeds. Seeds are ``seed_words`` long and start at every word position. A chain is
    penalized by ``gap_cost`` for each word skipped in either text. Chains spanning at least ``min_chain_words`` are
    aligned and may be extended by up to ``margin`` words at each end.
    """

    min_words: int = 50
    min_percent: int = 80
    max_edits: int = 10
    seed_words: int = 5
    gap_cost: float = 0.05
    min_chain_words: int = 16
    margin: int = 96

    def __post_init__(self) -> None:
        if not max(self.seed_words, self.min_chain_words) <= self.min_words:
            raise ValueError(
                "a seed and the shortest chain must both fit into min_words"
            )
        if not 75 <= self.min_percent < 100:
            raise ValueError(
                f"min_percent must be from 75 to 99, got {self.min_percent}"
            )

    @property
    def min_shared_words(self) -> int:
        """Minimum matching words in the shortest passage, excluding a fragment too short for a seed at each end."""
        return self.min_words * self.min_percent // 100 - 2 * (self.seed_words - 1)


def dedup_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    Adds these columns to ``docs``:

    - ``passages``: each passage's ``start`` and exclusive ``end`` as code point offsets into the original text,
      ``n_words``, ``identity`` (1 minus edits per word), and the earlier document's ``source_id``. They may overlap.
    - ``n_words``, ``n_removed_words``: the original and removed word counts, splitting on ASCII whitespace.
    - ``has_repeat``: whether the document has a passage removed or is the source of one.

    Exact duplicates of at least ``min_words`` are always removed; near duplicates are removed if their intact seeds
    span ``min_chain_words``. See ``CandidateSpans`` for when a passage is detected despite partial matches in earlier
    texts. Repeats within a single text are kept. Null and empty texts are returned as empty strings. Null ids sort
    last. Rows with the same id and text count as one document and are not deduplicated against each other; different
    texts with the same id are ordered by hash.
    """
    with ScratchSpace(docs.sparkSession, "passages") as scratch:
        texts = assign_text_ids(docs, scratch)
        encoded = scratch.save(
            map_slices(with_text(texts, docs), _encode, ENCODED_TEXT_SCHEMA)
        )
        runs = find_shared_runs(encoded, rules.seed_words, rules.min_words, scratch)
        anchors = runs.union(
            find_full_length_runs(
                encoded, runs, rules.seed_words, rules.min_words, scratch
            )
        )
        chains = scratch.save(_chain_earliest_sources(anchors, rules))
        alignments = _add_fallback_alignments(
            _align(chains, encoded, rules, scratch), runs, encoded, rules, scratch
        )
        passages = alignments.where(col("end") - col("start") >= rules.min_words)
        findings = scratch.result(_aggregate_findings(texts, passages))
    finding_col = temp_column_name()
    joined = left_join_results(
        docs, findings.withColumnRenamed("finding", finding_col), digest=text_digest()
    )
    is_copy = ~col("doc_id").eqNullSafe(col(f"{finding_col}.first_id"))
    row = struct(
        normalize_text().alias("text"),
        is_copy.alias("is_copy"),
        col(finding_col).alias("finding"),
    )
    return with_computed_columns(
        joined,
        row,
        partial(_remove_passages_batch, min_words=rules.min_words),
        _RESULT_SCHEMA,
    ).drop(finding_col)


def _encode(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    return (
        batch["text_id"],
        as_binary(words.hashes().astype(WORD_CODE_DTYPE), words.bounds),
        words.counts,
    )


def _add_fallback_alignments(
    alignments: DataFrame,
    runs: DataFrame,
    encoded: DataFrame,
    rules: PassageRules,
    scratch: ScratchSpace,
) -> DataFrame:
    """Extend ``alignments`` by aligning unresolved spans against other texts that contain their seeds."""
    spans = CandidateSpans(rules.seed_words, rules.min_words, rules.min_shared_words)
    unresolved_runs = scratch.save(spans.open_runs(runs, alignments))
    if unresolved_runs.isEmpty():
        return alignments
    candidates = spans.ranked_holders(runs, unresolved_runs, scratch)
    n_candidates = _FIRST_HOLDERS
    while not unresolved_runs.isEmpty():
        chains = scratch.save(
            _chain_pairs(
                spans.matches(unresolved_runs, candidates, n_candidates), spans, rules
            )
        )
        if not chains.isEmpty():
            alignments = alignments.union(_align(chains, encoded, rules, scratch))
        unresolved_runs = scratch.save(
            spans.still_open(unresolved_runs, alignments, n_candidates)
        )
        n_candidates *= _MORE_HOLDERS
    return alignments


def _chain_earliest_sources(anchors: DataFrame, rules: PassageRules) -> DataFrame:
    """Chain each text's runs against the earliest texts that contain them."""

    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "text_id"):
            text_ids, runs = unpack_runs(batch)
            if (is_repeat := text_ids != runs["source"]).any():
                columns = (
                    text_ids,
                    runs["position"],
                    runs["source"],
                    runs["source_position"],
                    runs["length"],
                )
                merged = _merge_anchors(
                    [column[is_repeat] for column in columns], rules.min_words
                )
                yield rows_to_columns(list(_iter_chain_rows(merged, rules)), 7)

    # A text has at most two anchors per word, so group size is bounded by text length.
    return map_partitions(
        anchors.repartition("text_id").sortWithinPartitions("text_id"),
        build_chains,
        _CHAIN_SCHEMA,
    )


def _chain_pairs(
    matches: DataFrame, spans: CandidateSpans, rules: PassageRules
) -> DataFrame:
    """Chain ``CandidateSpans.matches``, keeping chains that overlap a source region with enough seeds for a span.

    Anchors are expanded one text pair at a time because repetitive texts produce many of them.
    """

    def iter_dense_chains(anchors: Columns) -> Iterator[tuple]:
        if dense_positions := spans.dense_seeds(*anchors[3:]).tolist():
            for row in _iter_chain_rows(
                _merge_anchors(anchors, rules.min_words), rules
            ):
                first, last = row[2][0], row[2][-1]
                if bisect_left(dense_positions, first.source_start) < bisect_left(
                    dense_positions, last.source_end
                ):
                    yield row

    def iter_pair_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            starts, lengths, positions = batch["runs"].flatten().flatten()
            starts, lengths, counts, positions = map(
                np.array,
                (starts, lengths, positions.value_lengths(), positions.flatten()),
            )
            pair_offsets = lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
            offsets = lengths_to_offsets(counts)
            text_ids = batch["text_id"].to_numpy()
            sources = batch["holder"].to_numpy()
            for text_id, source, (first, last) in zip(
                text_ids, sources, pairwise(pair_offsets), strict=True
            ):
                start, length = (
                    np.repeat(column[first:last], counts[first:last])
                    for column in (starts, lengths)
                )
                anchors = np.broadcast_arrays(
                    text_id,
                    start,
                    source,
                    positions[offsets[first] : offsets[last]],
                    length,
                )
                yield from iter_dense_chains(anchors)

    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = iter_pair_chains(batches)
        while chains := list(islice(rows, _BATCH_CHAINS)):
            yield rows_to_columns(chains, 7)

    return map_partitions(matches, build_chains, _CHAIN_SCHEMA)


def _merge_anchors(anchors: Columns, min_words: int) -> np.ndarray:
    """Merge overlapping or adjacent seeds on a diagonal into (text_id, source, start, source_start, length) rows.

    Anchors already covered by full-length anchors are dropped, which keeps the cost linear on periodic text.
    """
    text_id, start, source, source_start, length = columns = np.array(anchors, np.int64)
    order = np.lexsort((start, source_start - start, source, text_id))
    text_id, start, source, source_start, length = columns[:, order]
    diagonals = run_start_mask(text_id, source, source_start - start).cumsum() << 32
    max_end = np.maximum.accumulate(diagonals + start + length)
    first_idx = np.flatnonzero(diagonals + start > np.append(-1, max_end[:-1]))
    length = np.maximum.reduceat(start + length, first_idx) - start[first_idx]
    runs = np.column_stack(
        [
            text_id[first_idx],
            source[first_idx],
            start[first_idx],
            source_start[first_idx],
            length,
        ]
    )

    global_starts = (run_start_mask(runs[:, 0]).cumsum() << 32) + runs[:, 2]
    return runs[
        _minimal_cover_mask(global_starts, global_starts + length, length >= min_words)
    ]


def _minimal_cover_mask(
    starts: np.ndarray, ends: np.ndarray, is_full_length: np.ndarray
) -> np.ndarray:
    """Return a mask selecting a minimal cover of the full-length intervals, plus others that extend beyond it."""
    order = np.lexsort((~is_full_length, -ends, starts))
    covered_ends = np.maximum.accumulate(np.where(is_full_length, ends, -1)[order])
    mask = np.zeros(len(starts), bool)
    mask[order] = ends[order] > np.append(-1, covered_ends[:-1])
    max_end = -1
    for idx, next_idx in pairwise(order[(mask & is_full_length)[order]].tolist()):
        if starts[next_idx] <= max_end:
            mask[idx] = False
        else:
            max_end = ends[idx]
    return mask


def _iter_chain_rows(anchors: np.ndarray, rules: PassageRules) -> Iterator[tuple]:
    """Yield a ``_CHAIN_SCHEMA`` row, including the alignment window bounds, for each sufficiently long chain.

    A chain contained in a single anchor of a higher-scoring chain adds no seeds and is skipped. Periodic text produces
    such a chain on every diagonal.
    """
    offsets = run_offsets(anchors[:, 0], anchors[:, 1])
    source_starts = anchors[:, 3]
    source_ends = anchors[:, 3] + anchors[:, 4]
    spans = np.maximum.reduceat(source_ends, offsets[:-1]) - np.minimum.reduceat(
        source_starts, offsets[:-1]
    )
    for pair in np.flatnonzero(spans >= rules.min_chain_words):
        rows, matched = (
            anchors[offsets[pair] : offsets[pair + 1]].tolist(),
            MaximalSpans(),
        )
        for chain in collinear_chains(
            [Anchor(*row[2:]) for row in rows], rules.gap_cost
        ):
            first, last = chain[0], chain[-1]
            span = min(last.end - first.start, last.source_end - first.source_start)
            if span >= rules.min_chain_words and not matched.one_holds(
                first.start, last.end
            ):
                for anchor in chain:
                    matched.add(anchor.start, anchor.end)
                low = max(first.start - rules.margin, 0)
                source_low = max(first.source_start - rules.margin, 0)
                yield *rows[0][
                    :2
                ], chain, low, last.end + rules.margin, source_low, last.source_end + rules.margin


def _align(
    chains: DataFrame, encoded: DataFrame, rules: PassageRules, scratch: ScratchSpace
) -> DataFrame:
    def with_word_window(rows: DataFrame, join_key: str, prefix: str) -> DataFrame:
        size = np.dtype(WORD_CODE_DTYPE).itemsize
        window = expr(
            f"substring(codes, {size} * {prefix}low + 1, {size} * ({prefix}high - {prefix}low))"
        )
        return (
            rows.join(chained_texts.toDF(join_key, "codes"), join_key)
            .withColumn(f"{prefix}words", window)
            .drop("codes")
        )

    def iter_passages(batch: pa.RecordBatch, aligner: Aligner) -> Iterator[tuple]:
        counts = batch["anchors"].value_lengths().to_numpy()
        anchors = np.array(batch["anchors"].flatten().flatten()).reshape(-1, 3)
        anchors[:, :2] -= np.repeat(
            np.column_stack([batch["low"], batch["source_low"]]), counts, axis=0
        )
        anchors = map(Anchor._make, anchors.tolist())
        columns = (
            as_objects(batch[name])
            for name in ("text_id", "source", "low", "words", "source_words")
        )
        for count, text_id, source, low, *windows in zip(
            counts.tolist(), *columns, strict=True
        ):
            words = (np.frombuffer(window, WORD_CODE_DTYPE) for window in windows)
            for passage in aligner.align(list(islice(anchors, count)), *words):
                if passage.end - passage.start >= min_length:
                    yield text_id, source, low + passage.start, low + passage.end, passage.edits

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        aligner = Aligner(
            rules.max_edits, 100 / (100 - rules.min_percent), rules.min_words
        )
        for batch in batches:
            words = flatten_codes(batch["words"]), flatten_codes(batch["source_words"])
            if (is_candidate := may_align(*words, min_length, rules.min_percent)).any():
                yield rows_to_columns(
                    list(iter_passages(batch.filter(is_candidate), aligner)), 5
                )

    # Shorter alignments can neither qualify as a passage nor cover a candidate span.
    min_length = max(rules.min_shared_words, 1)
    ids = chains.selectExpr("explode(array(text_id, source)) AS text_id").distinct()
    chained_texts = filter_texts_by_id(encoded, ids, scratch).select("text_id", "codes")
    joined = with_word_window(
        with_word_window(chains, "source", "source_"), "text_id", ""
    )
    input_cols = (
        "text_id",
        "source",
        "anchors",
        "low",
        "source_low",
        "words",
        "source_words",
    )
    return scratch.save(
        map_partitions(joined.select(*input_cols), align_partition, _PASSAGE_SCHEMA)
    )


def _aggregate_findings(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Build one ``finding`` per ``digest``: its first id, its passages, and whether it has copies or is a source."""
    with_source_ids = passages.join(
        texts.selectExpr("text_id AS source", "first_id AS source_id"), "source"
    )
    passages_by_text = with_source_ids.groupBy("text_id").agg(
        collect_set(struct("start", "end", "edits", "source_id")).alias("passages")
    )
    sources = passages.selectExpr("source AS text_id", "true AS is_source").distinct()
    joined = texts.join(passages_by_text, "text_id", "left").join(
        sources, "text_id", "left"
    )
    return joined.select(
        "digest",
        struct("first_id", "has_copies", "is_source", "passages").alias("finding"),
    )


def _remove_passages_batch(rows: pa.StructArray, min_words: int) -> Columns:
    texts, is_copy, findings = rows.flatten()
    first_ids, has_copies, is_source, passage_lists = findings.flatten()
    flags = is_copy, has_copies, is_source, passage_lists.is_valid()
    is_copy, has_copies, is_source, has_passages = (
        np.array(flag.fill_null(False)) for flag in flags
    )
    n_words = count_words(texts)
    is_duplicated = has_copies & (n_words >= min_words)
    needs_removal = has_passages | (is_duplicated & is_copy)
    words = TokenizedTexts(texts.filter(needs_removal))
    spans = words.spans()
    cleaned_texts = []
    n_removed = np.zeros(len(rows), np.int64)
    removed_passages = [[]] * len(rows)
    for row, (first, last) in zip(
        np.flatnonzero(needs_removal).tolist(),
        pairwise(words.bounds.tolist()),
        strict=True,
    ):
        if is_duplicated[row] and is_copy[row]:
            passages = [(0, last - first, 0, first_ids[row].as_py())]
        else:
            passages = [
                tuple(passage.values()) for passage in passage_lists[row].as_py()
            ]
        text, n_removed[row], removed_passages[row] = _remove_passages(
            texts[row].as_py(), spans[first:last], passages
        )
        cleaned_texts.append(text)
    texts = pc.replace_with_mask(
        texts, needs_removal, pa.array(cleaned_texts, texts.type)
    )
    return (
        texts,
        n_words,
        n_removed,
        has_passages | is_duplicated | is_source,
        removed_passages,
    )


def _remove_passages(
    text: str, spans: np.ndarray, passages: list[tuple]
) -> tuple[str, int, list[tuple]]:
    """Remove each passage and its trailing whitespace from ``text``.

    Return the cleaned text, the number of words removed, and the passages not already covered by a preceding one.
    """
    segments, removed_passages = [], []
    cursor = next_word = n_removed = 0
    for start, end, edits, source_id in sorted(
        passages, key=lambda p: (p[0], -p[1], p[2], p[3] is None, p[3])
    ):
        if end > next_word:
            removed_passages.append(
                (
                    spans[start, 0],
                    spans[end - 1, 1],
                    end - start,
                    1 - edits / (end - start),
                    source_id,
                )
            )
            segments.append(text[cursor : spans[start, 0]])
            n_removed += end - max(start, next_word)
            cursor = spans[end, 0] if end < len(spans) else len(text)
            next_word = end
    return "".join([*segments, text[cursor:]]), n_removed, removed_passages
