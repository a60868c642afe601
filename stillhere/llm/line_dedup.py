"""Deduplicate boilerplate lines, such as menus and footers, keeping each in only one document.

Only line hashes are shuffled. They are range-partitioned and sorted by hash, document and position, which spreads very
common lines over many tasks to avoid skew and lets a single scan find each first occurrence. The results are joined
back to the documents as compressed bitmaps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, collect_set, desc, struct, xxhash64

from stillhere.llm.arrays import as_objects, run_start_mask, run_offsets
from stillhere.llm.batches import (
    Columns,
    map_slices,
    map_partitions,
    temp_column_name,
    normalize_text,
    with_computed_columns,
    left_join_results,
)
from stillhere.sources.scratch import ScratchSpace

# A line is identified by 128 bits of its key's SHA-256. ``version`` distinguishes texts that share a ``doc_id``.
_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, version long, position int, n_lines int"
)
_LINE_COLUMNS = ("doc_id", "version", "position", "n_lines")


@dataclass(frozen=True)
class LineRules:
    """A line is boilerplate if its key has at least ``min_chars`` code points and is in ``min_docs`` or more documents.

    The key is the line with surrounding ASCII whitespace stripped and ASCII letters lowercased. Boilerplate is kept in
    the smallest ``doc_id`` that contains it, or the largest if ``keep_last`` is set.
    """

    min_chars: int = 20
    min_docs: int = 3
    keep_last: bool = False

    def __post_init__(self) -> None:
        if self.min_docs < 2:
            raise ValueError(
                f"a shared line needs at least 2 documents, got {self.min_docs}"
            )

    def order(self) -> list[Column]:
        """Return the sort order that puts each line's retained occurrence first."""
        return [
            asc("high"),
            asc("low"),
            (desc if self.keep_last else asc)("doc_id"),
            asc("position"),
        ]


def dedup_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines are all removed. The
    document that retains a line retains every occurrence of it. Rows that share a ``doc_id`` count as one document,
    but each is filtered by its own lines. Rows with a null id are not counted and have no lines removed.
    """
    bitmap_col = temp_column_name()
    bitmaps = build_keep_bitmaps(docs, rules).withColumnRenamed("keep", bitmap_col)
    joined = left_join_results(
        docs, bitmaps, doc_id=col("doc_id").cast("long"), version=_text_hash()
    )
    text_and_bitmap = struct(
        normalize_text().cast("binary").alias("raw"), col(bitmap_col).alias("keep")
    )
    return with_computed_columns(
        joined,
        text_and_bitmap,
        _apply_bitmaps,
        "text string, n_lines long, n_dropped long",
    ).drop(bitmap_col)


def build_keep_bitmaps(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return ``doc_id``, ``version`` (the text's ``xxhash64``) and ``keep`` for each text with lines to remove.

    ``keep`` is a zlib-compressed bitmap with a bit set for each retained line, most significant bit first.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        _text_hash().alias("version"),
        normalize_text().cast("binary").alias("raw"),
    )
    with ScratchSpace(docs.sparkSession, "line-bitmaps") as scratch:
        # Materialize the hashes so that sampling the range bounds does not read the texts a second time.
        lines = scratch.save(
            map_slices(
                texts,
                partial(_hash_lines, min_chars=rules.min_chars),
                _OCCURRENCE_SCHEMA,
            )
        )
        scanned = scratch.save(
            _scan_sorted_lines(lines.repartitionByRange(*rules.order()), rules)
        )
        # Rescan lines that may span a partition boundary. Each partition contributes only its first few documents.
        boundary_rows = _scan_sorted_lines(
            scanned.where("at_edge")
            .drop("dropped", "at_edge")
            .distinct()
            .repartition("high", "low"),
            rules,
        )
        dropped = (
            scanned.unionByName(boundary_rows).where("dropped").select(*_LINE_COLUMNS)
        )
        by_text = dropped.groupBy("doc_id", "version", "n_lines").agg(
            collect_set("position").alias("positions")
        )
        return scratch.result(
            map_slices(by_text, _pack_bitmaps, "doc_id long, version long, keep binary")
        )


def _text_hash() -> Column:
    return xxhash64(normalize_text())


def _hash_lines(batch: pa.RecordBatch, min_chars: int) -> Columns:
    digests, occurrences = [], []
    for row, raw_text in enumerate(as_objects(batch["raw"])):
        lines = raw_text.lower().split(b"\n")
        for position, key in enumerate(map(bytes.strip, lines)):
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                digests.append(hashlib.sha256(key).digest())
                occurrences.append((row, position, len(lines)))
    hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 4)
    rows, positions, n_lines = np.array(occurrences, np.int32).reshape(-1, 3).T
    return (
        hashes[:, 0],
        hashes[:, 1],
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        positions,
        n_lines,
    )


def _scan_sorted_lines(lines: DataFrame, rules: LineRules) -> DataFrame:
    sorted_lines = lines.sortWithinPartitions(*rules.order(), "version")
    schema = f"{_OCCURRENCE_SCHEMA}, dropped boolean, at_edge boolean"
    return map_partitions(
        sorted_lines, partial(_scan_line_partition, min_docs=rules.min_docs), schema
    )


def _scan_line_partition(
    batches: Iterator[pa.RecordBatch], min_docs: int
) -> Iterator[Columns]:
    """Yield the duplicates confirmed within this partition, and the leading rows of its first and last line.

    Only the first ``min_docs`` documents of the current line are carried over from one batch to the next.
    """

    def add_flags(rows: pa.RecordBatch, dropped: bool) -> Columns:
        return [
            *rows.columns,
            np.full(len(rows), dropped),
            np.full(len(rows), not dropped),
        ]

    carryover: list[pa.RecordBatch] = []
    in_first_line = True
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        high, low, doc_id, version, position, _ = (
            column.to_numpy() for column in rows.columns
        )
        offsets = run_offsets(high, low)
        run_lengths = np.diff(offsets)
        doc_index = run_start_mask(high, low, doc_id).cumsum()
        rank = doc_index - np.repeat(doc_index[offsets[:-1]], run_lengths)
        n_docs = np.repeat(rank[offsets[1:] - 1] + 1, run_lengths)
        yield add_flags(rows.filter((rank > 0) & (n_docs >= min_docs)), dropped=True)

        leading = np.flatnonzero(
            (rank < min_docs) & run_start_mask(doc_index, position, version)
        )
        if in_first_line and len(run_lengths) > 1:
            yield add_flags(rows.take(leading[leading < offsets[1]]), dropped=False)
            in_first_line = False
        carryover = [rows.take(leading[leading >= offsets[-2]])]
    for rows in carryover:
        yield add_flags(rows, dropped=False)


def _pack_bitmaps(batch: pa.RecordBatch) -> Columns:
    bitmaps = []
    for n_lines, positions in zip(
        batch["n_lines"].to_pylist(), as_objects(batch["positions"]), strict=True
    ):
        keep_mask = np.ones(n_lines, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask)))
    return batch["doc_id"], batch["version"], bitmaps


def _apply_bitmaps(rows: pa.StructArray) -> Columns:
    raw_texts = as_objects(rows.field("raw"))
    n_lines = [raw_text.count(b"\n") + 1 for raw_text in raw_texts]
    n_dropped = [0] * len(raw_texts)
    for row, bitmap in enumerate(as_objects(rows.field("keep"))):
        if bitmap is not None:
            keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            retained_lines = list(
                compress(raw_texts[row].split(b"\n"), keep_mask.tolist())
            )
            raw_texts[row], n_dropped[row] = b"\n".join(retained_lines), n_lines[
                row
            ] - len(retained_lines)
    return raw_texts, n_lines, n_dropped
