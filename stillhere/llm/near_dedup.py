"""Cluster near-duplicates: generate candidates with MinHash LSH, filter by odd sketch, and verify by exact Jaccard.

Buckets are never expanded into all pairs. Each member is first compared with the bucket's smallest id (the pivot),
which resolves a cluster of duplicates with one pair per member. Only buckets that still span several clusters are
searched further, in tiles of bounded size, and only across clusters. Every such pair is eventually resolved, so the
limits never cause a missed match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, explode, expr, lit

from stillhere.llm.arrays import concat_ranges, run_offsets
from stillhere.llm.batches import (
    Columns,
    map_slices,
    map_partitions,
    temp_column_name,
    normalize_text,
    rebatch_by_group,
    left_join_results,
)
from stillhere.llm.components import connected_components
from stillhere.llm.copies import assign_text_ids, text_digest, with_text
from stillhere.llm.odd_sketch import SIGNATURE_SCHEMA, JaccardSimilarity
from stillhere.sources.scratch import ScratchSpace

_FIRST_QUOTA, _QUOTA_GROWTH = 4, 32
_ROWS_PER_STEP = 32
_COMPARISON_COLUMNS = ("n_shingles", "sketch", "parity")


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_size: int = 512,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` (whether that is the row's id).

    Texts are split on ASCII whitespace, with ASCII letters lowercased, and compared by their distinct shingles. A text
    shorter than a shingle forms a single one. Null, empty and blank texts have no shingles and match nothing. The
    threshold is inclusive. Each row is evaluated by its own text, even if ids are duplicated. A row with a null id is
    never kept, and its ``component_id`` is null unless its cluster contains a row with an id. ``tile_size`` does not
    affect the result.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        signatures, roots = _cluster_texts(docs, similarity, tile_size, scratch)
        root_ids = roots.join(
            signatures.selectExpr("text_id AS root", "first_id AS root_id"), "root"
        )
        component_expr = (
            "if(n_shingles > 0, coalesce(root_id, first_id), NULL) AS component_id"
        )
        clusters = scratch.result(
            signatures.join(root_ids, "text_id", "left").selectExpr(
                "digest", "n_shingles", component_expr
            )
        )
    component_id = coalesce("component_id", col("doc_id").cast("long"))
    output_columns = {
        "component_id": component_id,
        "kept": (component_id == col("doc_id")).eqNullSafe(True),
    }
    return left_join_results(docs, clusters, digest=text_digest()).withColumns(
        output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    tile_size: int = 512,
) -> DataFrame:
    """Keep one row per cluster of ``find_near_duplicates``, without adding any columns.

    The row with the smallest id is kept. Duplicate rows collapse to one, as does a cluster whose ids are all null.
    For texts without words, each id forms its own cluster.
    """
    key_col = temp_column_name()
    keep_col = temp_column_name()
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        signatures, roots = _cluster_texts(docs, similarity, tile_size, scratch)
        representatives = signatures.join(roots, "text_id", "anti").select(
            _row_key(col("digest"), "first_id"), lit(True)
        )
        representatives = scratch.result(representatives.toDF(key_col, keep_col))
    unique_docs = docs.withColumn(
        key_col, _row_key(text_digest(), "doc_id")
    ).dropDuplicates([key_col])
    return (
        unique_docs.join(representatives, key_col, "left")
        .where(col(keep_col) | ~normalize_text().rlike(r"\S"))
        .drop(key_col, keep_col)
    )


def _row_key(digest: Column, id_column: str) -> Column:
    """Build a (digest, id) key, so identical texts spread across tasks and duplicate rows collapse before shuffling."""
    return concat(digest, normalize_text(id_column).cast("binary"))


def _cluster_texts(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    tile_size: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the signatures of the distinct texts, and the ``root`` of each ``text_id`` connected to a smaller one."""
    signatures = scratch.save(
        _compute_signatures(docs, similarity).join(
            assign_text_ids(docs, scratch), "digest"
        )
    )
    return signatures, _find_components(
        docs, signatures, similarity, tile_size, scratch
    ).toDF("text_id", "root")


def _compute_signatures(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def compute_batch(batch: pa.RecordBatch) -> Columns:
        return batch["digest"], *similarity.profile(batch["text"])

    texts = docs.select(text_digest().alias("digest"), normalize_text().alias("text"))
    return map_slices(
        texts, compute_batch, f"digest binary, {SIGNATURE_SCHEMA}"
    ).dropDuplicates(["digest"])


def _find_components(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: JaccardSimilarity,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the components of the distinct texts, in the output format of ``connected_components``."""
    entries = signatures.select("text_id", explode("bands").alias("bucket"))
    pivots = entries.groupBy("bucket").agg(
        F.min("text_id").alias("pivot"), F.count("*").alias("size")
    )
    # Spark only splits skewed join keys if neither side is an aggregate on them, so materialize the aggregates first.
    members = scratch.save(
        entries.join(scratch.save(pivots.where("size > 1")), "bucket")
    )
    candidates = signatures.join(
        members.select("text_id").distinct(), "text_id", "semi"
    )
    candidates = scratch.save(
        with_text(candidates, docs).select(
            "text_id", *_COMPARISON_COLUMNS, "bands", "text"
        )
    )

    pairs = (
        members.where("text_id != pivot")
        .selectExpr("text_id AS a", "pivot AS b")
        .distinct()
    )
    pairs = _join_pair_columns(pairs, candidates, *_COMPARISON_COLUMNS).where(
        (_hamming_distance("sketch") <= similarity.max_odd_bits)
        & similarity.may_differ_by(
            _hamming_distance("parity"), expr("n_shingles_a + n_shingles_b")
        )
    )
    roots = connected_components(
        _verify_pairs(pairs, candidates, similarity), members.count(), scratch
    )

    # Verify each text's nearest neighbors first, since one confirmed match lets it skip the rest of that cluster.
    quota, has_more = _FIRST_QUOTA, True
    while has_more:
        unresolved = _find_unresolved_members(
            members.select("bucket", "text_id"), roots, scratch
        )
        tiles = _build_tiles(
            unresolved.join(candidates.drop("text"), "text_id"), tile_size
        )
        search = partial(_search_tiles, similarity=similarity, quota=quota)
        pairs = scratch.save(
            map_partitions(tiles, search, "a long, b long, has_more boolean")
        )
        n_pairs, has_more = pairs.agg(F.count("*"), bool_or("has_more")).first()
        if n_pairs:
            edges = _verify_pairs(pairs, candidates, similarity).union(roots)
            n_linked = roots.count()
            roots = connected_components(edges, n_linked + n_pairs, scratch)
            quota = quota * _QUOTA_GROWTH if roots.count() > n_linked else math.inf
    return roots


def _join_pair_columns(
    pairs: DataFrame, candidates: DataFrame, *columns: str
) -> DataFrame:
    pairs = pairs.select("a", "b")
    for side in ("a", "b"):
        aliases = (f"{name} AS {name}_{side}" for name in columns)
        pairs = pairs.join(candidates.selectExpr(f"text_id AS {side}", *aliases), side)
    return pairs


def _hamming_distance(bitmap: str) -> Column:
    return expr(
        f"aggregate(zip_with({bitmap}_a, {bitmap}_b, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch.select(["a", "b"])
            .filter(similarity.are_linked(batch["text_a"], batch["text_b"]))
            .columns
        )

    return map_slices(
        _join_pair_columns(pairs, candidates, "text"), verify_batch, "a long, b long"
    )


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-cluster buckets. ``outsider`` flags those not in the bucket's largest cluster."""
    clustered = members.join(roots.toDF("text_id", "root"), "text_id", "left")
    clustered = clustered.withColumn("root", coalesce("root", "text_id"))
    bucket_stats = (
        clustered.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, root)).root AS largest"),
            expr("sum(count) AS n_members"),
            expr("sum(count) - max(count) AS n_outsiders"),
        )
    )
    unresolved = clustered.join(
        scratch.save(bucket_stats.where("n_outsiders > 0")), "bucket"
    )
    return unresolved.withColumn("outsider", expr("root != largest"))


def _build_tiles(members: DataFrame, size: int) -> DataFrame:
    """Split each bucket's comparison matrix (``outsider`` members as rows, all members as columns) into tiles."""
    n_rows, n_columns = (
        f"ceil({count} / {size})" for count in ("n_outsiders", "n_members")
    )
    row, column = (f"pmod(xxhash64(text_id), {count})" for count in (n_rows, n_columns))
    row_tiles = f"transform(sequence(0, {n_columns} - 1), j -> (xxhash64(bucket, {row}, j) AS tile, true AS is_row))"
    column_tiles = f"transform(sequence(0, {n_rows} - 1), i -> (xxhash64(bucket, i, {column}) AS tile, false AS is_row))"
    tiles_expr = (
        f"inline(if(outsider, concat({row_tiles}, {column_tiles}), {column_tiles}))"
    )
    tiles = members.selectExpr(
        tiles_expr,
        "bucket",
        "text_id",
        "root",
        "outsider",
        *_COMPARISON_COLUMNS,
        "bands",
    )
    return tiles.repartition("tile").sortWithinPartitions("tile", "text_id")


def _search_tiles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, quota: float
) -> Iterator[Columns]:
    """Yield each tile row's ``quota`` nearest candidates from other clusters, and whether more candidates remain."""
    for batch in rebatch_by_group(batches, "tile"):
        if results := list(_TileBatch(batch, similarity).nearest(quota)):
            yield [np.concatenate(chunks) for chunks in zip(*results, strict=True)]


class _TileBatch:
    """A batch of complete tiles, stored as NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch, similarity: JaccardSimilarity) -> None:
        self._similarity = similarity
        self._max_odd_bits = similarity.max_odd_bits
        (
            self._tile,
            self._is_row,
            self._bucket,
            self._ids,
            self._root,
            self._outsider,
            self._size,
        ) = (np.asarray(column) for column in batch.columns[:7])
        self._sketch, self._parity, self._bands = (
            column.flatten().to_numpy().reshape(len(batch), -1)
            for column in batch.columns[7:]
        )

    def nearest(self, quota: float) -> Iterator[Columns]:
        for tile_start, tile_end in pairwise(run_offsets(self._tile).tolist()):
            is_row = self._is_row[tile_start:tile_end]
            rows = tile_start + np.flatnonzero(is_row)
            columns = tile_start + np.flatnonzero(~is_row)
            for start in range(0, len(rows), _ROWS_PER_STEP):
                a, b = self._candidates(rows[start : start + _ROWS_PER_STEP], columns)
                if len(a):
                    counts = np.diff(run_offsets(a))
                    in_quota = concat_ranges(np.zeros_like(counts), counts) < quota
                    yield self._ids[a[in_quota]], self._ids[b[in_quota]], np.repeat(
                        counts > quota, counts
                    )[in_quota]

    def _candidates(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs, sorted by row and then by sketch Hamming distance."""
        sketch_distance = _count_bits(self._sketch[rows, None] ^ self._sketch[columns])
        # Emit each pair once: two ``outsider`` members appear in both orders, and a pair recurs in every shared band.
        is_eligible = (self._root[rows, None] > self._root[columns]) | ~self._outsider[
            columns
        ]
        i, j = np.nonzero(is_eligible & (sketch_distance <= self._max_odd_bits))
        order = np.lexsort((sketch_distance[i, j], i))
        a, b = rows[i[order]], columns[j[order]]
        parity_distance = _count_bits(self._parity[a] ^ self._parity[b])
        may_match = self._similarity.may_differ_by(
            parity_distance, self._size[a] + self._size[b]
        )
        a, b = a[may_match], b[may_match]
        is_first_shared_band = (
            self._bands[a, (self._bands[a] == self._bands[b]).argmax(axis=1)]
            == self._bucket[a]
        )
        return a[is_first_shared_band], b[is_first_shared_band]


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps.view(np.uint64)).sum(axis=-1, dtype=np.int64)
