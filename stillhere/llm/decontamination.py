"""Detect exact or edited benchmark items in training documents using rare n-gram seeds and Smith-Waterman alignment.

N-gram rarity is based on the corpus frequencies of its words rather than its own count, so an item that has leaked
into a million documents keeps its seeds. Word frequencies are computed once, regardless of benchmark size. The
benchmark is then broadcast in blocks of bounded size, and each block is matched to every document in a map-side join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    sort_array,
    struct,
)

from stillhere.llm.arrays import ngram_hashes, row_indices, concat_ranges, run_offsets
from stillhere.llm.batches import (
    Columns,
    map_slices,
    map_partitions,
    temp_column_name,
    shared,
    normalize_text,
    rows_to_columns,
    left_join_results,
)
from stillhere.llm.copies import text_digest
from stillhere.llm.words import TokenizedTexts, alphanumeric, hash_texts
from stillhere.session import create_small_dataframe
from stillhere.sources.scratch import ScratchSpace

# Alignment scoring: the reward for a matching word, and the penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

# Number of hash buckets for word counts. Collisions can only overestimate a word's frequency, on average by 15
# millionths of the corpus. The rarer half of an item's n-grams are always used as seeds.
_WORD_SLOTS = 2**16

_HIT_SCHEMA = (
    "digest binary, item_id long, similarity double, score int, start int, end int"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Detection thresholds. An item has leaked if an alignment reaches ``min_similarity`` of the exact-match score.

    The required score is at least that of ``min_words`` matching words (or of the whole item, if it is shorter) and
    at most that of ``enough_words``. An item's seeds are its n-grams of ``seed_words`` words with a joint word
    frequency under ``max_seed_chance``, regardless of how many items contain them, and always include the rarer half.
    So that shared n-grams cannot displace those unique to the item, the rarest unique n-grams are also seeds, up to
    half of the item's n-grams.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-8
    min_similarity: float = 0.4
    min_words: int = 8
    enough_words: int = 25
    block_chars: int = 2**22

    def needed_score(self, n_words: int) -> float:
        return MATCH * min(
            max(self.min_similarity * n_words, self.min_words),
            self.enough_words,
            n_words,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``leaks``, the matching ``benchmark`` items (``item_id``, ``text``), and a ``contaminated`` flag to ``docs``.

    Each leak has an ``item_id``, a ``similarity`` of at most 1, a ``score``, and the ``start`` and exclusive ``end``
    of the passage in code points. Only the best passage per item is reported (the first on ties), and leaks are sorted
    by item. Matching ignores case and punctuation. Null and empty texts are never contaminated. Items shorter than a
    seed never match, and duplicate items count once. Results depend only on the text, so ids may be null or duplicated.
    """
    joined = left_join_results(
        docs, _find_leaks_by_text(docs, benchmark, rules), digest=text_digest()
    )
    return joined.withColumns(
        {"leaks": coalesce("leaks", array()), "contaminated": isnotnull("leaks")}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, without adding any columns."""
    digest_col = temp_column_name()
    contaminated = _find_leaks_by_text(docs, benchmark, rules).select(
        col("digest").alias(digest_col)
    )
    return (
        docs.withColumn(digest_col, text_digest())
        .join(contaminated, digest_col, "anti")
        .drop(digest_col)
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, start and exclusive end of the best local alignment in ``passage``, using linear memory.

    Each cell packs its score into the high bits and the start of its alignment into the low bits.
    """
    score_unit = 1 << 32
    initial_row = np.arange(len(passage) + 1)
    gap_costs = initial_row * PENALTY * score_unit
    row = best = initial_row
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_unit, -PENALTY * score_unit
        )
        row = np.maximum(row - PENALTY * score_unit, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        best = np.maximum(best, row)
    end = int((best // score_unit).argmax())
    return *divmod(int(best[end]), score_unit), end


class _HashedWords:
    """Word hashes for a batch of texts, ignoring case and punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        # Replace each non-ASCII symbol with a single space to preserve character offsets.
        self.words = TokenizedTexts(
            pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " "),
            alphanumeric,
        )
        self.vocabulary = hash_texts(pc.utf8_lower(self.words.vocabulary))
        self.hashes = self.vocabulary[self.words.ids]
        self.bounds = self.words.bounds

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of each n-gram."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.words.counts - length + 1, 0)
        )
        return starts, ngram_hashes(self.hashes, length)[starts]


class _SeedIndex:
    """Inverted index from seed n-grams to their positions in a block of benchmark items."""

    def __init__(
        self,
        item_ids: list,
        items: _HashedWords,
        frequencies: np.ndarray,
        shared_ngrams: np.ndarray,
        rules: ContaminationRules,
    ) -> None:
        self._item_ids = item_ids
        self._words = items.hashes
        self._bounds = items.bounds
        self._rules = rules
        starts, hashes = items.grams(rules.seed_words)
        ngrams = pd.DataFrame(
            {"hash": hashes, "item": row_indices(items.bounds)[starts], "place": starts}
        )
        ngrams["chance"] = np.prod(
            [frequencies[starts + offset] for offset in range(rules.seed_words)], axis=0
        )
        # One occurrence per item is enough to anchor the alignment.
        ngrams = ngrams.drop_duplicates(["hash", "item"])
        ngrams["own_chance"] = ngrams["chance"].mask(
            is_shared := ngrams["hash"].isin(shared_ngrams), 1.0
        )
        medians = ngrams.groupby("item")[["chance", "own_chance"]].transform("median")
        is_rare = ngrams["chance"] <= medians["chance"].clip(
            lower=rules.max_seed_chance
        )
        seeds = ngrams[
            is_rare | (~is_shared & (ngrams["chance"] <= medians["own_chance"]))
        ].sort_values("hash")
        self._places = seeds["place"].to_numpy()
        self._postings = run_offsets(seeds["hash"].to_numpy())
        self._seeds = pd.Index(seeds["hash"].unique())

    def search(self, batch: pa.RecordBatch) -> Columns:
        texts = _HashedWords(batch["text"])
        rows, items, diagonals = self._join(texts)
        hits = []
        for first, last in pairwise(run_offsets(rows, items).tolist()):
            row, item = rows[first], items[first]
            words = self._words[self._bounds[item] : self._bounds[item + 1]]
            score, start, end = _find_best_passage(
                words, texts.hashes, diagonals[first:last], *texts.bounds[row : row + 2]
            )
            if score >= self._rules.needed_score(len(words)):
                hits.append(
                    (
                        row,
                        self._item_ids[item],
                        score / (MATCH * len(words)),
                        score,
                        start,
                        end - 1,
                    )
                )
        if not hits:
            return rows_to_columns([], 6)
        rows, *hit_columns, first_words, last_words = map(
            list, rows_to_columns(hits, 6)
        )
        spans = texts.words.spans()
        return (
            batch["digest"].take(rows),
            *hit_columns,
            spans[first_words, 0],
            spans[last_words, 1],
        )

    def _join(self, texts: _HashedWords) -> np.ndarray:
        """Return distinct (text, item, diagonal) seed matches. The diagonal is the item's implied starting word."""
        starts, hashes = texts.grams(self._rules.seed_words)
        seeds = self._seeds.get_indexer(hashes)
        starts = starts[seeds >= 0]
        seeds = seeds[seeds >= 0]
        n_postings = self._postings[seeds + 1] - self._postings[seeds]
        starts = np.repeat(starts, n_postings)
        positions = self._places[concat_ranges(self._postings[seeds], n_postings)]
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        items = np.searchsorted(self._bounds, positions, "right") - 1
        return np.unique(
            [rows, items, starts - positions + self._bounds[items]], axis=1
        )


def _find_best_passage(
    item: np.ndarray, words: np.ndarray, diagonals: np.ndarray, low: int, high: int
) -> tuple[int, ...]:
    """Return the best alignment in ``words[low:high]``, searching each seed cluster padded by the item's length."""
    best = (0, 0, 0)
    for cluster in np.split(
        diagonals, np.flatnonzero(np.diff(diagonals) > 3 * len(item)) + 1
    ):
        window_start = max(cluster[0] - len(item), low)
        window_end = min(cluster[-1] + 2 * len(item), high)
        score, start, end = smith_waterman(item, words[window_start:window_end])
        if score > best[0]:
            best = (score, window_start + start, window_start + end)
    return best


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(text_digest().alias("digest"), normalize_text().alias("text"))
    with ScratchSpace(spark, "leaks") as scratch:
        corpus_frequencies = _compute_word_frequencies(texts)
        blocks = _split_into_blocks(
            _prepare_items(benchmark, rules.seed_words, scratch), rules.block_chars
        )
        block_hits = [
            _search_block(texts, block, corpus_frequencies, rules, scratch)
            for block in blocks
        ]
        hits = reduce(
            DataFrame.union, block_hits, create_small_dataframe(spark, [], _HIT_SCHEMA)
        ).distinct()
        leaks = sort_array(collect_list(struct(*hits.columns[1:])))
        return scratch.result(hits.groupBy("digest").agg(leaks.alias("leaks")))


def _prepare_items(
    benchmark: DataFrame, seed_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each item's id, its text, and the hashes of the n-grams it shares with any other benchmark text."""

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        hashed = _HashedWords(batch["text"])
        starts, hashes = hashed.grams(seed_words)
        return batch["digest"].take(row_indices(hashed.bounds)[starts]), hashes.view(
            np.int64
        )

    items = benchmark.select(
        col("item_id").cast("long"),
        normalize_text().alias("text"),
        text_digest().alias("digest"),
    )
    ngrams = map_slices(items, extract_ngrams, "digest binary, hash long")
    shared_ngrams = scratch.save(
        ngrams.distinct().groupBy("hash").count().where("count > 1")
    )
    by_text = scratch.save(
        ngrams.join(shared_ngrams, "hash")
        .groupBy("digest")
        .agg(collect_set("hash").alias("hashes"))
    )
    return items.join(by_text, "digest", "left").select(
        "item_id", "text", coalesce("hashes", array())
    )


def _split_into_blocks(items: DataFrame, max_chars: int) -> Iterator[list[tuple]]:
    """Yield the items in blocks of at most ``max_chars`` characters. An oversized item gets its own block."""
    block, size = [], 0
    for item_id, text, shared_ngrams in items.toLocalIterator():
        if block and size + len(text) > max_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text, np.array(shared_ngrams, np.int64).view(np.uint64)))
        size += len(text) + 1
    if block:
        yield block


def _search_block(
    texts: DataFrame,
    block: list[tuple],
    corpus_frequencies: np.ndarray,
    rules: ContaminationRules,
    scratch: ScratchSpace,
) -> DataFrame:
    item_ids, item_texts, shared_ngrams = rows_to_columns(block, 3)
    items = _HashedWords(pa.array(item_texts, pa.large_string()))
    frequencies = corpus_frequencies[items.hashes % _WORD_SLOTS]
    index = shared(
        texts.sparkSession,
        _SeedIndex(item_ids, items, frequencies, np.concatenate(shared_ngrams), rules),
    )
    hits = scratch.save(
        map_slices(texts, lambda batch: index.value.search(batch), _HIT_SCHEMA)
    )
    index.unpersist()
    return hits


def _compute_word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the relative corpus frequency of each word hash bucket. Each task emits at most one count per bucket."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_WORD_SLOTS, np.int64)
        for hashed in (_HashedWords(batch["text"]) for batch in batches):
            np.add.at(
                counts, hashed.vocabulary % _WORD_SLOTS, np.bincount(hashed.words.ids)
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_partitions(texts.select("text"), count_words, "slot int, n long")
        .groupBy("slot")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(_WORD_SLOTS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return (counts + 1) / (counts.sum() + 1)
