"""Build collinear chains of exact matches between two texts, and extend them into approximate alignments."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np

from stillhere.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, row_indices

# Relaxed words-per-edit threshold for the ends of an alignment, which allows as many edits as matches.
_LOOSE_WORDS_PER_EDIT = 2

# Size of each aligner's LRU cache of extension steps (hops).
_KNOWN_HOPS = 2**11

# Number of hash slots for the words in a slice of sources. Collisions only cause false positives in the prefilter.
_WORD_SLOTS = 2**21


class Anchor(NamedTuple):
    """An exact match of ``length`` words, starting at ``start`` in the text and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickMax:
    """A Fenwick tree of (score, index) pairs that answers prefix maximum queries in logarithmic time."""

    NOTHING = (-math.inf, -1)

    def __init__(self, size: int) -> None:
        self._nodes = [self.NOTHING] * (size + 1)

    def offer(self, place: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, place + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_before(self, place: int) -> tuple[float, int]:
        nodes, best = self._nodes, self.NOTHING
        while place:
            if nodes[place] > best:
                best = nodes[place]
            place &= place - 1
        return best


class MaximalSpans:
    """A set of word spans that discards any span contained in another."""

    def __init__(self) -> None:
        self._starts, self._ends = [-1], [-1]

    def one_holds(self, start: int, end: int) -> bool:
        return self._ends[bisect_right(self._starts, start) - 1] >= end

    def add(self, start: int, end: int) -> None:
        if not self.one_holds(start, end):
            contained = slice(
                bisect_left(self._starts, start), bisect_right(self._ends, end)
            )
            self._starts[contained], self._ends[contained] = [start], [end]


def collinear_chains(anchors: Sequence[Anchor], gap_cost: float) -> list[list[Anchor]]:
    """Partition anchors into chains that advance in both texts, best first, in O(n log n) time.

    A chain's score is its total anchor length minus ``gap_cost`` per word skipped in either text. The gap penalty
    separates into one term per adjacent anchor, so the best predecessor is a prefix maximum over source end positions.
    """
    anchors = sorted(anchors)
    ends = [start + length for start, _, length in anchors]
    if not anchors or min(ends) > anchors[-1].start:
        return [
            [anchor] for anchor in sorted(anchors, key=lambda anchor: -anchor.length)
        ]
    source_ends = [source_start + length for _, source_start, length in anchors]
    positions = sorted(source_ends)
    pending = sorted(range(len(anchors)), key=ends.__getitem__, reverse=True)
    tree = FenwickMax(len(anchors))
    scores, predecessors = [], []
    for start, source_start, length in anchors:
        while ends[pending[-1]] <= start:
            index = pending.pop()
            gap_offset = gap_cost * (ends[index] + source_ends[index])
            tree.offer(
                bisect_left(positions, source_ends[index]),
                (scores[index] + gap_offset, index),
            )
        score, index = tree.best_before(bisect_right(positions, source_start))
        gain = score - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(index if gain > 0 else None)

    chains, unassigned = [], set(range(len(anchors)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def may_align(
    texts: tuple[np.ndarray, np.ndarray],
    sources: tuple[np.ndarray, np.ndarray],
    min_words: int,
    min_percent: int,
) -> np.ndarray:
    """Flag texts with a span of ``min_words`` or more words, at least ``min_percent`` of which occur in their source.

    Both inputs are (word codes, offsets) pairs, and source word order is ignored. Each word missing from the source
    costs an edit, so unflagged texts cannot have an alignment of that length.
    """

    def hash_to_slots(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        salts = np.arange(len(offsets) - 1, dtype=np.uint32) * GOLDEN_RATIO_64.astype(
            np.uint32
        )
        return (codes + np.repeat(salts, np.diff(offsets))) & (_WORD_SLOTS - 1)

    in_source = np.zeros(_WORD_SLOTS, bool)
    in_source[hash_to_slots(*sources)] = True
    rows = row_indices(texts[1])
    prefix_sums = lengths_to_offsets(
        100 * in_source[hash_to_slots(*texts)] - min_percent
    )
    # Shift each text's prefix sums far below the previous text's, so spans that cross texts always score below zero.
    before = prefix_sums[:-1] - (rows << 40)
    after = prefix_sums[1:] - (rows << 40)
    prefix_min = np.minimum.accumulate(before)[: max(len(rows) - min_words + 1, 0)]
    return (
        np.bincount(
            rows[min_words - 1 :][after[min_words - 1 :] >= prefix_min],
            minlength=len(texts[1]) - 1,
        )
        > 0
    )


class Aligner:
    """Convert anchor chains into alignments with at most one edit per ``words_per_edit`` words.

    Recent extension steps are cached because chains in repetitive texts often end in the same word sequences.
    """

    def __init__(self, max_edits: int, words_per_edit: float, min_words: int) -> None:
        self._limits = max_edits, words_per_edit, min_words
        self._hop = lru_cache(_KNOWN_HOPS)(_hop)

    def align(
        self, chain: Sequence[Anchor], text: np.ndarray, source: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield the alignments along a chain.

        An edit is a word substitution, insertion or deletion. The chain is split at every gap that needs more than
        ``max_edits``, then at its costliest gaps until each segment meets the edit rate limit. Segments are extended in
        both directions while each step meets that limit. A segment still shorter than ``min_words`` is extended with a
        relaxed threshold, provided it then reaches that length and still meets the limit overall.
        """
        max_edits, words_per_edit, min_words = self._limits
        chain = [
            a
            for a in chain
            if text[a.start : a.end].tobytes()
            == source[a.source_start : a.source_end].tobytes()
        ]
        costs = [
            edit_distance(
                text[a.end : b.start].tolist(),
                source[a.source_end : b.source_start].tolist(),
                max_edits,
            )
            for a, b in pairwise(chain)
        ]
        splits = [
            0,
            *(gap + 1 for gap, cost in enumerate(costs) if cost > max_edits),
            len(chain),
        ]
        segments = list(pairwise(splits)) if chain else []
        while segments:
            low, high = segments.pop()
            first = chain[low]
            last = chain[high - 1]
            segment_costs = costs[low : high - 1]
            if sum(segment_costs) * words_per_edit > last.end - first.start:
                split = low + segment_costs.index(max(segment_costs)) + 1
                segments += [(low, split), (split, high)]
                continue
            seed = Alignment(
                first.start,
                last.end,
                first.source_start,
                last.source_end,
                sum(segment_costs),
            )
            left_extensions, right_extensions = _ends(
                seed, text, source, self._hop, max_edits, words_per_edit
            )
            part = _expand_alignment(seed, left_extensions[-1], right_extensions[-1])
            if (n_missing := min_words - (part.end - part.start)) > 0:
                extensions = product(
                    *_ends(
                        part, text, source, self._hop, max_edits, _LOOSE_WORDS_PER_EDIT
                    )
                )
                candidates = (
                    _expand_alignment(part, left, right)
                    for left, right in extensions
                    if left[0] + right[0] >= n_missing
                )
                valid = (
                    a for a in candidates if a.end - a.start >= a.edits * words_per_edit
                )
                part = max(
                    valid,
                    key=lambda a: a.end - a.start - a.edits * _LOOSE_WORDS_PER_EDIT,
                    default=part,
                )
            yield part


def edit_distance(text: list, source: list, most: int) -> float:
    """Return the Levenshtein distance, or infinity if it exceeds ``most``."""
    if text == source:
        return 0
    if abs(len(text) - len(source)) > most:
        return math.inf
    for edits, wavefront in enumerate(islice(_wavefronts(text, source), most + 1)):
        if wavefront.get(len(source) - len(text)) == len(text):
            return edits
    return math.inf


def _ends(
    part: Alignment,
    text: np.ndarray,
    source: np.ndarray,
    step_fn: Callable,
    *limits: float,
) -> tuple[list, list]:
    """Return the candidate left and right extensions of an alignment."""
    left_extensions = _extend(
        text[: part.start][::-1], source[: part.source_start][::-1], step_fn, *limits
    )
    return [*left_extensions], [
        *_extend(text[part.end :], source[part.source_end :], step_fn, *limits)
    ]


def _expand_alignment(
    part: Alignment, left: tuple[int, int, int], right: tuple[int, int, int]
) -> Alignment:
    return Alignment(
        part.start - left[0],
        part.end + right[0],
        part.source_start - left[1],
        part.source_end + right[1],
        part.edits + left[2] + right[2],
    )


def _extend(
    text: np.ndarray,
    source: np.ndarray,
    step_fn: Callable,
    max_edits: int,
    words_per_edit: float,
) -> Iterator[tuple]:
    """Align prefixes in steps that meet the edit rate limit, yielding cumulative (text words, source words, edits)."""
    lookahead = math.ceil((max_edits + 1) * words_per_edit)
    pos = source_pos = total_edits = 0
    while True:
        yield pos, source_pos, total_edits
        ahead = text[pos : pos + lookahead]
        source_ahead = source[source_pos : source_pos + lookahead]
        if not (
            step := step_fn(
                ahead.tobytes(),
                source_ahead.tobytes(),
                text.dtype.char,
                max_edits,
                words_per_edit,
            )
        ):
            return
        pos = pos + step[0]
        source_pos = source_pos + step[1]
        total_edits = total_edits + step[2]


def _hop(
    ahead: bytes,
    source_ahead: bytes,
    word_type: str,
    max_edits: int,
    words_per_edit: float,
) -> tuple | None:
    """Return (text words, source words, edits) for the lowest-cost step that meets the edit rate limit, or None."""
    text = memoryview(ahead).cast(word_type).tolist()
    source = memoryview(source_ahead).cast(word_type).tolist()
    max_wavefronts = _edit_upper_bound(text, source, max_edits, words_per_edit) + 1
    for edits, wavefront in enumerate(
        islice(_wavefronts(text, source), max_wavefronts)
    ):
        diagonal = max(wavefront, key=wavefront.get)
        if wavefront[diagonal] >= max(edits * words_per_edit, 1):
            return wavefront[diagonal], wavefront[diagonal] + diagonal, edits
    return None


def _edit_upper_bound(
    text: list, source: list, max_edits: int, words_per_edit: float
) -> int:
    """Return an upper bound on the edits in the first valid step. An edit affects one unigram or two bigrams."""
    if text[:1] == source[:1] or set(text).isdisjoint(source):
        return 0
    ngram_size = 2 if words_per_edit > 2 else 1
    ngram_lists = [
        list(pairwise(words)) if ngram_size == 2 else words for words in (text, source)
    ]
    common = set(ngram_lists[0]).intersection(ngram_lists[1])
    positions, source_positions = (
        [i for i, ngram in enumerate(ngrams) if ngram in common]
        for ngrams in ngram_lists
    )
    n_common = min(len(positions), len(source_positions))
    for edits in range(min(max_edits, n_common), 0, -1):
        length = math.ceil(edits * words_per_edit)
        last = length - ngram_size * edits - 1
        if (
            last < n_common
            and positions[last] < length <= len(text)
            and source_positions[last] < length + edits
        ):
            return edits
    return 0


def _wavefronts(text: list, source: list) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits, yield the furthest position in ``text`` reached on each diagonal of the edit matrix."""
    n_words, n_source_words = len(text), len(source)
    min_diagonal, positions = 0, [0]
    while True:
        wavefront = {}
        for diagonal, pos in enumerate(positions, min_diagonal):
            if -n_words <= diagonal <= n_source_words:
                end = (
                    n_words
                    if n_words + diagonal < n_source_words
                    else n_source_words - diagonal
                )
                while pos < end and text[pos] == source[pos + diagonal]:
                    pos += 1
                wavefront[diagonal] = pos if pos < end else end
        yield wavefront
        min_diagonal, positions = min(wavefront) - 1, []
        below = current = -2
        for above in (*wavefront.values(), -2, -2):
            pos = (current if current > above else above) + 1
            positions.append(pos if pos > below else below)
            below, current = current, above
