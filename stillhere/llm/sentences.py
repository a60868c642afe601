"""Split texts into sentences of normalized words, reversing obfuscation used to evade profanity filters."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stillhere.llm.arrays import (
    as_objects,
    lengths_to_offsets,
    run_start_mask,
    flatten_bytes,
    concat_ranges,
    row_sums,
)
from stillhere.llm.words import TokenizedTexts

MAX_WORD_LENGTH = 24
MAX_SENTENCE_LENGTH = 32

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
_SENTENCE_ENDS = b".!?"
_MIN_SPELLED_OUT_LETTERS = 4


class Sentences:
    """The sentences in a batch of texts, each stored as its distinct words, lowercased and stripped of symbols.

    For example, both ``I.d.1.o.t`` and ``i d i o t`` yield ``idiot``. A sentence ends at ``.``, ``!``, ``?`` or a line
    break, or after ``MAX_SENTENCE_LENGTH`` words. Words longer than ``MAX_WORD_LENGTH`` characters are split into
    overlapping chunks.

    Sentence ``j`` contains the words ``vocabulary[ids[word_bounds[j]:word_bounds[j + 1]]]``, and text ``i`` contains
    the sentences ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts)
        sentence_ids = _sentence_indices(words)
        normalized = _normalize_words(words.vocabulary).dictionary_encode()
        self.n_words = words.counts
        self.bounds = lengths_to_offsets(run_start_mask(sentence_ids))[words.bounds]
        self.vocabulary = as_objects(normalized.dictionary)
        word_ids = normalized.indices.to_numpy()[words.ids]
        word_lengths = pc.utf8_length(normalized.dictionary).to_numpy()[word_ids]
        self._join_spelled_out(word_ids, word_lengths == 1, sentence_ids)
        word_ids, sentence_ids = self._cut_long_words(word_ids, sentence_ids)

        is_first = ~pd.Index(
            sentence_ids * len(self.vocabulary) + word_ids
        ).duplicated()
        self.ids = word_ids[is_first]
        self.word_bounds = lengths_to_offsets(np.bincount(sentence_ids[is_first]))

    def __len__(self) -> int:
        return len(self.word_bounds) - 1

    def words_of(self, sentence_id: int) -> list[str]:
        return [
            self.vocabulary[word_id]
            for word_id in self.ids[
                self.word_bounds[sentence_id] : self.word_bounds[sentence_id + 1]
            ]
        ]

    def fold(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by sentence, given one value or row of values per vocabulary word."""
        return operation.reduceat(values[self.ids], self.word_bounds[:-1])

    def _join_spelled_out(
        self, word_ids: np.ndarray, is_letter: np.ndarray, sentence_ids: np.ndarray
    ) -> None:
        """Replace the first token in a run of single letters with the word they spell, in place."""
        letter_indices = np.flatnonzero(is_letter)
        run_starts = np.flatnonzero(
            run_start_mask(
                letter_indices - np.arange(len(letter_indices)),
                sentence_ids[letter_indices],
            )
        )
        counts = np.diff(run_starts, append=len(letter_indices))
        for start, count in zip(
            letter_indices[run_starts[counts >= _MIN_SPELLED_OUT_LETTERS]],
            counts[counts >= _MIN_SPELLED_OUT_LETTERS],
            strict=True,
        ):
            self.vocabulary.append(
                "".join(
                    self.vocabulary[letter_id]
                    for letter_id in word_ids[start : start + count]
                )
            )
            word_ids[start] = len(self.vocabulary) - 1

    def _cut_long_words(
        self, word_ids: np.ndarray, sentence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_lengths = np.fromiter(
            map(len, self.vocabulary), np.int64, len(self.vocabulary)
        )
        first_chunk_ids = np.arange(len(word_lengths))
        chunk_counts = np.ones_like(word_lengths)
        stride = MAX_WORD_LENGTH // 2
        for word_id in np.flatnonzero(word_lengths > MAX_WORD_LENGTH).tolist():
            word, self.vocabulary[word_id] = self.vocabulary[word_id], ""
            chunks = dict.fromkeys(
                word[start : start + MAX_WORD_LENGTH]
                for start in range(0, len(word) - stride, stride)
            )
            first_chunk_ids[word_id], chunk_counts[word_id] = len(self.vocabulary), len(
                chunks
            )
            self.vocabulary.extend(chunks)
        return concat_ranges(
            first_chunk_ids[word_ids], chunk_counts[word_ids]
        ), np.repeat(sentence_ids, chunk_counts[word_ids])


def _normalize_words(words: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    cleaned = lowercased.filter(has_non_alpha)
    for symbol, letter in _LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, symbol, letter)
    return pc.replace_with_mask(
        lowercased,
        has_non_alpha,
        pc.replace_substring_regex(cleaned, r"[^\pL\pN]+", ""),
    )


def _sentence_indices(words: TokenizedTexts) -> np.ndarray:
    """Return the sentence index of each word."""
    data, offsets = flatten_bytes(words.vocabulary)
    gaps, gap_offsets = flatten_bytes(words.gaps())
    is_sentence_end = np.isin(data[offsets[1:] - 1], list(_SENTENCE_ENDS))[
        words.ids
    ] | (row_sums(gaps == 0x0A, gap_offsets) > 0)
    lengths = np.diff(np.flatnonzero(is_sentence_end), prepend=-1)
    return (
        concat_ranges(np.zeros_like(lengths), lengths) % MAX_SENTENCE_LENGTH == 0
    ).cumsum() - 1
