"""Tokenize a batch of texts into words and assign collision-free integer ids to words and shingles."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from stillhere.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    flatten_bytes,
    ngram_hashes,
    row_indices,
    concat_ranges,
)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space and 0x09 to 0x0D)."""
    return (data != 0x20) & (data - np.uint8(0x09) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is stable across processes."""
    return pd.util.hash_array(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    data, offsets = _flatten_with_newlines(texts)
    is_word_byte = not_space(data)
    return np.diff(
        np.flatnonzero(is_word_byte[:-1] > is_word_byte[1:]).searchsorted(offsets)
    )


def _flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    newline = pa.scalar("\n", texts.type)
    empty = pa.scalar("", texts.type)
    return flatten_bytes(pc.binary_join_element_wise(texts, empty, newline))


class TokenizedTexts:
    """A batch of texts split into words, where a word is a maximal run of bytes matching ``is_word_byte``.

    ``ids`` holds each word's index in ``vocabulary``; the words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> None:
        self._data, self._text_starts = _flatten_with_newlines(texts)
        self._edges = np.flatnonzero(np.diff(is_word_byte(self._data), prepend=False))
        self.bounds = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.bounds)
        encoded = self._every_other_run(0).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.view(pa.large_string())

    def gaps(self) -> pa.Array:
        """Return the separator between each word and the next. A newline is appended to each text."""
        return self._every_other_run(1)

    def hashes(self) -> np.ndarray:
        return hash_texts(self.vocabulary)[self.ids]

    def spans(self) -> np.ndarray:
        """Return each word's start and exclusive end as code point offsets within its text."""
        continuation_idx = np.flatnonzero(self._data & 0xC0 == 0x80)
        word_offsets = self._edges - np.searchsorted(continuation_idx, self._edges)
        text_offsets = self._text_starts - np.searchsorted(
            continuation_idx, self._text_starts
        )
        return (
            word_offsets.reshape(-1, 2)
            - np.repeat(text_offsets[:-1], self.counts)[:, None]
        )

    def _every_other_run(self, start: int) -> pa.Array:
        runs = as_binary(self._data, np.append(self._edges, len(self._data)))
        return runs.take(np.arange(start, len(runs), 2))


class Shingles:
    """Word n-grams of size ``length`` for each text. A shorter text with at least one word yields a single shingle.

    The shingles of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, words: TokenizedTexts, length: int) -> None:
        self._words = words
        self._length = length
        self.counts = np.maximum(words.counts - length + 1, words.counts > 0)
        self.bounds = lengths_to_offsets(self.counts)
        # Pad each text with an out-of-vocabulary id so that short texts still form a complete shingle.
        pad_id = len(words.vocabulary)
        self._padded = np.insert(
            words.ids, np.repeat(words.bounds[1:], length - 1), pad_id
        )
        self._starts = concat_ranges(
            lengths_to_offsets(words.counts + length - 1)[:-1], self.counts
        )

    def hashes(self) -> np.ndarray:
        """Return 64-bit shingle hashes that are comparable across tasks."""
        word_hashes = np.append(hash_texts(self._words.vocabulary), np.uint64(0))
        return ngram_hashes(word_hashes[self._padded], self._length)[self._starts]

    def numbers(self, groups: np.ndarray | None = None) -> pd.Index:
        """Return a collision-free id for each (group, shingle) pair. By default, each text is its own group."""
        ids = (
            row_indices(self.bounds)
            if groups is None
            else np.repeat(groups, self.counts)
        )
        base = len(self._words.vocabulary) + 1
        for offset in range(self._length):
            if (int(ids.max(initial=0)) + 1) * base >= 2**63:
                ids = pd.factorize(ids)[0]
            ids = ids * base + self._padded[self._starts + offset]
        return pd.Index(ids)
