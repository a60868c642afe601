"""SentencePiece BPE encoding (dynamic programming over prefixes) and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*: encoding the
pair's concatenated text yields the same two tokens. Each prefix of a text therefore has exactly one valid last token:
the piece ending there that is compatible with the preceding token. An Aho-Corasick automaton finds the candidate
pieces ending at each byte, the prefix table stores the compatible one, and the token ids are recovered by
backtracking from the end. Runtime is linear in the text length.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from stillhere.llm.arrays import (
    as_binary,
    as_lists,
    as_objects,
    lengths_to_offsets,
    flatten_bytes,
    mix64,
    concat_ranges,
    row_sums,
)
from stillhere.llm.batches import Columns, shared, normalize_text, with_computed_columns
from stillhere.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel

_NO_PIECE = -1


def encode(docs_df: DataFrame, model_path: str, round_trip: bool = False) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns, matching the SentencePiece library's output without BOS or EOS ids.

    If ``round_trip`` is set, also add ``decoded``, the result of ``decode`` on those ids, in the same pass. Null and
    empty texts produce no ids. Merge score ties go to the leftmost pair. Rows are encoded independently with no
    shuffle, so ``doc_id`` may be null or duplicated.
    """
    codec = _broadcast_codec(docs_df, model_path)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = codec.value.encode(texts)
        columns = [as_lists(ids, offsets), np.diff(offsets)]
        return [*columns, codec.value.decode(ids, offsets)] if round_trip else columns

    schema = "ids array<int>, n_tokens long" + (
        ", decoded string" if round_trip else ""
    )
    return with_computed_columns(docs_df, normalize_text(), encode_batch, schema)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text for ``ids``, matching the SentencePiece library's output.

    A null or empty array decodes to an empty string, and null elements are skipped. Control ids produce no text, and
    each invalid UTF-8 byte becomes U+FFFD. Out-of-vocabulary ids decode as the unknown piece.
    """
    codec = _broadcast_codec(df, model_path)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return [
            codec.value.decode(
                id_lists.flatten().to_numpy(),
                lengths_to_offsets(id_lists.value_lengths().to_numpy()),
            )
        ]

    ids = coalesce(array_compact(col("ids").cast("array<long>")), array())
    return with_computed_columns(df, ids, decode_batch, "decoded string")


def _broadcast_codec(df: DataFrame, model_path: str) -> Broadcast:
    return shared(df.sparkSession, Codec(PieceModel(model_path)))


class Codec:
    """Encodes and decodes batches of rows. The large lookup tables are built lazily on each worker, not broadcast."""

    # Sentinel for control pieces, which have no text but terminate a byte sequence. It never occurs in valid UTF-8.
    _BREAK = 0xFF

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._table: PrefixTable | None = None
        self._surfaces = pa.array(
            map(self._surface, range(len(model.pieces))), pa.large_binary()
        )
        kinds = np.array(model.kinds)
        self._is_control = kinds == CONTROL
        self._starts_with_space = (kinds == NORMAL) & [
            piece.startswith(" ") for piece in model.pieces
        ]
        (self._unknown,) = model.ids_of(UNKNOWN)
        self._repairs = {
            0xDC00 + byte: "" if byte == self._BREAK else "�"
            for byte in range(0x80, 0x100)
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Each distinct pre-token is encoded only once."""
        self._table = self._table or PrefixTable(self._model)
        pre_tokens = self._model.pre_tokens(texts)
        ids, offsets = self._table.encode(*flatten_bytes(pre_tokens.distinct))
        lengths = np.diff(offsets)[pre_tokens.ids]
        return ids[concat_ranges(offsets[pre_tokens.ids], lengths)], lengths_to_offsets(
            row_sums(lengths, pre_tokens.bounds)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = [
            self._text(text_bytes)
            for text_bytes in as_objects(as_binary(data, piece_offsets[offsets]))
        ]
        # Strip the dummy prefix (the leading space added during encoding) from the first non-control piece.
        for row_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            first_id = next(
                (
                    piece_id
                    for piece_id in ids[start:end]
                    if not self._is_control[piece_id]
                ),
                self._unknown,
            )
            if self._starts_with_space[first_id]:
                texts[row_idx] = texts[row_idx][1:]
        return texts

    def _surface(self, piece_id: int) -> bytes:
        text = self._model.pieces[piece_id]
        kind = self._model.kinds[piece_id]
        if kind == BYTE:
            # Map 0xFF to 0xFE, which is also invalid UTF-8, to reserve 0xFF for the sentinel.
            return bytes([min(_parse_byte_piece(text), self._BREAK - 1)])
        return {
            NORMAL: text.encode(),
            UNKNOWN: self._model.unknown_surface,
            CONTROL: bytes([self._BREAK]),
        }[kind]

    def _text(self, text_bytes: bytes) -> str:
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return text_bytes.decode(errors="surrogateescape").translate(self._repairs)


class PrefixTable:
    """Computes the last token of every prefix, one byte at a time, vectorized across a batch of pre-tokens."""

    # With this many active pre-tokens or fewer, a plain Python loop is faster than a vectorized step.
    _FEW = 12

    def __init__(self, model: PieceModel) -> None:
        self._automaton = PieceAutomaton(model)
        self._pairs = PairCompatibilityChecker(model)
        self._byte_ids = np.array(
            sorted(
                model.ids_of(BYTE),
                key=lambda piece_id: _parse_byte_piece(model.pieces[piece_id]),
            ),
            np.int32,
        )
        self._sizes = np.array([len(piece.encode()) for piece in model.pieces])
        self._sizes[self._byte_ids] = 1

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and their offsets for the non-empty pre-tokens ``data[offsets[i]:offsets[i + 1]]``."""
        # Prepend a slot to each pre-token for its empty prefix. Positions where no piece ends use byte fallback.
        data = np.insert(data, offsets[:-1], 0)
        offsets = offsets + np.arange(len(offsets))
        last_tokens = self._byte_ids[data]
        self._fill(last_tokens, data, offsets[:-1] + 1, offsets[1:])
        is_token_end = self._walk_back(last_tokens, offsets[1:] - 1, offsets[:-1])
        return last_tokens[is_token_end], lengths_to_offsets(is_token_end)[offsets]

    def _fill(
        self,
        last_tokens: np.ndarray,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        automaton = self._automaton
        states = np.zeros(len(positions), np.int64)
        while len(positions) > self._FEW:
            states = automaton.moves[states, data[positions]]
            pending_positions = positions
            candidates = automaton.longest[states]
            while (has_candidate := candidates != _NO_PIECE).any():
                pending_positions = pending_positions[has_candidate]
                candidates = candidates[has_candidate]
                is_compatible = self._pairs.all_of(
                    last_tokens[pending_positions - self._sizes[candidates]], candidates
                )
                last_tokens[pending_positions[is_compatible]] = candidates[
                    is_compatible
                ]
                candidates = np.where(
                    is_compatible, _NO_PIECE, automaton.shorter[candidates]
                )
            is_active = positions + 1 < ends
            positions = positions[is_active] + 1
            ends = ends[is_active]
            states = states[is_active]
        for start, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist(), strict=True
        ):
            self._fill_one(last_tokens, data, range(start, end), state)

    def _fill_one(
        self, last_tokens: np.ndarray, data: np.ndarray, positions: range, state: int
    ) -> None:
        automaton = self._automaton
        for pos in positions:
            state = automaton.moves.item(state, data.item(pos))
            candidate = automaton.longest.item(state)
            while candidate != _NO_PIECE and not self._pairs.one(
                last_tokens.item(pos - self._sizes.item(candidate)), candidate
            ):
                candidate = automaton.shorter.item(candidate)
            if candidate != _NO_PIECE:
                last_tokens[pos] = candidate

    def _walk_back(
        self, last_tokens: np.ndarray, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Backtrack from the end of each pre-token and return a mask of the positions where its tokens end."""
        is_token_end = np.zeros(len(last_tokens), bool)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._sizes[last_tokens[positions]]
            is_active = positions > starts
            positions = positions[is_active]
            starts = starts[is_active]
        return is_token_end


class PieceAutomaton:
    """A byte-level Aho-Corasick automaton over the pieces, with a dense transition table in ``moves``.

    ``longest[state]`` is the longest piece ending at a state, and ``shorter[piece_id]`` is the next-longest match.
    """

    def __init__(self, model: PieceModel) -> None:
        piece_to_id = {
            model.pieces[piece_id].encode(): piece_id
            for piece_id in model.ids_of(NORMAL)
        }
        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            },
            key=len,
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        depths = np.array([len(prefix) for prefix in prefixes])
        parents = np.array([prefix_to_state[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])

        self.moves = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        self.longest = np.array(
            [piece_to_id.get(prefix, _NO_PIECE) for prefix in prefixes]
        )
        self.shorter = np.full(len(model.pieces), _NO_PIECE)
        failure_links = np.zeros(len(prefixes), np.int64)
        for depth in range(depths[-1] + 1):
            level = np.flatnonzero(depths == depth)
            children = np.flatnonzero(depths == depth + 1)
            self.moves[level] = self.moves[failure_links[level]]
            failure_links[children] = self.moves[
                parents[children], last_bytes[children]
            ]
            self.moves[parents[children], last_bytes[children]] = children
            exact_matches = self.longest[children]
            suffix_matches = self.longest[failure_links[children]]
            self.shorter[exact_matches[exact_matches != _NO_PIECE]] = suffix_matches[
                exact_matches != _NO_PIECE
            ]
            self.longest[children] = np.where(
                exact_matches != _NO_PIECE, exact_matches, suffix_matches
            )


class PairCompatibilityChecker:
    """Checks whether two tokens are compatible, memoizing the results in a fixed-size direct-mapped cache."""

    _SLOTS = 2**21

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._scores = {
            model.pieces[piece_id]: model.scores[piece_id]
            for piece_id in model.ids_of(NORMAL)
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._offsets = (
            mix64(np.arange(len(model.pieces), dtype=np.uint64)) % self._SLOTS
        ).astype(np.int64)
        # Each entry packs the pair key into the high bits and the result into the lowest bit.
        self._cache = np.full(self._SLOTS, -1)

    def all_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) << 30 | right_ids
        entries = self._cache[self._offsets[left_ids] ^ right_ids]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            missing_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = np.array(
                [self.one(*divmod(key, 2**30)) for key in missing_keys.tolist()]
            )[inverse]
        return entries & 1 == 1

    def one(self, left_id: int, right_id: int) -> bool:
        pair_key = left_id << 30 | right_id
        slot = self._offsets.item(left_id) ^ right_id
        entry = self._cache.item(slot)
        if entry >> 1 != pair_key:
            self._cache[slot] = entry = 2 * pair_key + self._replay(left_id, right_id)
        return entry & 1 == 1

    def _replay(self, left_id: int, right_id: int) -> bool:
        """Replay both tokens' merges in order and check that no merge across their boundary takes priority."""
        right_history = self._history(right_id)
        if right_history[-1][1] != self._model.pieces[right_id]:
            return False
        if self._model.kinds[left_id] == BYTE:
            return True
        left_history = self._history(left_id)
        i = j = 0
        while True:
            (left_score, _, left_end), (right_score, right_start, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_end + right_start, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each step of BPE-encoding the piece's text."""
        if piece_id not in self._histories:
            symbols = list(self._model.pieces[piece_id])
            steps = []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((best_score, symbols[0], symbols[-1]))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece_id] = steps
        return self._histories[piece_id]


def _parse_byte_piece(piece: str) -> int:
    """Parse a byte piece such as ``<0x0A>`` into its integer value."""
    return int(piece[1:-1], 16)
