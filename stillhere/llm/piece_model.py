"""Load a SentencePiece BPE vocabulary and pre-tokenize text without changing the resulting token ids."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillhere.llm.arrays import as_binary, flatten_bytes

SPACE_MARK = "▁"

# Piece types and protobuf field numbers from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded UTF-8 pre-tokens. Text ``i`` consists of ``distinct[ids[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """The vocabulary of a ``.model`` file, with whitespace markers replaced by plain spaces.

    The file is read only by the calling process. It must be a BPE model with byte fallback, no normalization other
    than a leading space, and no user-defined pieces. Other models are rejected because their token ids would be wrong.
    """

    def __init__(self, path: str) -> None:
        self._serialized = Path(path).read_bytes()
        fields = list(_parse_protobuf_fields(self._serialized))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        specs = {
            field_number: dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number != _PIECE
        }
        self.pieces = [
            piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces
        ]
        self.scores = [piece.get(_PIECE_SCORE, 0.0) for piece in pieces]
        self.kinds = [piece.get(_PIECE_KIND, NORMAL) for piece in pieces]
        if not _is_plain_bpe(specs) or not set(self.kinds) <= {
            NORMAL,
            UNKNOWN,
            CONTROL,
            BYTE,
        }:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        self.unknown_surface = specs[_TRAINER].get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._may_cut = self._unmerged_byte_pairs()

    def ids_of(self, kind: int) -> list[int]:
        return [
            piece_id
            for piece_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def without_leading_space(self) -> bytes:
        """Return the serialized model with the dummy prefix disabled, so SentencePiece can encode single pre-tokens.

        Appending the setting is enough because later protobuf fields override earlier ones.
        """
        return self._serialized + bytes(
            [_NORMALIZER << 3 | 2, 2, _DUMMY_PREFIX << 3, 0]
        )

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Split texts between characters that are not adjacent in any piece and therefore can never merge."""
        unescaped = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_join_element_wise(
            pa.scalar("", texts.type), unescaped, pa.scalar(" ", texts.type)
        )
        data, text_offsets = flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = as_binary(data, boundaries).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def _unmerged_byte_pairs(self) -> np.ndarray:
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        data = np.frombuffer(
            b"\xff".join(
                self.pieces[piece_id].encode() for piece_id in self.ids_of(NORMAL)
            ),
            np.uint8,
        )
        can_split = np.ones((256, 256), bool)
        can_split[data[:-1], data[1:]] = False
        can_split[:, 0x80:0xC0] = False
        return can_split.ravel()


def _is_plain_bpe(specs: dict[int, dict]) -> bool:
    trainer = specs.get(_TRAINER, {})
    normalizer = specs.get(_NORMALIZER, {})
    required = (
        trainer.get(_MODEL_TYPE) == _BPE,
        trainer.get(_BYTE_FALLBACK),
        normalizer.get(_DUMMY_PREFIX, True),
        normalizer.get(_ESCAPE_SPACES, True),
    )
    unsupported = (
        trainer.get(_SPACE_AS_SUFFIX),
        normalizer.get(_SQUEEZE_SPACES, True),
        normalizer.get(_CHARACTER_MAP),
        specs.get(_DENORMALIZER, {}).get(_CHARACTER_MAP),
    )
    return all(required) and not any(unsupported)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message of varint, float and length-delimited fields."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        elif tag & 7 == 2:
            length, offset = _read_varint(message, offset)
            value = message[offset : offset + length]
            offset = offset + length
        elif tag & 7 == 5:
            (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
        else:
            raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
