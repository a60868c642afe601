"""Recursively decode a text's URL, Unicode, base64 and compression layers, tracking each character's source offset.

Decoded bytes are stored as Latin-1 strings, so a single layer type handles both text and binary content.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import zstandard

Span = tuple[int, int]

# Percent-encoded bytes.
_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")

# Source code, JSON and HTML escapes, full-width ASCII forms and zero-width characters. The last two are also matched
# as raw UTF-8 bytes, which is how they appear in a decoded layer.
_UNICODE_ESCAPE = re.compile(
    r"""[\\%]u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}|\\[\\/"'nrt]"""
    r"|&#[0-9]{1,7};|&#[xX][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos);"
    "|[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]"
    r"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf"
)
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_FULL_WIDTH_OFFSET = 0xFEE0

# ASCII text encoded as UTF-16 in either byte order: characters separated by null bytes.
_UTF16 = re.compile(r"[\t-\r -~](?:\x00[\t-\r -~]){7,}")

# At least twelve bytes in standard or URL-safe base64, on one line or wrapped as in MIME and PEM.
_DIGIT = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"{_DIGIT}{{16}}(?:{_DIGIT}{{44,60}}\r?\n(?:{_DIGIT}{{60,76}}\r?\n)*)?{_DIGIT}*={{0,2}}"
)

# A text that matches none of these patterns has no encoded layers.
ENCODED_PATTERNS = (
    _URL_ESCAPE.pattern,
    _UNICODE_ESCAPE.pattern,
    _UTF16.pattern,
    f"{_DIGIT}{{16}}",
)


def _decompress_members(
    new_decompressor: Callable, data: bytes, most: int
) -> Iterator[bytes]:
    while data and most > 0:
        decompressor = new_decompressor()
        yield (content := decompressor.decompress(data, most))
        data = decompressor.unused_data
        most = most - len(content)


def _decompress_zstd_frames(data: bytes, most: int) -> Iterator[bytes]:
    reader = zstandard.ZstdDecompressor().stream_reader(data)
    while most > 0 and (
        content := reader.read(
            min(most, zstandard.DECOMPRESSION_RECOMMENDED_OUTPUT_SIZE)
        )
    ):
        yield content
        most -= len(content)


# Magic bytes and size-limited readers for gzip/zlib, bzip2, xz and zstandard.
_COMPRESSIONS = (
    (
        (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
        partial(_decompress_members, lambda: zlib.decompressobj(zlib.MAX_WBITS | 32)),
    ),
    (b"BZh", partial(_decompress_members, bz2.BZ2Decompressor)),
    (
        b"\xfd7zXZ\x00",
        partial(_decompress_members, lambda: lzma.LZMADecompressor(memlimit=2**27)),
    ),
    (b"\x28\xb5\x2f\xfd", _decompress_zstd_frames),
)
_CORRUPT = (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError)


@dataclass(frozen=True)
class Layer:
    """A text decoded from ``parent`` by the last of ``steps``; ``to_parent`` maps its spans to spans in the parent."""

    text: str
    steps: tuple[str, ...] = ()
    parent: Layer | None = None
    to_parent: Callable[[int, int], Span] | None = None

    def child(
        self, text: str, step: str, to_parent: Callable[[int, int], Span]
    ) -> Layer:
        return Layer(text, (*self.steps, step), self, to_parent)

    def origin(self, start: int, end: int) -> Span:
        """Map the non-empty span ``start:end`` of this layer to its source span in the original document."""
        layer = self
        while layer.parent:
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return start, end


class Worklist:
    """Breadth-first iterator over a text and all its decoded layers, until decoding yields nothing new.

    Layers are deduplicated by content and source span, which breaks cycles and merges decoding paths with the same
    result. Depth is unlimited. To guard against decompression bombs, the total size of the decoded layers is capped
    at ``max_chars``; ``complete`` is set to false if the cap causes a layer to be skipped.
    """

    def __init__(self, text: str, max_chars: int) -> None:
        self._waiting = deque([Layer(text)])
        self._seen: set[tuple[bytes, Span]] = set()
        self._room = max_chars
        self.complete = True

    def __iter__(self) -> Iterator[Layer]:
        while self._waiting:
            layer = self._waiting.popleft()
            yield layer
            for children in (
                _decode_escapes(
                    layer, "url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))
                ),
                _decode_escapes(layer, "unicode", _UNICODE_ESCAPE, _decode_escape_char),
                _decode_utf16(layer),
                _decode_base64(layer),
                _decompressed(layer, self._room + 1),
            ):
                for child in children:
                    self._add(child)

    def _add(self, layer: Layer) -> None:
        if not layer.text:
            return
        dedup_key = hashlib.sha256(
            layer.text.encode(errors="surrogatepass")
        ).digest(), layer.origin(0, len(layer.text))
        if dedup_key in self._seen:
            return
        if len(layer.text) > self._room:
            self.complete = False
            return
        self._seen.add(dedup_key)
        self._room -= len(layer.text)
        self._waiting.append(layer)


def _decode_escapes(
    layer: Layer, step: str, pattern: re.Pattern, plain: Callable[[str], str]
) -> Iterator[Layer]:
    """If the layer contains escapes, yield a child layer with each one replaced by at most one character."""
    decoded_offsets, spans, n_removed = [], [], 0

    def replace_escape(match: re.Match) -> str:
        nonlocal n_removed
        character = plain(match[0])
        decoded_offsets.append(match.start() - n_removed)
        spans.append((*match.span(), len(character)))
        n_removed += len(match[0]) - len(character)
        return character

    def get_source_span(position: int) -> Span:
        if escapes_before := bisect_right(decoded_offsets, position):
            start, end, size = spans[escapes_before - 1]
            offset = position - decoded_offsets[escapes_before - 1] - size
            return (start, end) if offset < 0 else (end + offset, end + offset + 1)
        return position, position + 1

    text = pattern.sub(replace_escape, layer.text)
    if decoded_offsets:
        yield layer.child(
            text,
            step,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _decode_escape_char(escape: str) -> str:
    if not escape.isascii():
        character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
        return chr(ord(character) - _FULL_WIDTH_OFFSET) if character >= "\uff01" else ""
    if len(escape) == 2:
        return _CONTROL_ESCAPES.get(escape[1], escape[1])
    if escape.startswith("&"):
        return html.unescape(escape)
    return chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF))


def _decode_utf16(layer: Layer) -> Iterator[Layer]:
    """Yield each run of UTF-16 text with its null bytes removed."""
    if "\0" in layer.text:
        for match in _UTF16.finditer(layer.text):
            yield layer.child(
                match[0][::2], "unicode", partial(_utf16_span, match.start())
            )


def _utf16_span(offset: int, start: int, end: int) -> Span:
    return offset + 2 * start, offset + 2 * end - 1


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, since a preceding path or name can use the same alphabet."""
    for match in _BASE64.finditer(layer.text):
        run = match[0].rstrip("=")
        encoded = "".join(run.split())
        positions = range(match.start(), match.start() + len(run))
        if len(encoded) < len(run):
            positions = [
                position for position in positions if not layer.text[position].isspace()
            ]
        for shift in range(4):
            payload = (
                encoded[shift:-1]
                if (len(encoded) - shift) % 4 == 1
                else encoded[shift:]
            )
            text = base64.urlsafe_b64decode(payload + "==").decode("latin-1")
            yield layer.child(text, "base64", _base64_span_mapper(positions[shift:]))


def _base64_span_mapper(positions: range | list[int]) -> Callable[[int, int], Span]:
    return lambda start, end: (
        positions[4 * start // 3],
        positions[(4 * end - 1) // 3] + 1,
    )


def _decompressed(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Yield the decompressed content of a compressed layer, reading all members up to the first corrupt one.

    Every span of the output maps to the entire input layer.
    """
    header = layer.text[:6].encode("latin-1", "replace")
    for magic, decompress in _COMPRESSIONS:
        if header.startswith(magic):
            content = bytearray()
            with suppress(*_CORRUPT):
                for chunk in decompress(
                    layer.text.encode("latin-1", "replace"), max_bytes
                ):
                    content += chunk
            yield layer.child(
                content.decode("latin-1"), "compressed", lambda *_: (0, len(layer.text))
            )
