"""Detect passwords, access keys and long hexadecimal tokens, including those inside arbitrarily nested encodings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stillhere.llm.batches import Columns, normalize_text, with_computed_columns
from stillhere.llm.layers import ENCODED_PATTERNS, Worklist

# Maps each secret kind to (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}

_PREFILTER_PATTERN = "|".join(
    [
        *(pattern.pattern for pattern, _, _ in SECRET_PATTERNS.values()),
        *ENCODED_PATTERNS,
    ]
)
_RESULT_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, layers: array<string>>>, complete boolean"


def scan_secrets(
    docs_df: DataFrame, spare_chars: int = 2**24, max_growth: int = 16
) -> DataFrame:
    """Scan each document's full text and add a ``secrets`` column, sorted by start offset and then by kind.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` code point offsets into the original text, and the
    encoding ``layers`` decoded to find it, outermost first (empty for plaintext). Within a layer, matches of the same
    kind are leftmost and non-overlapping. A span found in multiple layers is reported for the shallowest one.

    The total size of a text's layers is capped at ``max_growth`` times its length plus ``spare_chars``. ``complete``
    is false if decoding exceeds that limit, as with a decompression bomb; treat such texts as unsafe. Null and empty
    texts have no secrets. Rows are scanned independently with no shuffle, so ids may be null or duplicated.
    """
    return with_computed_columns(
        docs_df,
        normalize_text(),
        partial(_scan, spare_chars=spare_chars, max_growth=max_growth),
        _RESULT_SCHEMA,
    )


def _scan(texts: pa.Array, spare_chars: int, max_growth: int) -> Columns:
    secrets = [[]] * len(texts)
    complete = [True] * len(texts)
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[row_idx].as_py()
        layers = Worklist(text, max_growth * len(text) + spare_chars)
        matches = {}
        for layer in layers:
            for pattern_idx, kind, span in _find_matches(layer.text):
                start, end = layer.origin(*span)
                matches.setdefault(
                    (start, pattern_idx, end), (kind, start, end, layer.steps)
                )
        secrets[row_idx], complete[row_idx] = [
            matches[key] for key in sorted(matches)
        ], layers.complete
    return secrets, complete


def _find_matches(text: str) -> Iterator[tuple[int, str, tuple[int, int]]]:
    for pattern_idx, (kind, (pattern, group, min_length)) in enumerate(
        SECRET_PATTERNS.items()
    ):
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield pattern_idx, kind, match.span()
