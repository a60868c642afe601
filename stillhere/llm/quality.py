"""Quality filtering with word statistics and compression ratio bands that reject repetitive or incompressible text."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, log2, octet_length

from stillhere.llm.arrays import as_objects, concat_ranges, row_sums
from stillhere.llm.batches import (
    Columns,
    temp_column_name,
    normalize_text,
    with_computed_columns,
)
from stillhere.llm.copies import text_digest
from stillhere.llm.words import Shingles, TokenizedTexts

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Expected compression ratios (compressed / uncompressed size) for prose, as (length in bytes, min, max).
# Longer texts compress better. The bands are wide enough for scripts with two or three bytes per character.
PROSE_BANDS = (
    (64, 0.45, 1.50),
    (256, 0.34, 0.92),
    (1024, 0.26, 0.70),
    (4096, 0.20, 0.61),
    (65536, 0.14, 0.57),
    (1048576, 0.10, 0.55),
)

# Lengths are bucketed by power of two, and a Spark string is shorter than 2 ** 31 bytes.
_LENGTH_CLASSES = 31

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reason string, ratio double, repetitive_share double, noisy_share double"""


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_share_outside: float = 0.3
    level: int = 3

    def __post_init__(self) -> None:
        lengths = [length for length, _, _ in self.bands]
        if (
            not lengths
            or lengths != sorted(set(lengths))
            or min(lengths[0], self.chunk_bytes) < 1
        ):
            raise ValueError(
                "the bands need rising positive lengths, and chunks a positive size"
            )

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max ratio for a length, interpolated on a log scale and clamped to the outermost bands."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_length = np.log(np.maximum(n_bytes, 1))
        return np.interp(log_length, np.log(lengths), min_ratios), np.interp(
            log_length, np.log(lengths), max_ratios
        )


def evaluate_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail result computed over each document's full text, with no shuffle.

    - ``n_words``, ``word_chars``: number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a word trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``ratio``: zstandard-compressed size divided by uncompressed size; null for an empty text.
    - ``repetitive_share``, ``noisy_share``: fractions of fixed-size chunks with a ratio below and above their band.
      These catch low-quality sections that the overall ratio averages out. Both are 0 for a text shorter than a chunk.
    - ``reason``: the first failed rule, or null; ``kept``: whether all rules passed.

    A value exactly at a threshold passes. Null and empty texts have zero counts and fail as ``too_short``. Rows are
    evaluated independently, so ids may be null or duplicated.
    """
    return with_computed_columns(
        docs_df,
        normalize_text(),
        lambda texts: list(_compute_quality_metrics(texts, rules).values()),
        _RESULT_SCHEMA,
    )


def filter_by_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    passed_col = temp_column_name()
    evaluated_df = with_computed_columns(
        docs_df,
        normalize_text(),
        lambda texts: [_compute_quality_metrics(texts, rules)["kept"]],
        f"{passed_col} boolean",
    )
    return evaluated_df.where(passed_col).drop(passed_col)


def fit_bands(
    reference_df: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 4.0,
    min_texts: int = 20,
) -> QualityRules:
    """Return a copy of ``rules`` with compression ratio bands fitted to the high-quality texts in ``reference_df``.

    Fitted bands are much narrower than the generic prose bands. For each power-of-two length bucket, the band extends
    ``n_stddevs`` standard deviations on either side of the ratio's trend line. Duplicate texts count once, and null
    and empty texts are ignored. Buckets with fewer than ``min_texts`` texts fall back to the band from ``rules``. The
    reference texts must cover every language that should pass the filter.
    """

    def compute_ratios(texts: pa.Array) -> Columns:
        return [
            _compute_compression_stats(
                as_objects(texts.cast(pa.large_binary())), rules
            )[:, 0]
        ]

    texts_df = reference_df.select(normalize_text().alias("text")).where("text != ''")
    ratios_df = with_computed_columns(
        texts_df, col("text"), compute_ratios, "ratio double"
    )
    deduped_df = ratios_df.select(
        text_digest(), log2(octet_length("text")).alias("size"), "ratio"
    ).distinct()
    bucket_stats_df = deduped_df.groupBy(floor("size").alias("power")).agg(
        expr("count(*) AS n_texts"),
        expr("avg(size) AS size"),
        expr("avg(ratio) AS ratio"),
        expr(
            "stddev(ratio) * sqrt(greatest(1 - coalesce(regr_r2(ratio, size), 0), 0)) AS spread"
        ),
    )
    stats_by_bucket = {
        row.power: row
        for row in bucket_stats_df.where(
            f"n_texts >= {min_texts} AND spread > 0"
        ).collect()
    }

    def compute_band(bucket: int) -> tuple[int, float, float]:
        if row := stats_by_bucket.get(bucket):
            return (
                round(2**row.size),
                row.ratio - n_stddevs * row.spread,
                row.ratio + n_stddevs * row.spread,
            )
        length = int(2 ** (bucket + 0.5))
        return length, *map(float, rules.limits(length))

    return replace(rules, bands=tuple(map(compute_band, range(_LENGTH_CLASSES))))


def _compute_quality_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, Columns]:
    words = TokenizedTexts(texts)
    encoded_texts = as_objects(texts.cast(pa.large_binary()))
    n_repeat_words = _count_repeated_words(words)
    ratio, repetitive_share, noisy_share = _compute_compression_stats(
        encoded_texts, rules
    ).T
    min_ratio, max_ratio = rules.limits(pc.binary_length(texts).to_numpy())
    violations = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "junk_chunks": repetitive_share + noisy_share > rules.max_share_outside,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    return {
        "n_words": words.counts,
        "word_chars": row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.bounds
        ),
        "n_symbols": [
            len(text_bytes) - len(text_bytes.translate(None, SYMBOLS))
            for text_bytes in encoded_texts
        ],
        "n_dup_lines": [
            _count_duplicate_lines(text_bytes) for text_bytes in encoded_texts
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": reason == "",
        "reason": pa.array(reason, mask=reason == ""),
        "ratio": pa.array(ratio, from_pandas=True),
        "repetitive_share": repetitive_share,
        "noisy_share": noisy_share,
    }


def _count_duplicate_lines(text_bytes: bytes) -> int:
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    shingles = Shingles(words, REPEAT_WINDOW)
    duplicate_starts = concat_ranges(words.bounds[:-1], shingles.counts)[
        shingles.numbers().duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return row_sums(is_repeated, words.bounds)


def _compute_compression_stats(
    encoded_texts: list[bytes], rules: QualityRules
) -> np.ndarray:
    """Return each text's compression ratio and the fractions of its chunks below and above their band."""
    compress = zstandard.ZstdCompressor(rules.level).compress
    chunk_size = rules.chunk_bytes
    min_compressed_size, max_compressed_size = (
        float(limit) * chunk_size for limit in rules.limits(chunk_size)
    )
    stats = np.zeros((len(encoded_texts), 3))
    for row, text_bytes in zip(stats, encoded_texts, strict=True):
        row[0] = len(compress(text_bytes)) / len(text_bytes) if text_bytes else np.nan
        if len(text_bytes) >= chunk_size:
            # The last chunk is aligned to the end of the text, so it may overlap the previous chunk.
            starts = [
                *range(0, len(text_bytes) - chunk_size, chunk_size),
                len(text_bytes) - chunk_size,
            ]
            compressed_sizes = [
                len(compress(text_bytes[start : start + chunk_size]))
                for start in starts
            ]
            row[1] = sum(size < min_compressed_size for size in compressed_sizes) / len(
                compressed_sizes
            )
            row[2] = sum(size > max_compressed_size for size in compressed_sizes) / len(
                compressed_sizes
            )
    return stats
