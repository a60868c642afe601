"""Compute LSH bands and odd sketches from MinHash samples of word shingles.

Each sample flips one bit of the sketch. Samples that two texts share cancel out in the XOR of their sketches, so its
population count measures only the samples that differ (Mitzenmacher, Pagh and Pham, *Efficient Estimation for
High Similarities using Odd Sketches*, 2014).

The estimate needs an error margin, so a large group just below the threshold would have all its pairs verified. To
avoid this, the shingles themselves are XOR-folded into a second bitmap, the *parity*. The Hamming distance between two
parities is a lower bound on the sets' symmetric difference, which safely prunes such pairs unless the texts are long.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stillhere.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    mix64,
    row_indices,
    row_sums,
)
from stillhere.llm.batches import Columns
from stillhere.llm.words import Shingles, TokenizedTexts

SIGNATURE_SCHEMA = (
    "n_shingles long, bands array<long>, sketch array<long>, parity array<long>"
)

_SHINGLES_PER_STEP = 2**16


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match two texts if their shingle sets have a Jaccard similarity of at least ``min_percent``.

    The number of bands and the maximum sketch distance are derived from ``miss_chance``, the false negative rate of
    each of the two filters for a pair exactly at the threshold. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_samples: int = 512
    samples_per_band: int = 6
    sketch_bits: int = 2048
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent < 100
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "need a percentage between 0 and 100, at least a word a shingle and whole 64-bit words"
            )
        if self.n_bands * self.samples_per_band > self.n_samples:
            raise ValueError(
                f"{self.n_bands} bands need more samples, or fewer samples per band"
            )

    @property
    def n_bands(self) -> int:
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-((self.min_percent / 100) ** self.samples_per_band))
        )

    @property
    def max_odd_bits(self) -> int:
        """Upper confidence bound on the Hamming distance between the sketches of a matching pair."""
        jaccard = self.min_percent / 100
        # Each differing sample flips one bit in each sketch.
        flips = 2 * self.n_samples * (1 - jaccard)
        slope = math.exp(-2 * flips / self.sketch_bits)
        sampling_var = slope**2 * 2 * flips * jaccard
        collision_var = self.sketch_bits * (1 - slope**2) / 4 - flips * slope**2
        distribution = NormalDist(
            self.sketch_bits * (1 - slope) / 2, math.sqrt(sampling_var + collision_var)
        )
        return math.ceil(distribution.inv_cdf(1 - self.miss_chance))

    def estimate(self, sketch_distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        bit_bias = 1 - 2 * sketch_distance / self.sketch_bits
        return (
            max(1 + self.sketch_bits * math.log(bit_bias) / (4 * self.n_samples), 0.0)
            if bit_bias > 0
            else 0.0
        )

    def profile(self, texts: pa.Array) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns. Texts without words get empty lists."""
        shingles = self._shingles(texts)
        is_first = ~shingles.numbers().duplicated()
        sizes = row_sums(is_first, shingles.bounds)
        hashes = shingles.hashes()[is_first]
        offsets = lengths_to_offsets(sizes[sizes > 0])
        samples = mix64(
            mix64(
                self._min_hashes(hashes, offsets)
                | np.arange(self.n_samples, dtype=np.uint64) << 32
            )
        )

        band_samples = samples[:, : self.n_bands * self.samples_per_band]
        bands = band_samples.reshape(
            len(samples), self.n_bands, self.samples_per_band
        ).sum(axis=2)
        sketches = self._folded(
            samples.ravel(), np.arange(len(offsets)) * self.n_samples
        )
        matrices = (bands, sketches, self._folded(hashes, offsets))
        row_offsets = lengths_to_offsets(sizes > 0)
        return sizes, *(
            as_lists(matrix.ravel().view(np.int64), row_offsets * matrix.shape[1])
            for matrix in matrices
        )

    def may_differ_by(self, n_differing, total_size):
        """Check whether two sets whose sizes sum to ``total_size`` match if they differ in ``n_differing`` shingles."""
        return n_differing * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def are_linked(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Check whether each pair of texts meets the threshold, comparing full shingle sets rather than hashes."""
        shingles = self._shingles(pa.concat_arrays([left_texts, right_texts]))
        is_first = ~shingles.numbers().duplicated()
        is_shared = shingles.numbers(np.tile(np.arange(len(left_texts)), 2))[
            is_first
        ].duplicated()
        sizes = row_sums(is_first, shingles.bounds)
        n_shared = row_sums(is_shared, lengths_to_offsets(sizes))[len(left_texts) :]
        return (n_shared > 0) & (
            100 * n_shared
            >= self.min_percent * (sizes.reshape(2, -1).sum(axis=0) - n_shared)
        )

    def _shingles(self, texts: pa.Array) -> Shingles:
        return Shingles(TokenizedTexts(pc.ascii_lower(texts)), self.shingle_words)

    def _folded(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """XOR-fold each row of hashes into a bitmap, flipping one bit per hash."""
        bitmaps = np.zeros((len(offsets) - 1, self.sketch_bits // 64), np.int64)
        bit_indices = (hashes >> 32).view(np.int64) % self.sketch_bits + row_indices(
            offsets
        ) * self.sketch_bits
        np.bitwise_xor.at(bitmaps.ravel(), bit_indices >> 6, 1 << (bit_indices & 63))
        return bitmaps

    def _min_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash samples per non-empty set. Each odd multiplier permutes the hash values."""
        values = hashes.astype(np.uint32)
        multipliers = (
            mix64(mix64(np.arange(1, self.n_samples + 1, dtype=np.uint64))).astype(
                np.uint32
            )
            | 1
        )
        samples = np.empty((self.n_samples, len(offsets) - 1), np.uint32)
        # Process the texts in small chunks so that their shingles stay in the CPU cache across all permutations.
        chunk_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _SHINGLES_PER_STEP, prepend=-1)
        )
        for first, last in zip(
            chunk_starts, np.append(chunk_starts, len(offsets) - 1)[1:], strict=True
        ):
            chunk = values[offsets[first] : offsets[last]]
            starts = offsets[first:last] - offsets[first]
            permuted = np.empty_like(chunk)
            for sample, multiplier in zip(samples, multipliers, strict=True):
                np.minimum.reduceat(
                    np.multiply(chunk, multiplier, out=permuted),
                    starts,
                    out=sample[first:last],
                )
        return np.ascontiguousarray(samples.T, np.uint64)
