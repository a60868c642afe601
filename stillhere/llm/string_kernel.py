"""A subsequence string kernel between words and landmarks, and a support vector machine on its Nystroem features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from stillhere.llm.arrays import run_start_mask, mix64, concat_ranges, run_offsets

_WORDS_PER_STEP = 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their shared subsequences of ``length`` characters, including start and end markers.

    To tolerate inserted characters, a subsequence may skip up to ``max_skipped`` characters, with its weight multiplied
    by ``decay`` for each. The kernel is the cosine similarity of the weighted counts, raised to ``degree`` so that
    words sharing only a syllable score close to zero.
    """

    length: int = 4
    max_skipped: int = 2
    decay: float = 0.8
    degree: int = 3

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors for equal-length words as (row index, subsequence hash, weight) arrays."""
        padded = [f"^{word}$".ljust(self.length, "$") for word in words]
        code_points = (
            np.array(padded).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        )
        hashes_by_slot = [
            mix64(mix64(code_points + (slot << 32))) << 8 for slot in range(self.length)
        ]
        # Store the skip count in each key's lowest byte so that its weight can be recovered after sorting.
        keys = []
        for offsets in combinations(
            range(1, self.length + self.max_skipped), self.length - 1
        ):
            if (n_starts := code_points.shape[1] - offsets[-1]) > 0:
                char_hashes = (
                    slot_hashes[:, offset : offset + n_starts]
                    for slot_hashes, offset in zip(
                        hashes_by_slot, (0, *offsets), strict=True
                    )
                )
                keys.append(sum(char_hashes, np.uint64(offsets[-1] + 1 - self.length)))
        keys = np.sort(np.hstack(keys))
        hashes = keys.ravel() >> 8
        is_first = run_start_mask(hashes)
        is_first[:: keys.shape[1]] = True
        first_indices = np.flatnonzero(is_first)
        decays = self.decay ** np.arange(self.max_skipped + 1)
        weights = np.bincount(
            is_first.cumsum() - 1, decays[keys.ravel().astype(np.uint8)]
        )
        rows = first_indices // keys.shape[1]
        return (
            rows,
            hashes[first_indices],
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        )


class Landmarks:
    """Reference words for kernel comparisons, stored with an inverted index of their subsequences."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words = list(words)
        self._kernel = kernel
        feature_batches = [
            (word_indices[rows], *rest)
            for word_indices, (rows, *rest) in self._by_length(self.words)
        ]
        columns, hashes, weights = map(
            np.concatenate, zip(*feature_batches, strict=True)
        )
        order = np.argsort(hashes)
        self._columns = columns[order]
        self._weights = weights[order]
        self._postings = run_offsets(hashes[order])
        self._hashes = pd.Index(hashes[order][self._postings[:-1]])

    def compare(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix between ``words`` and the landmarks in blocks of (row indices, rows)."""
        for word_indices, (rows, hashes, weights) in self._by_length(words):
            hash_indices = self._hashes.get_indexer(hashes)
            hits = np.flatnonzero(hash_indices >= 0)
            starts = self._postings[hash_indices[hits]]
            sizes = self._postings[hash_indices[hits] + 1] - starts
            posting_indices = concat_ranges(starts, sizes)
            hits = np.repeat(hits, sizes)
            flat_indices = rows[hits] * len(self.words) + self._columns[posting_indices]
            cosines = np.zeros(len(word_indices) * len(self.words), np.float32)
            np.add.at(
                cosines,
                flat_indices,
                (weights[hits] * self._weights[posting_indices]).astype(np.float32),
            )
            cosines[flat_indices] = np.prod(
                [cosines[flat_indices]] * self._kernel.degree, axis=0
            )
            yield word_indices, cosines.reshape(len(word_indices), -1)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        values = np.empty((len(words), len(self.words)), np.float32)
        for rows, block in self.compare(words):
            values[rows] = block
        return values

    def whitening(self) -> np.ndarray:
        """Return the Nystroem projection, which maps kernel rows to features whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.words).astype(float)
        )
        return (
            eigenvectors[:, eigenvalues > 1e-6]
            / np.sqrt(eigenvalues[eigenvalues > 1e-6])
        ).astype(np.float32)

    def _by_length(
        self, words: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for word_indices in np.array_split(rows, -(-len(rows) // _WORDS_PER_STEP)):
                yield word_indices, self._kernel.features(
                    [words[row] for row in word_indices.tolist()]
                )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss and return its weights followed by the bias."""

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimise(squared_hinge, features, is_positive, sample_weights)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, loss_weight: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights followed by the bias."""

    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = logistic(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimise(
        log_loss, features, is_positive, np.full(len(is_positive), loss_weight)
    )


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss_fn, features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimize the weighted loss plus half the squared weights, using Newton's method with step halving until convergence."""
    signs = np.where(is_positive, 1, -1).astype(np.float32)
    signed_features = np.column_stack(
        [features.astype(np.float32, copy=False), np.ones_like(signs)]
    )
    signed_features *= signs[:, None]
    l2_penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        margins = (signed_features @ weights.astype(np.float32)).astype(float)
        losses, gradients, curvatures = (
            sample_weights * term for term in loss_fn(margins)
        )
        return l2_penalty @ weights**2 / 2 + losses.sum(), gradients, curvatures

    weights = np.zeros(len(l2_penalty))
    objective, gradients, curvatures = evaluate_objective(weights)
    while True:
        hessian = np.diag(l2_penalty)
        for rows in np.array_split(np.flatnonzero(curvatures), len(signs) // 8192 + 1):
            scaled = signed_features[rows] * np.sqrt(curvatures[rows])[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(
            hessian,
            l2_penalty * weights + gradients.astype(np.float32) @ signed_features,
        )
        while (trial := evaluate_objective(weights - step))[0] > objective and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        if objective - trial[0] <= 1e-6 * objective:
            return weights - step
        weights, (objective, gradients, curvatures) = weights - step, trial
