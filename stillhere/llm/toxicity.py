"""Score toxicity with a sentence-level SVM, using a subsequence string kernel approximated with landmarks.

The kernel between two sentences is the sum of the string kernel over all their word pairs. A sentence's SVM margin
therefore decomposes into per-word scores, which each worker computes once per distinct word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, xxhash64

from stillhere.llm.arrays import lengths_to_offsets, row_indices
from stillhere.llm.batches import (
    Columns,
    GenerationalCache,
    map_slices,
    shared,
    normalize_text,
    rows_to_columns,
    with_computed_columns,
)
from stillhere.llm.sentences import Sentences
from stillhere.llm.string_kernel import (
    Landmarks,
    SubsequenceKernel,
    fit_logistic,
    fit_svm,
    logistic,
)
from stillhere.sources.scratch import ScratchSpace

_CACHED_WORDS = 2**19
_CANDIDATES_PER_LANDMARK = 32
_STEM_CHARS = 5
_MIN_TOXIC_ODDS = 1.0
_CALIBRATION_COST = 10.0

# A document's second-ranked sentence is used only if it scores at least this fraction of the top score.
_SENTENCES_PER_DOCUMENT, _RUNNER_UP = 2, 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Up to ``max_documents`` documents per class are sampled by id hash, each contributing at most two sentences.
    ``cost`` is the SVM misclassification cost for these sentences. ``disguise_cost`` is the cost for obfuscated
    examples, generated by inserting a character into the most predictive word of each toxic sentence.
    """

    max_documents: int = 15_000
    n_landmarks: int = 512
    kernel: SubsequenceKernel = SubsequenceKernel()
    cost: float = 0.5
    disguise_cost: float = 1.0


class ToxicityModel:
    """A fitted SVM with a logistic calibration that maps a document's sentence margins to a probability."""

    def __init__(
        self,
        landmarks: Landmarks,
        weights: np.ndarray,
        bias: float,
        calibration: np.ndarray,
    ) -> None:
        self.landmarks = landmarks
        self.weights = weights
        self.bias = bias
        self.calibration = calibration
        self._word_margins = _WordScoreCache(landmarks, lambda kernel: kernel @ weights)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum sentence margin and log-scaled density of potentially toxic sentences."""
        sentences = Sentences(texts)
        margins = (
            sentences.fold(np.add, self._word_margins(sentences.vocabulary)) + self.bias
        )
        text_indices = row_indices(sentences.bounds)
        max_margins = np.full(len(texts), -1.0)
        # Clip at 1, since the SVM loss ignores how far beyond the margin a sentence lies.
        np.maximum.at(max_margins, text_indices, np.minimum(margins, 1))
        excess = np.bincount(text_indices, np.maximum(margins + 0.5, 0), len(texts))
        density = np.log1p(1000 * excess / np.maximum(sentences.n_words, 1)) / np.log1p(
            1000
        )
        return np.column_stack([max_margins, density])

    def chances(self, texts: pa.Array) -> np.ndarray:
        return logistic(
            self.evidence(texts) @ self.calibration[:-1] + self.calibration[-1]
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only text as input.

    A text may be a single sentence or a full document. Positive examples are the sentences of toxic documents with the
    most predictive words; negative examples are the sentences of clean documents most similar to them.

    Other label values and null ids are ignored, and an id with conflicting labels is treated as toxic. For duplicate
    ids, the lexicographically smallest text is used. If either class has no texts, the model predicts the smoothed
    toxic class prior for every text.
    """
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.save(_sample_documents(docs, labels, config.max_documents))
        class_counts = Counter(dict(sample.groupBy("toxic").count().collect()))
        positives, toxic_words = _select_toxic_sentences(sample, config)
        if not positives or not class_counts[False]:
            prior = np.array(
                [0, 0, np.log((class_counts[True] + 0.1) / (class_counts[False] + 0.9))]
            )
            return ToxicityModel(
                Landmarks([""], config.kernel), np.zeros(1, np.float32), -1.0, prior
            )

        toxic_landmarks = Landmarks(
            _most_common(toxic_words, -(-config.n_landmarks // 2)), config.kernel
        )
        negatives, similar_words = _select_hard_negatives(sample, toxic_landmarks)
        clean_words = _most_common(
            similar_words, config.n_landmarks - len(toxic_landmarks.words)
        )
        landmarks = Landmarks(
            sorted({*toxic_landmarks.words, *clean_words}), config.kernel
        )
        weights, bias = _fit_svm(
            landmarks,
            _build_training_examples(positives, toxic_words, negatives, config),
        )
        uncalibrated = ToxicityModel(landmarks, weights, bias, np.zeros(3))
        return ToxicityModel(landmarks, weights, bias, _calibrate(sample, uncalibrated))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability that the text is toxic) and ``predicted`` (1 if ``score >= threshold``) to ``docs``.

    Null and empty texts score the same as a text with no predictive words. Rows are scored independently without a
    shuffle, so ids may be null or duplicated.
    """
    broadcast = shared(docs.sparkSession, model)
    scored = with_computed_columns(
        docs,
        normalize_text(),
        lambda texts: [broadcast.value.chances(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _WordScoreCache:
    """Per-worker cache of word scores, computed by applying ``reduce`` to each word's landmark kernel values."""

    def __init__(
        self, landmarks: Landmarks, reduce: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        self._landmarks, self._reduce = landmarks, reduce
        self._cache = GenerationalCache(self._compute, _CACHED_WORDS)

    def __call__(self, words: list[str]) -> np.ndarray:
        return np.array(self._cache(words))

    def _compute(self, words: list[str]) -> list[float]:
        scores = np.empty(len(words))
        for rows, kernel in self._landmarks.compare(words):
            scores[rows] = self._reduce(kernel)
        return scores.tolist()


def _sample_documents(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("max(int(toxic)) = 1 AS toxic")
    )
    toxic, clean = (
        doc_labels.where(condition).orderBy(xxhash64("doc_id")).limit(size)
        for condition in ("toxic", "NOT toxic")
    )
    sample = docs.select("doc_id", normalize_text().alias("text")).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    return (
        sample.groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .drop("doc_id")
    )


def _select_toxic_sentences(
    sample: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[str]]:
    """Return the most predictive sentences of toxic documents and the top-scoring word of each.

    Words are scored by the odds that a document containing the word or its stem is toxic.
    """
    counts = map_slices(
        sample, _count_documents, "term string, n_toxic long, n_clean long"
    ).groupBy("term")
    odds = counts.agg(expr("sum(n_toxic) / (sum(n_clean) + 2) AS odds")).where(
        "odds > 0 AND term NOT IN ('', '-')"
    )
    odds_by_term = dict(
        odds.orderBy(desc("odds"), "term")
        .limit(_CANDIDATES_PER_LANDMARK * config.n_landmarks)
        .collect()
    )

    def score_words(words: list[str]) -> np.ndarray:
        return np.array(
            [
                odds_by_term.get(word, 0.0) + odds_by_term.get(_stem(word), 0.0) / 2
                for word in words
            ]
        )

    # Skip documents with no predictive word; otherwise their rare words would be learned as toxic.
    return _select_top_sentences(
        sample.where("toxic"),
        score_words,
        min(_MIN_TOXIC_ODDS, max(odds_by_term.values(), default=1)),
    )


def _select_hard_negatives(
    sample: DataFrame, toxic_landmarks: Landmarks
) -> tuple[list[str], list[str]]:
    """Return the clean sentences most similar to the toxic landmarks and the most similar word of each."""
    return _select_top_sentences(
        sample.where("NOT toxic"),
        _WordScoreCache(toxic_landmarks, lambda kernel: kernel.sum(axis=1)),
        0.0,
    )


def _stem(word: str) -> str:
    return f"{word[:_STEM_CHARS]}-"


def _count_documents(batch: pa.RecordBatch) -> Columns:
    """Count the toxic and clean documents containing each word and each stem."""
    sentences = Sentences(batch["text"])
    stem_ids, stems = pd.factorize(
        np.array([*map(_stem, sentences.vocabulary)], object)
    )
    terms = [*sentences.vocabulary, *stems]
    term_ids = np.array(
        [sentences.ids, len(sentences.vocabulary) + stem_ids[sentences.ids]]
    )
    pairs = pd.unique(
        (
            row_indices(sentences.word_bounds[sentences.bounds]) * len(terms) + term_ids
        ).ravel()
    )
    rows, term_ids = np.divmod(pairs, len(terms))
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
    return (
        terms,
        np.bincount(term_ids[is_toxic], minlength=len(terms)),
        np.bincount(term_ids[~is_toxic], minlength=len(terms)),
    )


def _select_top_sentences(
    texts: DataFrame, score_words: Callable[[list[str]], np.ndarray], min_score: float
) -> tuple[list, list]:
    """Return each text's top sentences by maximum word score (at least ``min_score``) and the top word of each."""
    broadcast = shared(texts.sparkSession, score_words)

    def select_sentences(batch: pa.RecordBatch) -> Columns:
        sentences = Sentences(batch["text"])
        vocab_scores = broadcast.value(sentences.vocabulary)
        max_scores = sentences.fold(np.maximum, vocab_scores)
        selected = []
        for start, end in pairwise(sentences.bounds.tolist()):
            top_indices = (
                start
                + np.argsort(-max_scores[start:end], kind="stable")[
                    :_SENTENCES_PER_DOCUMENT
                ]
            )
            for idx in top_indices[
                max_scores[top_indices]
                >= max(min_score, _RUNNER_UP * max_scores[start:end].max(initial=0))
            ]:
                words = sentences.words_of(idx)
                word_scores = vocab_scores[
                    sentences.ids[sentences.word_bounds[idx] :][: len(words)]
                ]
                selected.append((" ".join(words), words[word_scores.argmax()]))
        return rows_to_columns(selected, 2)

    rows = map_slices(texts, select_sentences, "sentence string, word string").collect()
    broadcast.unpersist()
    return tuple(map(list, rows_to_columns(sorted(set(rows)), 2)))


def _most_common(words: list[str], count: int) -> list[str]:
    return [word for word, _ in Counter(sorted(words)).most_common(count)]


def _build_training_examples(
    positives: list[str],
    toxic_words: list[str],
    negatives: list[str],
    config: TrainingConfig,
) -> list[tuple]:
    """Return training examples as (sentence, label, cost) tuples."""
    examples = [(sentence, True, config.cost) for sentence in positives]
    examples += [(sentence, False, config.cost) for sentence in negatives]
    # Regular words never contain an asterisk, so it represents any inserted character.
    for word, count in Counter(sorted(toxic_words)).most_common(config.n_landmarks):
        cost = config.disguise_cost * count / len(word)
        examples += [
            (f"{word[:position]}*{word[position:]}", True, cost)
            for position in range(1, len(word))
        ]
    # Only hard negatives were selected. An empty sentence represents the easy ones, which resemble no landmark.
    return [*examples, ("", False, config.cost * len(negatives))]


def _fit_svm(landmarks: Landmarks, examples: list[tuple]) -> tuple[np.ndarray, float]:
    """Fit the SVM and return its per-landmark weights and bias."""
    sentences, is_toxic, costs = rows_to_columns(examples, 3)
    whitening = landmarks.whitening()
    features = np.empty((len(sentences), whitening.shape[1]), np.float32)
    for rows in np.array_split(np.arange(len(sentences)), len(sentences) // 1024 + 1):
        words = [sentences[row].split(" ") for row in rows]
        ids, vocabulary = pd.factorize(
            np.array([word for sentence in words for word in sentence], object)
        )
        kernel = landmarks.matrix(vocabulary.tolist())
        offsets = lengths_to_offsets(np.array([len(sentence) for sentence in words]))
        features[rows] = (
            np.array(
                [kernel[ids[start:end]].sum(axis=0) for start, end in pairwise(offsets)]
            )
            @ whitening
        )
    *weights, bias = fit_svm(features, np.array(is_toxic), np.array(costs))
    return (whitening @ weights).astype(np.float32), float(bias)


def _calibrate(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    broadcast = shared(sample.sparkSession, model)
    schema = "highest double, density double"
    features = with_computed_columns(
        sample,
        col("text"),
        lambda texts: list(broadcast.value.evidence(texts).T),
        schema,
    )
    rows = np.array(sorted(features.select("toxic", "highest", "density").collect()))
    broadcast.unpersist()
    return fit_logistic(rows[:, 1:], rows[:, 0] > 0, _CALIBRATION_COST)
