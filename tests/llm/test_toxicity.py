"""Test the string kernel against brute force and the classifier on held-out rows. The insults are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stillhere.llm import plans
from stillhere.llm.sentences import Sentences
from stillhere.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from stillhere.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from stillhere.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose, read_table_rows

INSULTS = ["nitwit", "blockhead", "scoundrel", "dimwitted", "lowlife"]
KERNEL = SubsequenceKernel()


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def make_document(seed, word: str = "") -> str:
    return f"{prose(f'a{seed}', 12)}. {prose(f'b{seed}', 5)} {word} {prose(f'c{seed}', 5)}.\n{prose(f'd{seed}', 12)}."


def brute_force_kernel(a: str, b: str) -> float:
    def extract_features(word):
        padded = f"^{word}$".ljust(KERNEL.length, "$")
        weights = Counter()
        for indices in combinations(range(len(padded)), KERNEL.length):
            if (
                skipped := indices[-1] - indices[0] + 1 - KERNEL.length
            ) <= KERNEL.max_skipped:
                weights["".join(padded[i] for i in indices)] += KERNEL.decay**skipped
        return weights

    def dot(x, y):
        return sum(weight * y[key] for key, weight in x.items())

    x, y = extract_features(a), extract_features(b)
    return (dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5) ** KERNEL.degree


@pytest.fixture(scope="module")
def training_rows():
    texts = [
        make_document(doc_id, INSULTS[doc_id % 5] if doc_id % 3 == 0 else "")
        for doc_id in range(450)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 3 == 0)) for doc_id in range(450)
    ]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_toxicity(
        make_docs_df(spark, training_rows[0]), make_labels_df(spark, training_rows[1])
    )


def test_kernel_matrix_and_feature_dot_products_match_brute_force():
    rng = random.Random(0)
    words = [
        "",
        "aaaaaaa",
        *(
            "".join(rng.choices("abé\U0001f600", k=rng.randint(1, 9)))
            for _ in range(40)
        ),
    ]
    landmarks = Landmarks(words[:15], KERNEL)
    expected = np.array(
        [
            [brute_force_kernel(word, landmark) for landmark in landmarks.words]
            for word in words
        ]
    )
    features = landmarks.matrix(words) @ landmarks.whitening()
    assert landmarks.matrix(words) == pytest.approx(expected, abs=1e-5)
    assert features @ features[:15].T == pytest.approx(expected, abs=1e-4)


def test_svm_finds_maximum_margin():
    features = np.array([[1.0, 5], [1, -5], [3, 5], [3, -5], [9, 0]])
    is_positive = np.array([0, 0, 1, 1, 1], bool)
    assert fit_svm(features, is_positive, np.full(5, 1e4)) == pytest.approx(
        [1, 0, -2], abs=1e-3
    )


def test_sentences_are_tokenized_into_distinct_normalized_words():
    sentences = Sentences(
        pa.array(
            [
                "You N.1.T.W.I.T, you! Go\nn o w a y",
                "",
                "w " * 33,
                "abcdefghijkl" * 2 + "xyz",
            ]
        )
    )
    assert sentences.bounds.tolist() == [0, 3, 3, 5, 6]
    tokens = [sentences.words_of(i) for i in (0, 1, 2, 5)]
    assert tokens == [
        ["you", "nitwit"],
        ["go"],
        ["noway", *"oway"],
        ["abcdefghijkl" * 2, "abcdefghijklxyz"],
    ]


def test_flags_held_out_and_obfuscated_insults_but_not_clean_text(spark, model):
    obfuscated = [
        "n i t w i t",
        *"NITWIT! n.i.t.w.i.t l0wl1fe bloxckhead scouundrel dim-wittted scoundrl".split(),
    ]
    toxic = [make_document(f"toxic {word}", word) for word in INSULTS + obfuscated]
    toxic.append(prose("long", 100_000) + ". " + " ".join(toxic * 20))
    clean = [
        *(make_document(f"clean {i}") for i in range(200)),
        *EDGE_CASE_TEXTS,
        prose("long", 100_000),
    ]
    rows = sorted(
        score_toxicity(
            make_docs_df(spark, toxic + clean), model, plans.TOXICITY_THRESHOLD
        ).collect()
    )
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in rows)


def test_model_is_invariant_to_invalid_labels_duplicates_and_partitioning(
    spark, model, training_rows
):
    docs, labels = training_rows
    invalid_docs = [
        (None, make_document(0, "sunshine")),
        (900, make_document(1, "sunshine")),
        (901, make_document(2, "sunshine")),
    ]
    invalid_labels = [(None, 1), (900, None), (901, 2), (902, 1), (0, 0)]
    retrained = train_toxicity(
        make_docs_df(spark, docs[::-1] * 2 + invalid_docs, 7),
        make_labels_df(spark, labels * 2 + invalid_labels),
    )
    assert retrained.landmarks.words == model.landmarks.words
    assert retrained.weights == pytest.approx(
        model.weights
    ) and retrained.calibration == pytest.approx(model.calibration, 1e-4)


def test_landmarks_include_all_insults_with_capped_sample_and_landmark_count(
    spark, training_rows
):
    config = TrainingConfig(max_documents=60, n_landmarks=16)
    small_model = train_toxicity(
        make_docs_df(spark, training_rows[0]),
        make_labels_df(spark, training_rows[1]),
        config,
    )
    assert (
        set(INSULTS) <= set(small_model.landmarks.words)
        and len(small_model.landmarks.words) <= 16
    )


@pytest.mark.parametrize(
    ("labels", "share"),
    [([], 0.1), ([(5, 0)], 0.05), ([(5, 1)], 0.55), ([(0, 1), (1, 0)], 1.1 / 3)],
)
def test_scores_fall_back_to_class_prior_without_words_from_both_classes(
    spark, labels, share
):
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS)
    scores = [
        row.score
        for row in score_toxicity(
            docs_df, train_toxicity(docs_df, make_labels_df(spark, labels))
        ).collect()
    ]
    assert scores == pytest.approx([share] * len(EDGE_CASE_TEXTS))


def test_toxicity_plan_is_accurate_on_held_out_rows(spark, small_dir):
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "toxic"))
    rows = plans.toxicity_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]
