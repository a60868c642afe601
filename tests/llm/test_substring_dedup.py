"""Test passage deduplication against brute force, and chaining and alignment against naive dynamic programming."""

import math
import random
from itertools import combinations, pairwise, product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillhere.llm import chaining, plans
from stillhere.llm.arrays import lengths_to_offsets
from stillhere.llm.chaining import (
    Aligner,
    Anchor,
    MaximalSpans,
    collinear_chains,
    edit_distance,
    may_align,
)
from stillhere.llm.seeds import _every_seed, _stable_argsort
from stillhere.llm.substring_dedup import PassageRules, dedup_passages
from tests.llm.brute_force import levenshtein, repeated_words, words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    prose,
    generate_words,
    read_table_rows,
)
from tests.support import assert_same_rows, count_rows_written

SYMBOL_LISTS = st.lists(st.integers(0, 2), max_size=14)


def run_passage_dedup(spark, texts):
    return sorted(dedup_passages(make_docs_df(spark, texts)).collect())


def get_removed_word_indices(text: str, passages) -> set[int]:
    return {
        len(words(text[: passage.start])) + offset
        for passage in passages
        for offset in range(passage.n_words)
    }


def replaced(passage: list[str], positions) -> list[str]:
    """Return a copy of the passage with the words at ``positions`` replaced by synthetic words."""
    return [
        f"new{position}" if position in positions else word
        for position, word in enumerate(passage)
    ]


def wrap_with_unique_words(passages: list[list[str]]) -> list[str]:
    return [f"a{i} {' '.join(passage)} z{i}" for i, passage in enumerate(passages)]


@settings(deadline=None, database=None, max_examples=500)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.integers(0, 14))
def test_edit_distance_is_exact_up_to_max_distance(a, b, max_distance):
    assert edit_distance(a, b, max_distance) == (
        levenshtein(a, b) if levenshtein(a, b) <= max_distance else math.inf
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 80), st.integers(0, 80), st.integers(1, 9)),
        min_size=1,
        max_size=30,
    )
)
def test_first_chain_is_optimal_and_chains_partition_anchors(anchors):
    def gap_cost(a, b):
        gaps = b.start - a.end, b.source_start - a.source_end
        return 0.25 * sum(gaps) if min(gaps) >= 0 else math.inf

    best_scores = {}
    for anchor in sorted(anchors):
        best_scores[anchor] = anchor.length + max(
            [
                0,
                *(
                    score - gap_cost(other, anchor)
                    for other, score in best_scores.items()
                ),
            ]
        )
    chains = collinear_chains(anchors, 0.25)
    scores = [
        sum(anchor.length for anchor in chain)
        - sum(gap_cost(*pair) for pair in pairwise(chain))
        for chain in chains
    ]
    assert scores[0] == max(best_scores.values()) and min(scores) > -math.inf
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_stable_argsort_preserves_tie_order_and_distinguishes_close_seeds(seeds):
    assert _stable_argsort(np.array(seeds, np.int64)).tolist() == sorted(
        range(len(seeds)), key=seeds.__getitem__
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))))
def test_maximal_spans_detects_range_contained_in_single_span(ranges):
    spans = MaximalSpans()
    for i, (start, length) in enumerate(ranges):
        is_contained = any(
            span_start <= start and start + length <= span_start + span_length
            for span_start, span_length in ranges[:i]
        )
        assert spans.one_holds(start, start + length) == is_contained
        spans.add(start, start + length)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(SYMBOL_LISTS, SYMBOL_LISTS), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_prefilter_prunes_only_unalignable_pairs(pairs, min_words):
    ragged_arrays = [
        (
            np.array(sum(side, []), np.uint32),
            lengths_to_offsets([len(row) for row in side]),
        )
        for side in zip(*pairs)
    ]
    for (text, source), is_candidate in zip(
        pairs, may_align(*ragged_arrays, min_words, 80), strict=True
    ):
        windows = [
            text[start:end]
            for start, end in combinations(range(len(text) + 1), 2)
            if end - start >= min_words
        ]
        assert is_candidate == any(
            5 * sum(word not in source for word in window) <= len(window)
            for window in windows
        )
        for positions in (
            [] if is_candidate else product(range(len(text)), range(len(source)))
        ):
            alignments = Aligner(10, 5, min_words).align(
                [Anchor(*positions, 1)], np.array(text), np.array(source)
            )
            assert all(
                alignment.end - alignment.start < min_words for alignment in alignments
            )


def test_aligner_reuses_extension_search_for_chains_with_identical_ends():
    text = np.zeros(600, np.uint32)
    source = np.uint32([1] * 30 + [0] * 35 + [2] * 30)
    aligner = Aligner(10, 5, 50)
    with patch.object(
        chaining, "_wavefronts", wraps=chaining._wavefronts
    ) as wavefronts_spy:
        for start in range(100, 400):
            assert list(aligner.align([Anchor(start, 30, 35)], text, source)) == [
                (start, start + 35, 30, 65, 0)
            ]
    assert wavefronts_spy.call_count == 4


def test_dedup_passages_matches_hand_computed_result(spark):
    passage = prose("passage", 50)
    too_short = prose("short", 49)
    texts = [
        f"A {too_short} B {passage} C",
        f"é\n{passage}  D\n{too_short} E",
        prose("clean"),
        too_short,
        too_short,
    ]
    assert run_passage_dedup(spark, texts) == [
        (0, texts[0], 102, 0, True, []),
        (1, f"é\nD\n{too_short} E", 102, 50, True, [(2, 2 + len(passage), 50, 1.0, 0)]),
        *(
            (doc_id, texts[doc_id], len(words(texts[doc_id])), 0, False, [])
            for doc_id in (2, 3, 4)
        ),
    ]


def test_removes_all_exact_duplicates_in_fragmented_periodic_and_overlapping_text(
    spark,
):
    rng = random.Random(0)
    pool = generate_words("pool", 1500)
    texts = [" ".join(pool[start : start + 30]) for start in range(0, 300, 10)]
    for i in range(60):
        starts = [rng.randrange(1400) for _ in range(3)]
        texts.append(
            f" own{i} ".join(
                " ".join(pool[start : start + rng.randint(20, 90)]) for start in starts
            )
        )
    texts += [
        "tick " * 60,
        "x " + "tick " * 5000,
        "tick tock " * 3000,
        "y " + "tock tick " * 4000,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        f"{prose('twice', 60)} and",
        f"{prose('twice', 60)} then {prose('twice', 60)}",
    ]
    expected = repeated_words(list(enumerate(texts)), 50)
    assert sum(map(len, expected.values())) > 15_000
    for row in run_passage_dedup(spark, texts):
        text = texts[row.doc_id]
        removed = get_removed_word_indices(text, row.passages)
        assert expected[row.doc_id] <= removed and row.n_removed_words == len(removed)
        assert words(row.text) == [
            word for position, word in enumerate(words(text)) if position not in removed
        ]


@pytest.mark.parametrize("every", [10, 25])
def test_detects_near_duplicate_passages_and_preserves_surrounding_text(spark, every):
    passages = [generate_words(f"passage {i}", 150) for i in range(20)]
    copies = [
        apply_random_edits(passage, every, seed)
        for seed, passage in enumerate(passages)
    ]
    texts = [
        f"{prose(seed, 40)} {' '.join(body)} {prose(-seed - 1, 40)}"
        for seed, body in enumerate(passages + copies)
    ]
    for row, copy, passage in zip(
        run_passage_dedup(spark, texts)[20:], copies, passages
    ):
        (duplicate,) = row.passages
        assert (
            duplicate.source_id == row.doc_id - 20
            and len(copy) - every <= duplicate.n_words <= len(copy) + 2
        )
        assert duplicate.identity == pytest.approx(
            1 - levenshtein(copy, passage) / len(copy), abs=0.02
        )


def test_detects_short_passages_with_one_edit_per_six_to_ten_words(spark):
    cases = [*product((50, 55, 60, 80), range(6, 11), range(1, 6))]
    passages = [generate_words(str(case), case[0]) for case in cases]
    copies = [
        replaced(original, range(first_edit, length - 1, edit_interval))
        for original, (length, edit_interval, first_edit) in zip(passages, cases)
    ]
    rows = run_passage_dedup(spark, wrap_with_unique_words(passages + copies))
    source_ids = [[passage.source_id for passage in row.passages] for row in rows]
    assert source_ids == [[]] * len(cases) + [[doc_id] for doc_id in range(len(cases))]
    for row, (length, _, _) in zip(rows[len(cases) :], cases):
        assert 50 <= row.n_removed_words <= length and row.passages[0].identity >= 0.8
    assert all(row.has_repeat for row in rows)


def test_detects_near_duplicate_despite_earlier_fragments(spark):
    # Each case is (passage length, spans present in earlier documents, word positions replaced in the copy).
    cases = [
        (80, [(0, 45), (36, 80)], [40]),
        (80, [(0, 45), (36, 80)] * 70, [40]),
        (60, [(0, 49)], [45]),
        (60, [(start, start + 12) for start in range(0, 56, 4)], range(5, 55, 6)),
        (72, [(0, 60)], [60]),
    ]
    passages = [generate_words(f"whole {i}", case[0]) for i, case in enumerate(cases)]
    fragments = [
        original[start:end]
        for original, case in zip(passages, cases)
        for start, end in case[1]
    ]
    copies = [replaced(original, case[2]) for original, case in zip(passages, cases)]
    rows = run_passage_dedup(
        spark, wrap_with_unique_words(fragments + passages + copies)
    )
    assert not any(row.passages for row in rows[: len(fragments)])
    for source, row, (length, _, edits) in zip(
        rows[len(fragments) :], rows[-len(cases) :], cases
    ):
        assert [passage[2:] for passage in row.passages] == [
            (length, 1 - len(edits) / length, source.doc_id)
        ]
        assert (
            row.text == f"a{row.doc_id} z{row.doc_id}"
            and row.has_repeat
            and source.has_repeat
        )


def test_shared_repeated_word_does_not_cause_quadratic_pairing(spark):
    def measure_rows_written(n_texts: int) -> int:
        # Synthetic data: every seed is duplicated, but no two texts share more than 40 words.
        rare_runs = [[f"rare{i}"] * 40 for i in range(n_texts)]
        spark.sparkContext.setJobGroup(
            job_group := f"repeated word in {n_texts} texts", ""
        )
        rows = run_passage_dedup(
            spark,
            wrap_with_unique_words(
                rare_runs + [["often"] * 40 + run for run in rare_runs]
            ),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(rows) == 2 * n_texts and not any(row.has_repeat for row in rows)
        return count_rows_written(spark, job_group)[0]

    assert measure_rows_written(100) < 5 * measure_rows_written(25)


def test_detects_entire_long_near_duplicate_despite_earlier_fragments(spark):
    passage = generate_words("long behind fragments", 400)
    fragments = [passage[start : start + 30] for start in range(0, 380, 25)]
    *_, row = run_passage_dedup(
        spark,
        wrap_with_unique_words(
            [*fragments, passage[370:], passage, replaced(passage, range(20, 400, 40))]
        ),
    )
    assert [duplicate[2:] for duplicate in row.passages] == [
        (400, 1 - 10 / 400, row.doc_id - 1)
    ]


def test_repetitive_texts_do_not_shuffle_one_row_per_word(spark):
    spark.sparkContext.setJobGroup(job_group := "two repetitive texts", "")
    rows = run_passage_dedup(
        spark, wrap_with_unique_words([["tick", "tock"] * 5000] * 2)
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row.n_removed_words for row in rows] == [0, 10_000]
    assert sum(count_rows_written(spark, job_group)) < 1000


def test_detects_exact_duplicates_when_slice_ids_differ_between_passes(spark):
    def generate_seeds_with_distinct_slices(batches, length, part):
        return (
            (2 * origin + part, seeds)
            for origin, seeds in _every_seed(batches, length, part)
        )

    passage = generate_words("two passes", 80)
    with patch("stillhere.llm.seeds._every_seed", generate_seeds_with_distinct_slices):
        rows = run_passage_dedup(
            spark,
            wrap_with_unique_words([passage[:45], passage[36:], passage, passage]),
        )
    assert [[duplicate[2:] for duplicate in row.passages] for row in rows] == [
        [],
        [],
        [],
        [(80, 1.0, 2)],
    ]


def test_frequent_and_long_duplicates_reference_first_occurrence(spark):
    long_text = prose("long", 150_000)
    texts = [
        *(f"a{i} {prose('hot', 60)} z{i}" for i in range(300)),
        long_text,
        f"{long_text} more",
    ]
    actual = [
        (row.text, [passage.source_id for passage in row.passages])
        for row in run_passage_dedup(spark, texts)
    ]
    assert actual == [
        (texts[0], []),
        *((f"a{n} z{n}", [0]) for n in range(1, 300)),
        (long_text, []),
        ("more", [300]),
    ]


def test_identical_rows_do_not_match_each_other_and_null_ids_sort_last(spark):
    first, second = prose(1), prose(2)
    rows = [(3, first), (3, first), (None, second), (4, second), (9, second)]
    result_df = dedup_passages(make_docs_df(spark, rows)).select(
        "doc_id", "text", "has_repeat"
    )
    assert_same_rows(
        result_df,
        [(3, first, False)] * 2 + [(None, "", True), (4, second, True), (9, "", True)],
    )


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError, match="min_words"):
        PassageRules(min_words=10)


def test_plan_removes_all_exact_duplicates_and_leaves_most_documents_unchanged(
    spark, small_dir
):
    docs = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    expected = repeated_words(docs.items(), 50)
    rows = plans.repeated_passages(spark, small_dir).collect()
    assert len(rows) == len(docs)
    assert all(
        expected[row.doc_id] <= get_removed_word_indices(docs[row.doc_id], row.passages)
        for row in rows
    )
    repeated_ngram_positions = repeated_words(docs.items(), 10)
    assert all(repeated_ngram_positions[row.doc_id] for row in rows if row.passages)
    assert 0 < sum(bool(row.passages) for row in rows) < len(docs) / 5
