"""Test near-duplicate grouping against all-pairs comparison, plus the underlying sketches and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stillhere.llm import plans
from stillhere.llm.components import connected_components
from stillhere.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stillhere.llm.odd_sketch import JaccardSimilarity
from stillhere.session import create_small_dataframe
from stillhere.sources.scratch import ScratchSpace
from tests.llm.brute_force import near_duplicate_groups, smallest_reachable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    generate_words,
    read_table_rows,
)
from tests.support import assert_same_rows


def make_numbered_text(prefix, start: int, stop: int) -> str:
    return " ".join(f"{prefix}_{i}" for i in range(start, stop))


def replace_random_words(words: list[str], n_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"other{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def test_odd_sketches_estimate_high_similarity_and_accept_pairs_at_threshold():
    similarity = JaccardSimilarity(shingle_words=1)
    for shift, jaccard, tolerance in (
        (0, 1.0, 1e-9),
        (10, 170 / 190, 0.016),
        (20, 0.8, 0.022),
        (60, 0.5, 0.035),
    ):
        texts = [
            make_numbered_text(pair_id, start, start + 180)
            for start in (0, shift)
            for pair_id in range(300)
        ]
        sizes, *columns = similarity.profile(pa.array(texts))
        bands, sketches, parities = (
            column.flatten().to_numpy().view(np.uint64).reshape(2, 300, -1)
            for column in columns
        )
        assert (
            set(sizes) == {180}
            and np.bitwise_count(parities[0] ^ parities[1]).sum(axis=1).max()
            == 2 * shift
        )
        odd_bits = np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=1)
        errors = (
            np.array([similarity.estimate(bits) for bits in odd_bits.tolist()])
            - jaccard
        )
        assert np.sqrt(np.mean(errors**2)) < tolerance
        assert np.mean(bands[0] == bands[1]) == pytest.approx(
            jaccard**similarity.samples_per_band, abs=0.02
        )
        assert set(odd_bits <= similarity.max_odd_bits) == {jaccard >= 0.8}


@pytest.mark.parametrize(("length", "tile_size"), [(2, 8), (5, 512)])
def test_groups_match_all_pairs_comparison(spark, length, tile_size):
    rng = random.Random(length)
    base_words = generate_words("base", 50 * length)
    padding = length - 1
    texts = [
        replace_random_words(base_words, rng.randint(2, 7), rng) for _ in range(150)
    ]
    texts += [
        make_numbered_text("chain", start, start + 100 + padding)
        for start in range(0, 120, 10)
    ]
    texts += [
        make_numbered_text(prefix, 0, size + padding)
        for prefix, size in (("on", 80), ("on", 100), ("off", 79), ("off", 100))
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two",
        "école",
        "ÉCOLE",
        *[prose("copied")] * 100,
    ]
    texts += [prose("long", 200_000), prose("long", 190_000)]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    groups_df = find_near_duplicates(
        make_docs_df(spark, rows), JaccardSimilarity(length), tile_size
    ).drop("text")
    assert_same_rows(groups_df, near_duplicate_groups(rows, length))


def test_grouping_handles_duplicate_and_null_ids(spark):
    first, second, third = (prose(seed) for seed in range(3))
    rows = [
        (1, first),
        (1, first),
        (5, first + " more"),
        (5, second),
        (None, second),
        (None, third),
        (None, third),
    ]
    docs_df = make_docs_df(spark, [*rows, (8, ""), (8, ""), (9, "")])
    assert_same_rows(
        find_near_duplicates(docs_df).select("doc_id", "component_id", "kept"),
        [(1, 1, True), (None, None, False), (8, 8, True)] * 2
        + [(5, 1, False), (5, 5, True), (None, 5, False), (9, 9, True)],
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(1, first), (5, second), (None, third), (8, ""), (9, "")],
    )


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_connected_components_are_independent_of_task_size(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (999, 100),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    rng.shuffle(edges)
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark, "components") as scratch:
        edges_df = create_small_dataframe(spark, [*edges, (None, 1)], "a long, b long")
        components_df = connected_components(
            edges_df, len(edges), scratch, links_per_task
        )
        assert_same_rows(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )


def test_rejects_bands_with_insufficient_samples():
    with pytest.raises(ValueError, match="more samples"):
        JaccardSimilarity(min_percent=50)


def test_plan_matches_all_pairs_comparison(spark, small_dir):
    expected = near_duplicate_groups(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 2
    )
    assert_same_rows(plans.near_duplicate_groups(spark, small_dir), expected)
