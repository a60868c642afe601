"""Test contamination detection against brute-force alignment of every benchmark item with every document."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stillhere.llm import plans
from stillhere.llm.decontamination import (
    ContaminationRules,
    decontaminate,
    find_contamination,
    smith_waterman,
)
from stillhere.session import create_small_dataframe
from tests.llm.brute_force import local_alignment_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    prose,
    generate_words,
    read_table_rows,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [
    generate_words(f"item {i}", length) for i, length in enumerate((6, 20, 40, 40, 120))
]
SYMBOL_LISTS = st.lists(st.integers(0, 3), max_size=25)


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, rows, "item_id long, text string")


def embed_in_prose(seed, words) -> str:
    return f"{prose(seed, 30)} {' '.join(words)} {prose(-seed - 1, 30)}"


@settings(deadline=None, database=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == local_alignment_score(item, passage)
        == local_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("block_chars", [300, ContaminationRules.block_chars])
def test_seeded_search_matches_all_pairs_alignment(spark, block_chars):
    copies = [
        apply_random_edits(item, edit_interval)
        for item in BENCHMARK_ITEMS
        for edit_interval in (1000, 10, 6)
    ]
    copies += [item[:length] for item in BENCHMARK_ITEMS for length in (5, 9, 30)] + [
        BENCHMARK_ITEMS[1] + BENCHMARK_ITEMS[2],
        BENCHMARK_ITEMS[3] * 3,
    ]
    texts = [
        *(embed_in_prose(seed, words) for seed, words in enumerate(copies)),
        *map(prose, range(100, 120)),
    ]
    rules = ContaminationRules(block_chars=block_chars)
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (score := local_alignment_score(item, text.split()))
        >= rules.needed_score(len(item))
    ]
    docs_df = make_docs_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, BENCHMARK_ITEMS)))
    leaks_df = find_contamination(docs_df, benchmark_df, rules).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert 20 < len(expected) < len(texts)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "score"), expected)
    clean_rows = [
        row for row in enumerate(texts) if row[0] not in {leak[0] for leak in expected}
    ]
    assert_same_rows(decontaminate(docs_df, benchmark_df, rules), clean_rows)


@pytest.mark.parametrize(
    ("n_items", "block_chars"),
    [(2, 1), (2, ContaminationRules.block_chars), (40, ContaminationRules.block_chars)],
)
def test_detects_rare_phrase_shared_by_items_regardless_of_block_size(
    spark, n_items, block_chars
):
    shared_words = generate_words("wording", 26)
    items = [
        " ".join(shared_words + generate_words(f"rest {i}", 34)) for i in range(n_items)
    ]
    docs_df = make_docs_df(
        spark, [f"before {' '.join(shared_words)} after", prose(1, 5000)]
    )
    contamination_df = find_contamination(
        docs_df,
        make_benchmark_df(spark, enumerate(items)),
        ContaminationRules(block_chars=block_chars),
    )
    leaks_df = contamination_df.selectExpr("doc_id", "inline(leaks)").select(
        "doc_id", "item_id", "score"
    )
    assert_same_rows(leaks_df, [(0, item_id, 52) for item_id in range(n_items)])


def test_scans_corpus_once_for_vocabulary_and_once_per_block(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = make_docs_df(spark, [embed_in_prose(0, BENCHMARK_ITEMS[1]), prose(1)])
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, BENCHMARK_ITEMS)))
    contamination_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        benchmark_df,
        ContaminationRules(block_chars=1),
    )
    assert rows_read.value == 2 * (1 + len(BENCHMARK_ITEMS))
    assert_same_rows(
        contamination_df.select("doc_id", "contaminated"), [(0, True), (1, False)]
    )


def test_ignores_case_punctuation_and_null_or_short_item_texts(spark):
    reformatted = "“" + "—".join(BENCHMARK_ITEMS[1]).upper() + "”"
    items = [(7, " ".join(BENCHMARK_ITEMS[1]))] * 2 + [
        (None, " ".join(BENCHMARK_ITEMS[2])),
        (1, None),
        (2, ""),
        (3, "one two"),
    ]
    texts = [
        f"\U0001f600 é {reformatted} end",
        " ".join(BENCHMARK_ITEMS[2]),
        *EDGE_CASE_TEXTS,
    ]
    contaminated_rows = sorted(
        find_contamination(make_docs_df(spark, texts), make_benchmark_df(spark, items))
        .where("contaminated")
        .collect()
    )
    assert [row.leaks for row in contaminated_rows] == [
        [(7, 1.0, 40, 5, 3 + len(reformatted))],
        [(None, 1.0, 80, 0, len(texts[1]))],
    ]
    assert find_contamination(
        make_docs_df(spark, texts), make_benchmark_df(spark, [])
    ).where("NOT contaminated").count() == len(texts)


def test_detects_item_in_many_documents_and_at_end_of_long_document(spark):
    texts = [
        *(embed_in_prose(seed, BENCHMARK_ITEMS[2]) for seed in range(300)),
        prose(1, 400_000) + " " + " ".join(BENCHMARK_ITEMS[2]),
    ]
    assert decontaminate(
        make_docs_df(spark, texts),
        make_benchmark_df(spark, [(0, " ".join(BENCHMARK_ITEMS[2]))]),
    ).isEmpty()


def test_plan_flags_all_exact_matches_and_few_other_documents(spark, small_dir):
    def read_normalized_texts(table, id_column):
        rows = read_table_rows(small_dir, table, id_column, "text")
        return {
            row_id: " ".join(re.findall(r"\w+", text.lower())) for row_id, text in rows
        }

    items = read_normalized_texts("benchmark", "item_id").values()
    exact_match_ids = {
        doc_id
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_leaks(spark, small_dir)
        .where("contaminated")
        .collect()
    }
    assert exact_match_ids <= flagged_ids and 0 < len(flagged_ids) < 1.2 * len(
        exact_match_ids
    )
