"""Test word statistics against a reference implementation, and compression bands on synthetic low-quality text."""

import base64
import random

import pytest

from stillhere.llm import plans, plans_sql
from stillhere.llm.quality import (
    QualityRules,
    fit_bands,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.brute_force import word_statistics
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose, read_table_rows
from tests.support import assert_same_rows, assert_same_table, run_sql

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_random_text(n_words: int) -> str:
    rng = random.Random(n_words)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def make_compressible_text(n_words: int) -> str:
    """Return highly compressible text with no repeated words."""
    return " ".join(f"{'-' * 40}{i}" for i in range(n_words))


def test_word_statistics_match_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab é#\n\n  \t\r", k=rng.randrange(300)))
        for _ in range(200)
    ]
    boundary_texts = [
        prose(1, 49),
        prose(1, 50),
        prose(2, 26) + " x" * 26,
        prose(2, 25) + " x" * 26,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a b",
        "c a b c",
        prose(3, 400_000),
    ]
    stats_df = evaluate_quality(make_docs_df(spark, texts)).select(
        "doc_id", *STATISTIC_COLUMNS
    )
    assert_same_rows(
        stats_df,
        [(doc_id, *word_statistics(text)) for doc_id, text in enumerate(texts)],
    )


def test_rejects_low_quality_documents_with_expected_reason(spark):
    reasons = {
        **{prose(length, length): None for length in (50, 300, 5000, 200_000)},
        prose(1, 2000) + " " + make_random_text(60): None,
        prose(1, 49): "too_short",
        prose(1, 30) * 4: "repeated_words",
        make_compressible_text(60): "repetitive",
        make_compressible_text(20_000): "repetitive",
        make_random_text(60): "incompressible",
        make_random_text(5000): "incompressible",
        make_random_text(300) + " " + make_compressible_text(150): "junk_chunks",
    }
    docs_df = make_docs_df(spark, reasons)
    expected = [
        (doc_id, reason, reason is None)
        for doc_id, reason in enumerate(reasons.values())
    ]
    assert_same_rows(
        evaluate_quality(docs_df).select("doc_id", "reason", "kept"), expected
    )
    assert_same_rows(
        filter_by_quality(docs_df),
        [(doc_id, text) for doc_id, text in enumerate(reasons) if not reasons[text]],
    )


def test_compression_limits_depend_on_text_length():
    rules = QualityRules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6)))
    assert [rules.limits(length) for length in (0, 1000, 10**6)] == [
        (0.4, 1.0),
        pytest.approx((0.3, 0.8)),
        (0.2, 0.6),
    ]
    with pytest.raises(ValueError, match="rising"):
        QualityRules(bands=rules.bands[::-1])


def test_fitted_bands_improve_holdout_filtering_and_keep_good_documents(
    spark, small_dir
):
    labeled_df = plans.read_table(spark, small_dir, "documents").join(
        plans.read_table(spark, small_dir, "labels"), "doc_id"
    )
    rules = fit_bands(labeled_df.where("quality = 1 AND doc_id % 2 = 0"))
    holdout_df = evaluate_quality(
        labeled_df.where("quality = 0 OR doc_id % 2 = 1"), rules
    ).where("NOT base_failed")
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.8


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", *[prose(1, 300)] * 100, prose(2, 300)]],
    ids=["none", "copies"],
)
def test_fit_bands_keeps_defaults_with_too_few_distinct_texts(spark, texts):
    for length, *limits in fit_bands(make_docs_df(spark, texts)).bands:
        assert limits == pytest.approx(QualityRules().limits(length))


def test_plan_matches_sql_and_keeps_good_documents(spark, small_dir):
    quality_table = plans.quality_verdicts(spark, small_dir).toArrow()
    assert_same_table(
        quality_table.select(["doc_id", *STATISTIC_COLUMNS]),
        run_sql(small_dir, plans_sql.WORD_STATISTICS),
    )
    quality_labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    assert all(
        row["kept"] != row["base_failed"]
        for row in quality_table.to_pylist()
        if quality_labels.get(row["doc_id"])
    )
