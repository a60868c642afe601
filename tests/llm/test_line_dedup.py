"""Test line deduplication against brute force, including duplicates that span range partitions and Arrow batches."""

import random
import zlib

import pytest

from stillhere.llm import plans, plans_sql
from stillhere.llm.line_dedup import LineRules, dedup_lines, build_keep_bitmaps
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df
from tests.support import assert_same_rows, assert_same_table, run_sql, settings

FOOTER = "All rights reserved by nobody"
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


def test_dedup_lines_matches_hand_computed_result(spark):
    short_line, accented_line = "é" * 19, "É" * 20
    texts = [
        f"{FOOTER}\nfirst\n{short_line}\n{accented_line}",
        f" \t{FOOTER.upper()}\r",
        f"{short_line}\n{FOOTER}\n{FOOTER}\n{accented_line}",
        f"{short_line}\n{accented_line.lower()}",
        None,
    ]
    assert_same_rows(
        dedup_lines(make_docs_df(spark, texts), LineRules(keep_last=True)),
        [
            (0, f"first\n{short_line}\n{accented_line}", 4, 1),
            (1, "", 1, 1),
            (2, texts[2], 4, 0),
            (3, texts[3], 2, 0),
            (4, "", 1, 0),
        ],
    )


@pytest.mark.parametrize(
    ("min_docs", "keeper", "n_docs"),
    [(2, min, 80), (3, max, 80), (5, min, 80), (3, max, 4)],
)
def test_deduplicates_lines_across_partitions_and_batches(
    spark, min_docs, keeper, n_docs
):
    rng = random.Random(min_docs)
    lines = [FOOTER] * 30 + [f"{FOOTER} {i}" for i in range(n_docs)] + ["", "short"]
    doc_ids = [None, -(2**63), 2**63 - 1, *range(n_docs)]
    rows = [
        (rng.choice(doc_ids), "\n".join(rng.choices(lines, k=rng.randint(1, 8))))
        for _ in range(n_docs)
    ]
    rows += rows[:2] + [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    with settings(spark, SMALL_BATCH_CONF):
        deduped_rows = dedup_lines(
            make_docs_df(spark, rows),
            LineRules(min_docs=min_docs, keep_last=keeper is max),
        ).collect()
    assert_same_rows(
        deduped_rows, remove_duplicate_lines(rows, min_docs=min_docs, keeper=keeper)
    )


def test_keep_bitmap_is_compact_for_long_document(spark):
    long_text = "\n".join([*map(str, range(400_000)), FOOTER])
    (row,) = build_keep_bitmaps(
        make_docs_df(spark, [FOOTER, long_text]), LineRules(min_docs=2)
    ).collect()
    assert (
        row.doc_id == 1
        and len(row.keep) < 100
        and zlib.decompress(row.keep) == b"\xff" * 50_000 + b"\x00"
    )


def test_rejects_min_docs_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        LineRules(min_docs=1)


def test_plan_matches_sql(spark, small_dir):
    expected = run_sql(small_dir, plans_sql.BOILERPLATE_LINES)
    assert_same_table(plans.boilerplate_lines(spark, small_dir).toArrow(), expected)
