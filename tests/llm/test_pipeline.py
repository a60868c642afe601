"""Test that each pipeline stage operates on the output of the previous stage."""

import pyarrow as pa

import corpus_pipeline
from stillhere.llm.plans import read_table
from tests.llm.support import apply_random_edits, prose, generate_words
from tests.support import assert_same_rows, write_rows

FOOTER = prose("footer", 400)
BENCHMARK_ITEM = generate_words("item", 40)
SCHEMA = pa.schema(
    zip(
        corpus_pipeline.DOCUMENT_COLUMNS,
        ["int64", "string", "string", "string", "int64"],
    )
)

TEXTS = {
    0: None,
    1: prose(1, 49),
    2: prose(2, 20) * 10,
    # These are near-duplicates only until their shared footer is removed.
    3: f"{prose(3, 30)}\n{FOOTER}",
    4: f"{prose(4, 30)}\n{FOOTER}",
    5: f"{prose(5, 30)}\n{FOOTER}",
    # This document would retain the footer if the first stage did not filter it out.
    6: f"{FOOTER}\n{FOOTER}",
    7: prose(7, 200),
    8: prose(7, 195),
    9: prose(7, 200),
    10: f"{prose(10)} {' '.join(apply_random_edits(BENCHMARK_ITEM, 10))}",
    11: prose(11, 100_000),
}
LEFT = {3: prose(3, 30), 4: prose(4, 30), 5: TEXTS[5], 7: TEXTS[7], 11: TEXTS[11]}


def write_tables(folder, texts: dict) -> str:
    rows = [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in texts.items()
    ]
    write_rows(folder / "documents.parquet", rows, SCHEMA)
    write_rows(
        folder / "benchmark.parquet",
        [{"item_id": 0, "text": " ".join(BENCHMARK_ITEM)}],
        None,
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    folder = write_tables(tmp_path, TEXTS)
    docs_df, ids_by_stage = read_table(spark, folder, "documents"), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}.parquet")
        docs_df = read_table(spark, folder, name)
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [[3, 4, 5, 7, 8, 9, 10, 11]] * 2 + [
        [3, 4, 5, 7, 10, 11],
        [*LEFT],
    ]
    assert_same_rows(
        docs_df,
        [(doc_id, text, None, "web", len(text)) for doc_id, text in LEFT.items()],
    )


def test_full_pipeline_encodes_retained_documents(spark, tmp_path, library):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, TEXTS))
    assert dict(result_df.select("doc_id", "ids").collect()) == {
        doc_id: library.encode(text) for doc_id, text in LEFT.items()
    }
