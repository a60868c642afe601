"""Test every corpus operator and pipeline stage on empty input, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from stillhere.llm import plans
from stillhere.llm.decontamination import decontaminate, find_contamination
from stillhere.llm.line_dedup import dedup_lines
from stillhere.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from stillhere.llm.piece_codec import encode
from stillhere.llm.quality import evaluate_quality, filter_by_quality
from stillhere.llm.secret_scan import scan_secrets
from stillhere.llm.substring_dedup import dedup_passages
from stillhere.llm.token_counts import count_tokens
from stillhere.llm.toxicity import score_toxicity, train_toxicity
from stillhere.llm.url_filter import RULE_SCHEMA, classify_urls
from stillhere.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_docs_df, prose
from tests.support import assert_same_rows

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = """digest version keep kept reason score predicted ids n_tokens n_words n_lines host path rule verdict key
    component_id leaks passages finding secrets toxic item_id text_id source leads raw a.b c`d""".split()

ANNOTATORS = {
    "passages": lambda docs, _: dedup_passages(docs),
    "toxicity": lambda docs, deps: score_toxicity(
        docs, train_toxicity(docs, deps["labels"])
    ),
    "token counts": lambda docs, deps: count_tokens(docs, deps["model"]),
    "lines": lambda docs, _: dedup_lines(docs),
    "encoding": lambda docs, deps: encode(docs, deps["model"], round_trip=True),
    "urls": lambda docs, deps: classify_urls(
        docs.withColumn("url", expr("'x://net/es/' || text")), deps["rules"]
    ),
    "quality": lambda docs, _: evaluate_quality(docs),
    "near duplicates": lambda docs, _: find_near_duplicates(docs),
    "secrets": lambda docs, _: scan_secrets(docs),
    "leaks": lambda docs, deps: find_contamination(docs, deps["benchmark"]),
}
FILTERS = {
    "keep good": lambda docs, _: filter_by_quality(docs),
    "drop near duplicates": lambda docs, _: drop_near_duplicates(docs),
    "decontaminate": lambda docs, deps: decontaminate(docs, deps["benchmark"]),
}
STAGES = {
    name: lambda docs, deps, stage=stage: stage(docs.sparkSession, docs, deps["folder"])
    for name, stage in corpus_pipeline.STAGES
}
OPERATORS = ANNOTATORS | FILTERS | STAGES
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, prose(1)),
    (20, prose(2)),
    (20, prose(2)),
    (20, prose(3)),
]


@pytest.fixture(scope="module")
def results(spark, request, tiny_dir, model_path):
    """Run the selected operators concurrently on plain, conflicting and empty input; return (dtypes, rows) futures."""
    deps = {
        name: plans.read_table(spark, tiny_dir, name)
        for name in ("labels", "benchmark")
    }
    deps |= {
        "model": model_path,
        "folder": tiny_dir,
        "rules": create_small_dataframe(spark, plans.URL_RULES, RULE_SCHEMA),
    }
    docs = make_docs_df(spark, ROWS)
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS} | {
        "nothing": lit(None)
    }
    inputs = {
        "plain": docs,
        "clashing": docs.withColumns(extra_columns),
        "empty": make_docs_df(spark, []),
    }

    def run_operator(name, kind):
        result_df = OPERATORS[name](inputs[kind], deps)
        return result_df.dtypes, result_df.collect()

    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module.__name__ == __name__
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, kind): pool.submit(run_operator, name, kind)
            for name in names
            for kind in inputs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result_with_same_schema(results, name):
    assert results[name, "empty"].result() == (results[name, "plain"].result()[0], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(results, name):
    (dtypes, expected), (_, actual) = (
        results[name, kind].result() for kind in ("plain", "clashing")
    )
    assert expected
    assert_same_rows(
        [[row[column] for column, _ in dtypes] for row in actual], expected
    )
    if name not in STAGES:
        assert {
            row[column]
            for row in actual
            for column in CONFLICTING_COLUMNS
            if column not in dict(dtypes)
        } == {"mine"}


@pytest.mark.parametrize("name", ANNOTATORS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(results, name):
    _, rows = results[name, "plain"].result()
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in ROWS])
    assert len({repr(row) for row in rows if row.doc_id == 20}) == 2
