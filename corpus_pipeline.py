"""Convert raw documents to training token ids: filter, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` columns present in their input; other columns are dropped. The first stage removes null and
empty texts. Nulls in other columns pass through, and empty input produces empty output. See each operator for how it
handles ties, duplicate rows and missing ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stillhere.llm.decontamination import decontaminate
from stillhere.llm.line_dedup import dedup_lines
from stillhere.llm.near_dedup import drop_near_duplicates
from stillhere.llm.plans import BOILERPLATE_RULES, read_table, tokenize
from stillhere.llm.quality import filter_by_quality
from stillhere.sources.scratch import ScratchSpace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, repetitive or incompressible."""
    return filter_by_quality(_documents(docs))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three documents from all but the last one, and recompute ``n_chars``."""
    return _documents(
        dedup_lines(_documents(docs), BOILERPLATE_RULES).withColumn(
            "n_chars", length("text").cast("long")
        )
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using 80% similarity on five-word shingles."""
    return drop_near_duplicates(_documents(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontaminate(_documents(docs), read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return tokenize(_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", cut_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared directory; only the last is retained."""
    *cleaning_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return scratch.result(encode(spark, docs, sf_dir))


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))
