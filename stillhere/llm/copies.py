"""Exact deduplication, so that text shared by multiple documents is processed only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from stillhere.llm.batches import normalize_text
from stillhere.sources.scratch import ScratchSpace


def text_digest() -> Column:
    """Return the SHA-256 digest of a row's text, used as a join key in place of the full text."""
    return unhex(sha2(normalize_text(), 256))


def assign_text_ids(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per distinct text, with ``digest``, ``first_id``, ``has_copies`` and ``text_id``.

    ``first_id`` is the text's smallest ``doc_id``, and ``has_copies`` flags texts that also appear under another ID.
    ``text_id`` increases with ``first_id`` (nulls last) and is unique even when document IDs are not.
    """
    texts = docs.groupBy(text_digest().alias("digest")).agg(
        expr("bigint(min(doc_id)) AS first_id"),
        expr(
            "count(doc_id) > 0 AND (min(doc_id) < max(doc_id) OR count(doc_id) < count(*)) AS has_copies"
        ),
    )
    sorted_texts = texts.orderBy(asc_nulls_last("first_id"), "digest")
    return scratch.save(
        sorted_texts.withColumn("text_id", monotonically_increasing_id())
    )


def with_text(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the ``text`` column onto ``texts`` (one row per ``digest``), deduplicating ``docs`` before the shuffle."""
    text_lookup = docs.select(
        text_digest().alias("digest"), normalize_text().alias("text")
    ).dropDuplicates(["digest"])
    return texts.join(text_lookup, "digest")
