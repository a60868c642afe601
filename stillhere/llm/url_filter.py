"""Allow or block URLs based on host and path rules, using a sort-merge range join.

Reversing the domain labels turns ``www.example.com`` into ``com.example.www.``, so a host and its subdomains form one
key interval, and any two rule intervals are either disjoint or nested. URLs and rules are sorted together, then
matched in a single sweep with a stack of active intervals. Neither side is broadcast.
"""

from __future__ import annotations

import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    left,
    lit,
    regexp_extract,
    reverse,
    split,
    translate,
    xxhash64,
)

from stillhere.llm.arrays import as_objects, concat_ranges
from stillhere.llm.batches import (
    Columns,
    map_slices,
    map_partitions,
    normalize_text,
    rows_to_columns,
    left_join_results,
)
from stillhere.session import get_shuffle_partitions
from stillhere.sources.scratch import ScratchSpace

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32
_SPLIT_KEY_CHARS = 256


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from ``url``, the matching ``rule`` and its ``verdict`` to ``pages``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path is treated as empty. The longest ``rule`` (host plus path) takes
    precedence, with ties broken by longer host, then block over allow. Rules with no host or a verdict other than allow
    or block are ignored. Unmatched URLs get a null ``rule`` and the ``default`` verdict. URLs and rules are
    deduplicated before the shuffle.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, got {default!r}"
        )
    host, path = (
        regexp_extract(normalize_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    url_key = concat(_host_key(col("host")), "path")

    valid_rules = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (normalize_text("host") != "")
    )
    grouped_rules = valid_rules.groupBy(
        _ascii_lower(normalize_text("host")).alias("host"),
        normalize_text("path").alias("path"),
    )
    keyed_rules = grouped_rules.agg(F.max("verdict").alias("verdict")).withColumn(
        "key", _host_key(col("host"))
    )

    with ScratchSpace(pages.sparkSession, "url-verdicts") as scratch:
        urls = scratch.save(pages.select(url_key.alias("key")).distinct())
        matches = scratch.result(_range_join(urls, keyed_rules))
    return left_join_results(pages, matches, key=url_key).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.", -1)), "."), lit("."))


def _range_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``key``, ``rule`` and ``verdict`` of each URL that matches a rule."""
    splits = _compute_range_boundaries(urls, get_shuffle_partitions(urls.sparkSession))
    combined = urls.unionByName(rules, allowMissingColumns=True).select(
        "key", "host", "path", "verdict"
    )
    with_range_ids = map_slices(
        combined,
        partial(_assign_ranges, splits=splits),
        f"{combined.schema.toNullable().toDDL()}, range_id int",
    )
    ordered = with_range_ids.repartitionById(
        len(splits) + 1, "range_id"
    ).sortWithinPartitions("key", isnull("verdict"))
    return map_partitions(
        ordered.drop("range_id"),
        _sweep_match_rules,
        "key string, rule string, verdict string",
    )


def _compute_range_boundaries(urls: DataFrame, n_ranges: int) -> list[str]:
    """Return boundary keys for roughly equal range partitions. Keys include paths, so a skewed host can be split."""
    sample = urls.orderBy(xxhash64("key")).limit(n_ranges * _SAMPLES_PER_RANGE)
    keys = sorted(
        key for (key,) in sample.select(left("key", lit(_SPLIT_KEY_CHARS))).collect()
    )
    return (
        sorted(
            {keys[len(keys) * range_id // n_ranges] for range_id in range(1, n_ranges)}
        )
        if keys
        else []
    )


def _assign_ranges(batch: pa.RecordBatch, splits: list[str]) -> Columns:
    """Assign each URL to its range and replicate each rule to every range its interval overlaps."""
    keys = as_objects(batch["key"])
    first_range_ids = np.array([bisect_right(splits, key) for key in keys])
    counts = np.ones_like(first_range_ids)
    for row in np.flatnonzero(batch["verdict"].is_valid()):
        # Rule keys end with ".", and "/" sorts directly after it, giving the exclusive upper bound.
        counts[row] += bisect_left(splits, keys[row][:-1] + "/") - first_range_ids[row]
    return [
        *batch.take(np.repeat(np.arange(len(keys)), counts)).columns,
        concat_ranges(first_range_ids, counts),
    ]


@dataclass
class _ActiveHostRules:
    """Rules for a host whose key interval contains the current sweep position."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.path_lengths:
            if verdict := self.verdicts.get(path[:length]):
                yield self.host + path[:length], verdict


def _sweep_match_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    stack: list[_ActiveHostRules] = []
    for batch in batches:
        matches = []
        for key, host, rule_path, verdict in zip(
            *map(as_objects, batch.columns), strict=True
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].verdicts[rule_path] = verdict
                stack[-1].path_lengths.add(len(rule_path))
                continue
            path = "".join(key.partition("/")[1:])
            if matching_rules := [
                rule for entry in reversed(stack) for rule in entry.fitting(path)
            ]:
                matches.append(
                    (key, *max(matching_rules, key=lambda rule: len(rule[0])))
                )
        yield rows_to_columns(matches, 3)
