"""Null-safe hashing, sampling and joins on key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, shiftrightunsigned

from stillhere.functions.terms import quoted

# The Bloom filter is capped at 2**20 slots of 64 bits. Overfilling it only sends more false positives to the exact join.
_FILTER_SLOT_BITS = 20


def hash_columns(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. ``xxhash64`` skips nulls, so a null flag is hashed for each column too."""
    parts = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return expr(f"xxhash64({int(seed)}L, {parts})")


def is_sampled(columns: Sequence[str], fraction: float, seed: int = 0) -> Column:
    """Build a predicate that samples a ``fraction`` of the keys by hash.

    Sampling depends only on the key and the seed, so a retried task selects the same keys and the filter
    can run before rows are shuffled by key.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sample fraction must be above 0 and at most 1, got {fraction}"
        )
    if fraction == 1:
        return lit(True)
    return shiftrightunsigned(hash_columns(columns, seed), 1) < int(fraction * 2**63)


def null_safe_join_condition(
    left_alias: str, right_alias: str, columns: Sequence[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}"
            for name in map(quoted, columns)
        )
    )


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``other_df``. If it is small and stored or cached, ``rows`` is not shuffled."""
    return rows.alias("candidate").join(
        other_df.alias("member"),
        null_safe_join_condition("candidate", "member", keys),
        "semi",
    )


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``other_df``."""
    return rows.alias("candidate").join(
        other_df.alias("member"),
        null_safe_join_condition("candidate", "member", keys),
        "anti",
    )


def bloom_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``anti_join`` on a stored table where most rows have no match, using two scans and minimal shuffling.

    A bounded Bloom filter rules out a match for most rows without a shuffle. Only the rest go through the exact join.
    """
    # Keys of different types can be equal, but hash differently.
    if (
        rows.select(*map(quoted, keys)).dtypes
        != other_df.select(*map(quoted, keys)).dtypes
    ):
        return anti_join(rows, other_df, keys)
    key_hash = hash_columns(keys).alias("_hash")
    slot = expr(f"shiftrightunsigned(_hash, {64 - _FILTER_SLOT_BITS})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    bloom_df = (
        other_df.select(key_hash)
        .groupBy(slot.alias("_slot"))
        .agg(expr(f"bit_or({mask}) AS _bits"))
    )
    joined_df = rows.select("*", key_hash).join(
        broadcast(bloom_df), slot == col("_slot"), "left"
    )
    is_absent = expr(f"(({mask}) & ~coalesce(_bits, 0L)) != 0")
    unmatched_df, candidates_df = (
        joined_df.where(condition).drop("_hash", "_slot", "_bits")
        for condition in (is_absent, ~is_absent)
    )
    return unmatched_df.union(anti_join(candidates_df, other_df, keys))
