"""Strict parsers for dates and sample buckets stored as strings. Malformed values become null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stillhere.functions.terms import literal
from stillhere.periods import DayRange
from stillhere.schemas import DAY, N_BUCKETS

# Ranges up to this length are matched with an IN list, which is cheaper than validating digits.
_MAX_IN_LIST_DAYS = 400


def compact(day: date) -> str:
    """Format a date as yyyyMMdd."""
    return day.isoformat().replace("-", "")


def is_compact_day(expr: str, days: DayRange | None = None) -> str:
    """Build a predicate that ``expr`` is a valid yyyyMMdd date of exactly eight ASCII digits, within ``days`` if given.

    The range filter compares the raw string, so it prunes date partitions and Parquet row groups.
    """
    if days is None:
        return _is_real_day(expr)
    is_valid = (
        _is_real_day(expr)
        if len(days) > _MAX_IN_LIST_DAYS
        else _is_listed_day(expr, days)
    )
    return f"{expr} >= '{compact(days.first)}' AND {expr} <= '{compact(days.last)}' AND {is_valid}"


def _is_listed_day(expr: str, days: DayRange) -> str:
    in_list = ", ".join(f"'{compact(day)}'" for day in days)
    return f"{expr} IN ({in_list})"


def _is_real_day(expr: str) -> str:
    number = f"try_cast({expr} AS INT)"
    # After prefixing a 1, anything other than eight digits fails to parse or gives a smaller number.
    has_eight_digits = f"octet_length({expr}) = 8 AND try_cast(concat('1', {expr}) AS INT) >= 100010101"
    is_valid_month = f"({number} div 100 - 1) % 100 < 12"
    is_valid_day = f"({number} - 1) % 100 < 28 OR day({compact_day_to_date(expr)}) = {number} % 100"
    return f"{has_eight_digits} AND {is_valid_month} AND ({is_valid_day})"


def compact_day_to_date(expr: str) -> str:
    """Convert a string validated by ``is_compact_day`` to a date. Arithmetic is many times faster than ``to_date``."""
    number = f"try_cast({expr} AS INT)"
    months = f"int(({number} div 10000 - 1) * 12 + {number} div 100 % 100 - 1)"
    return f"date_add(add_months(DATE'0001-01-01', {months}), {number} % 100 - 1)"


def parse_compact_day(expr: str) -> Column:
    """Parse ``expr`` as a yyyyMMdd date, returning null if it is invalid."""
    return F.expr(
        f"CASE WHEN {is_compact_day(expr)} THEN {compact_day_to_date(expr)} END"
    )


def parse_iso_day(expr: str) -> Column:
    """Parse ``expr`` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    matches_format = f"octet_length({expr}) = 10 AND {expr} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return F.expr(f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END")


def within(days: DayRange) -> str:
    """Build a predicate that the row's day falls within ``days``."""
    return f"{DAY} >= {literal(days.first)} AND {DAY} <= {literal(days.last)}"


def parse_bucket(column: str = "sample_id") -> Column:
    """Parse a sample id as a bucket number, returning null unless it is exactly one of '0' to '99'."""
    text = f"string({column})"
    number = f"try_cast({text} AS INT)"
    is_valid = f"{number} >= 0 AND {number} < {N_BUCKETS} AND string({number}) = {text}"
    return F.expr(f"CASE WHEN {is_valid} THEN {number} END")


def build_calendar(spark: SparkSession, days: DayRange) -> DataFrame:
    """Build a date spine with one row per day in ``days``."""
    return spark.range(0, len(days), 1, 1).selectExpr(
        f"date_add({literal(days.first)}, int(id)) AS {DAY}"
    )
