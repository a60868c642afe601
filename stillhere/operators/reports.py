"""Aggregation helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stillhere.functions.terms import quoted


def aggregate(rows: DataFrame, by: Iterable[str], /, **agg_exprs: str) -> DataFrame:
    """Group by the given columns and compute each SQL aggregate expression, aliased to its keyword name."""
    return rows.groupBy(*map(quoted, by)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def with_placeholder_rows(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Append an otherwise null row per value, so that grouping by ``column`` includes values with no data."""
    placeholders = rows.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(values))).alias(column)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)
