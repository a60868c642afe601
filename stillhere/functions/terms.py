"""Helpers for building Spark SQL expressions.

Formulas in this package are written as SQL strings, such as ``(alpha + frequency) / (alpha + beta + age)``, for
``selectExpr`` and ``expr``. They stay close to the mathematical notation, and Spark builds each in one call where the
Column API needs several per operator. Only identifiers, numbers and dates are interpolated; string values always go
through ``lit``.
"""

from __future__ import annotations

from datetime import date


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: float | date) -> str:
    """Format a SQL literal for a full-precision double or a date of any year."""
    return (
        f"DATE'{value.isoformat()}'"
        if isinstance(value, date)
        else f"{float(value)!r}D"
    )
