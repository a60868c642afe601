"""A bitmap of days packed into a few ``bigint`` columns, one bit per day.

``bit_or`` builds the bitmap in one hash aggregate, with partial aggregation before the shuffle. Duplicate rows have
no effect, and the size is fixed regardless of a client's row count: two words for 120 days.
Counts, first and last days and sub-windows then need only integer arithmetic on each client's row.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stillhere.functions.days import within
from stillhere.functions.terms import literal
from stillhere.periods import DayRange
from stillhere.schemas import DAY

# The sign bit stays clear, so that arithmetic on a word cannot overflow.
WORD_DAYS = 63


@dataclass(frozen=True)
class DayBitmap:
    """SQL expressions for a subset of ``days``: bit ``i`` of word ``w`` represents day ``63 * w + i`` of the range."""

    days: DayRange
    words: tuple[str, ...]

    @classmethod
    def named(cls, days: DayRange, prefix: str = "active") -> DayBitmap:
        """Create a bitmap backed by the columns ``<prefix>_0``, ``<prefix>_1`` and so on."""
        return cls(
            days,
            tuple(f"{prefix}_{index}" for index in range(len(days.split(WORD_DAYS)))),
        )

    @classmethod
    def of_array(cls, days: DayRange, array_expr: str) -> DayBitmap:
        """Create a bitmap from an array expression in ``as_array`` format. A null array gives an empty bitmap."""
        return cls(
            days,
            tuple(
                f"coalesce({array_expr}[{index}], 0L)"
                for index in range(len(days.split(WORD_DAYS)))
            ),
        )

    @classmethod
    def of_days(cls, days: DayRange, dates: Collection[date]) -> DayBitmap:
        """Create a constant bitmap of the ``dates`` that fall within ``days``."""
        word_ranges = days.split(WORD_DAYS)
        words = (
            sum(2**bit for bit, day in enumerate(word_range) if day in dates)
            for word_range in word_ranges
        )
        return cls(days, tuple(f"{word}L" for word in words))

    @classmethod
    def of_row(cls, days: DayRange) -> DayBitmap:
        """Create a bitmap with only the current row's day set; empty if that day is outside ``days``."""
        words = (
            f"if({within(word_range)}, shiftleft(1L, datediff({DAY}, {literal(word_range.first)})), 0L)"
            for word_range in days.split(WORD_DAYS)
        )
        return cls(days, tuple(words))

    def assigned(self, source: DayBitmap) -> list[Column]:
        """Return the words of ``source`` aliased to this bitmap's column names."""
        return [
            expr(f"{word} AS {name}")
            for name, word in zip(self.words, source.words, strict=True)
        ]

    def union_of(self, source: DayBitmap | None = None) -> list[Column]:
        """Return ``bit_or`` aggregates of ``source`` (default: this bitmap), aliased to this bitmap's column names."""
        pairs = zip(self.words, (source or self).words, strict=True)
        return [expr(f"bit_or({word}) AS {name}") for name, word in pairs]

    def only_if(self, condition: str) -> DayBitmap:
        """Return this bitmap for rows that match ``condition`` and an empty bitmap otherwise."""
        return DayBitmap(
            self.days, tuple(f"if({condition}, {word}, 0L)" for word in self.words)
        )

    def as_array(self) -> str:
        return f"array({', '.join(self.words)})"

    def with_days_of(self, other: DayBitmap) -> DayBitmap:
        """Return the union with ``other``, which must cover the same date range."""
        pairs = zip(self.words, other.words, strict=True)
        return DayBitmap(
            self.days, tuple(f"({word} | {other_word})" for word, other_word in pairs)
        )

    def without(self, other: DayBitmap) -> DayBitmap:
        """Return this bitmap minus ``other``, which must cover the same date range."""
        pairs = zip(self.words, other.words, strict=True)
        return DayBitmap(
            self.days, tuple(f"({word} & ~{other_word})" for word, other_word in pairs)
        )

    def within(self, days: DayRange) -> DayBitmap:
        """Slice the bitmap to ``days``, realigning the bits to that range."""
        return DayBitmap(days, tuple(map(self.word_for, days.split(WORD_DAYS))))

    def word_for(self, days: DayRange) -> str:
        """Extract a range of at most 63 days as a single word, with the first day at bit 0."""
        parts = []
        for word, word_range in self._pieces():
            if word_range == days:
                return word
            if word_range.first <= days.last and days.first <= word_range.last:
                offset = (word_range.first - days.first).days
                parts.append(
                    f"shiftleft({word}, {offset})"
                    if offset >= 0
                    else f"shiftright({word}, {-offset})"
                )
        return f"(({' | '.join(parts) or '0L'}) & {2 ** len(days) - 1}L)"

    def any(self) -> Column:
        return expr(f"({' | '.join(self.words)}) != 0")

    def any_from(self, start: str, length: int = 1) -> Column:
        """Check whether any of the ``length`` days from ``start`` is set. ``start`` is a per-row date expression."""
        if not 1 <= length <= WORD_DAYS:
            raise ValueError(
                f"the length must be between 1 and {WORD_DAYS} days, got {length}"
            )
        conditions = []
        for word, word_range in self._pieces():
            offset = f"datediff({start}, {literal(word_range.first)})"
            mask = f"{2 ** length - 1}L"
            shifted_mask = f"if({offset} >= 0, shiftleft({mask}, {offset}), shiftright({mask}, -{offset}))"
            conditions.append(
                f"(abs({offset}) < {WORD_DAYS} AND ({word} & {shifted_mask}) != 0)"
            )
        return expr(" OR ".join(conditions))

    def count(self) -> Column:
        return expr(
            f"bigint({' + '.join(f'bit_count({word})' for word in self.words)})"
        )

    def first_day(self) -> Column:
        """Return the earliest day in the bitmap, or null if it is empty."""
        cases = (
            f"WHEN {word} != 0 THEN date_add({literal(word_range.first)}, bit_count({word} ^ ({word} - 1)) - 1)"
            for word, word_range in self._pieces()
        )
        return expr(f"CASE {' '.join(cases)} END")

    def last_day(self) -> Column:
        """Return the latest day in the bitmap, or null if it is empty."""
        cases = (
            f"WHEN {word} != 0 THEN date_add({literal(word_range.first)}, length(bin({word})) - 1)"
            for word, word_range in reversed(self._pieces())
        )
        return expr(f"CASE {' '.join(cases)} END")

    def _pieces(self) -> list[tuple[str, DayRange]]:
        return list(zip(self.words, self.days.split(WORD_DAYS), strict=True))
