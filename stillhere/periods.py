"""Date ranges and the split between a model window and its holdout period."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

MODEL_DAYS = 120
FIT_HOLDOUT_DAYS = 7
WEEK_DAYS = 7
MONTH_DAYS = 28


def as_date(value: date | str) -> date:
    """Convert a date, datetime or ISO date string to a date."""
    if isinstance(value, datetime):
        return value.date()
    return value if isinstance(value, date) else date.fromisoformat(value)


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "first", as_date(self.first))
        object.__setattr__(self, "last", as_date(self.last))
        if self.last < self.first:
            raise ValueError(f"a range needs at least one day, got {self}")

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse ``first..last`` or a single date."""
        first, _, last = text.partition("..")
        return cls(first, last or first)

    @classmethod
    def ending(cls, last: date | str, length: int) -> DayRange:
        return cls(add_days(as_date(last), 1 - length), last)

    @classmethod
    def starting(cls, first: date | str, length: int) -> DayRange:
        return cls(first, add_days(as_date(first), length - 1))

    @classmethod
    def covering(cls, ranges: Iterable[DayRange]) -> DayRange:
        """Return the shortest range that contains all of ``ranges``."""
        ranges = list(ranges)
        return cls(
            min(day_range.first for day_range in ranges),
            max(day_range.last for day_range in ranges),
        )

    def following(self, length: int) -> DayRange:
        """Return the range of ``length`` days immediately after this one."""
        return DayRange.starting(add_days(self.last, 1), length)

    def widened(self, before: int = 0, after: int = 0) -> DayRange:
        return DayRange(add_days(self.first, -before), add_days(self.last, after))

    def split(self, length: int) -> list[DayRange]:
        """Split into consecutive ranges of ``length`` days; the last may be shorter."""
        starts = (
            add_days(self.first, offset) for offset in range(0, len(self), length)
        )
        return [
            DayRange(start, min(add_days(start, length - 1), self.last))
            for start in starts
        ]

    def covers(self, other: DayRange) -> bool:
        return self.first <= other.first and other.last <= self.last

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(offset) for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"


@dataclass(frozen=True)
class TimeWindow:
    """A model window that ends the day before ``holdout_start``, and the holdout that follows it."""

    holdout_start: date
    model_days: int = 90
    holdout_days: int = 14

    def __post_init__(self) -> None:
        object.__setattr__(self, "holdout_start", as_date(self.holdout_start))
        if self.model_days < 1 or self.holdout_days < 1:
            raise ValueError(
                "the model window and the holdout need at least one day each"
            )

    @classmethod
    def from_today(
        cls, days: int, model_days: int = 90, holdout_days: int = 14
    ) -> TimeWindow:
        """Create a window whose holdout starts ``days`` from today: 1 is tomorrow, -7 is a week ago."""
        return cls(add_days(date.today(), days), model_days, holdout_days)

    @property
    def model(self) -> DayRange:
        return DayRange.ending(add_days(self.holdout_start, -1), self.model_days)

    @property
    def holdout(self) -> DayRange:
        return DayRange.starting(self.holdout_start, self.holdout_days)

    @property
    def span(self) -> DayRange:
        return DayRange(self.model.first, self.holdout.last)


def fit_window(run_date: date | str, model_days: int = MODEL_DAYS) -> DayRange:
    """Return the training window, which ends the day before ``run_date``."""
    return TimeWindow(run_date, model_days).model


def scoring_window(run_date: date | str, model_days: int = MODEL_DAYS) -> DayRange:
    """Return the scoring window, which ends on ``run_date`` (inclusive)."""
    return DayRange.ending(run_date, model_days)
