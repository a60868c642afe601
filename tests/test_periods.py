"""Test date ranges and the time windows used by the fit and scoring jobs."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stillhere.periods import DayRange, TimeWindow, fit_window, scoring_window
from tests.support import june


@given(
    st.dates(date(1990, 1, 1), date(2090, 1, 1)),
    st.integers(1, 400),
    st.integers(1, 60),
)
def test_holdout_starts_immediately_after_model_window(start, model_days, holdout_days):
    window = TimeWindow(start, model_days, holdout_days)
    assert list(window.model) == [
        start - timedelta(offset) for offset in range(model_days, 0, -1)
    ]
    assert list(window.holdout) == [
        start + timedelta(offset) for offset in range(holdout_days)
    ]
    assert list(window.span) == [*window.model, *window.holdout]


@given(st.integers(1, 200), st.integers(1, 70))
def test_split_covers_each_day_exactly_once(length, chunk_size):
    days = DayRange.starting(june(1), length)
    chunks = days.split(chunk_size)
    assert [day for chunk in chunks for day in chunk] == list(days)
    assert all(len(chunk) == chunk_size for chunk in chunks[:-1])


def test_fit_window_excludes_run_date_and_scoring_window_includes_it():
    assert fit_window("2024-06-30") == DayRange("2024-03-02", "2024-06-29")
    assert scoring_window(datetime(2024, 6, 30, 23, 59)) == DayRange(
        "2024-03-03", "2024-06-30"
    )


def test_holdout_can_start_relative_to_today():
    assert TimeWindow.from_today(-7).holdout_start == date.today() - timedelta(7)


def test_window_start_is_clamped_to_min_date():
    assert scoring_window(june(1), 2**31 - 1).first == date.min


def test_ranges_are_parsed_from_strings():
    assert DayRange.parse("2024-06-01..2024-06-03") == DayRange(june(1), june(3))
    assert list(DayRange.parse("2024-06-01")) == [june(1)]


@pytest.mark.parametrize("text", ["2024-06-31", "2024-06-03..2024-06-01", "June"])
def test_invalid_ranges_are_rejected(text):
    with pytest.raises(ValueError):
        DayRange.parse(text)


@pytest.mark.parametrize("lengths", [(0, 14), (90, 0), (-1, 14)])
def test_empty_windows_are_rejected(lengths):
    with pytest.raises(ValueError, match="at least one day"):
        TimeWindow(june(1), *lengths)
