"""Test client summaries against hand-computed values and a pure Python reference implementation."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from stillhere.jobs.summary import client_summary, summary_to_pandas
from stillhere.operators.history import History
from stillhere.operators.patterns import generate_all_patterns, sample_clients
from stillhere.operators.rfn import MAX_PACKED_DAYS, summarise_clients
from stillhere.periods import DayRange, TimeWindow
from stillhere.session import create_small_dataframe
from stillhere.sources.scratch import ScratchSpace
from tests.support import assert_same_rows, june, make_lake_source, make_lake_row

ACTIVITY_SCHEMA = "client_id string, sample_id string, submission_date date, `os name` string, country string"
WEEK = TimeWindow(june(8), model_days=7, holdout_days=3)


@pytest.fixture
def lake(tmp_path):
    days_by_client = {
        ("daily", "1"): range(-2, 13),
        ("once", "1"): [2],
        ("last minute", "1"): [7, 10],
        ("repeats", "1"): [3, 3, 3, 4, 8, 8, 8],
        ("moved", "1"): [1, 6],
        ("moved", "2"): [5, 9],
        ("too early", "1"): [0],
        ("too late", "1"): [8],
        (None, None): [1, 2, 8],
    }
    return make_lake_source(
        tmp_path,
        [
            make_lake_row(key[0], june(day), key[1])
            for key, days in days_by_client.items()
            for day in days
        ],
    )


def test_summary_with_holdout(spark, lake):
    assert_same_rows(
        client_summary(spark, lake, WEEK, holdout=True),
        [
            ("daily", "1", 6, 6, 6, june(7), june(1), 3),
            ("once", "1", 0, 0, 5, june(2), june(2), 0),
            ("last minute", "1", 0, 0, 0, june(7), june(7), 1),
            ("repeats", "1", 1, 1, 4, june(4), june(3), 1),
            ("moved", "1", 5, 1, 6, june(6), june(1), 1),
            ("moved", "2", 0, 0, 2, june(5), june(5), 1),
            (None, None, 1, 1, 6, june(2), june(1), 0),
        ],
    )


def test_historical_summary_counts_duplicates_and_excludes_last_holdout_day(
    spark, lake
):
    rows = client_summary(spark, lake, WEEK, holdout=True, historical=True).collect()
    counts = {row.client_id: (row.frequency, row.n_holdout) for row in rows}
    assert (counts["repeats"], counts["daily"], counts["last minute"]) == (
        (3, 3),
        (6, 2),
        (0, 0),
    )

    one_day_holdout_df = client_summary(
        spark, lake, TimeWindow(june(8), 7, 1), holdout=True, historical=True
    )
    assert {row.n_holdout for row in one_day_holdout_df.collect()} == {0}


def test_summary_to_pandas_enforces_max_rows(spark, lake):
    summary_df = client_summary(spark, lake, WEEK)
    pandas_df = summary_to_pandas(summary_df, max_rows=7)
    assert len(pandas_df) == 7 and pandas_df["min_day"].dtype.kind == "M"
    with pytest.raises(ValueError, match="more than 6 rows"):
        summary_to_pandas(summary_df, max_rows=6)


def generate_activity(days: DayRange) -> list[tuple]:
    rng = random.Random(len(days))
    dim_values = [None, "", "a", "B", "é"]
    boundary_days = [
        days.first - timedelta(1),
        days.first,
        days.last,
        days.last + timedelta(1),
    ]
    return [
        (
            client_id,
            rng.choice(["1", None]),
            rng.choice(rng.choice([boundary_days, list(days)])),
            *rng.choices(dim_values, k=2),
        )
        for client_id in [None, *map(str, range(60))]
        for _ in range(rng.choice([1, 2, 5, 200]))
    ]


def brute_force_summary(rows: list[tuple], window: DayRange) -> list[tuple]:
    records_by_client = defaultdict(list)
    for client_id, sample_id, day, *dims in rows:
        if window.first <= day <= window.last:
            records_by_client[client_id, sample_id].append((day, dims))
    summary = []
    for key, records in records_by_client.items():
        active_days = {day for day, _ in records}
        first_day, dims = min(
            records,
            key=lambda record: (
                record[0],
                [(value is not None, value) for value in record[1]],
            ),
        )
        pattern = (
            (max(active_days) - first_day).days,
            len(active_days) - 1,
            (window.last - first_day).days,
        )
        summary.append((*key, *pattern, max(active_days), first_day, *dims))
    return summary


@pytest.mark.parametrize(
    "length", [1, 62, 63, 64, 126, 127, MAX_PACKED_DAYS, MAX_PACKED_DAYS + 1]
)
def test_any_window_length_matches_brute_force(spark, length):
    window = DayRange.ending(june(30), length)
    rows = generate_activity(window)
    summary_df = summarise_clients(
        create_small_dataframe(spark, rows, ACTIVITY_SCHEMA),
        window,
        ["os name", "country"],
    )
    assert_same_rows(summary_df, brute_force_summary(rows, window))


def test_history_subwindow_summary_matches_brute_force(spark):
    days = DayRange.ending(june(30), 200)
    rows = generate_activity(days)
    with ScratchSpace(spark, "history") as scratch:
        history = History.of(
            create_small_dataframe(spark, rows, ACTIVITY_SCHEMA),
            days,
            ["os name", "country"],
        ).saved(scratch)
        for offset, length in [
            (0, 200),
            (1, 63),
            (62, 2),
            (63, 63),
            (70, 130),
            (199, 1),
        ]:
            window = DayRange.starting(days.first + timedelta(offset), length)
            assert_same_rows(history.summary(window), brute_force_summary(rows, window))
    with pytest.raises(ValueError, match="does not cover"):
        history.summary(days.widened(after=1))


def test_generated_patterns_match_all_daily_activity_sequences(spark):
    expected = {
        (bitmask.bit_length(), bitmask.bit_count(), n)
        for n in range(9)
        for bitmask in range(2**n)
    }
    assert_same_rows(generate_all_patterns(spark, 9), expected)


def test_sampling_keeps_all_rows_per_client_regardless_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "string(id % 10000) AS client_id", "string(id % 100) AS sample_id"
    )
    sampled_counts_df = sample_clients(df, 0.1).groupBy("client_id").count()
    assert {row["count"] for row in sampled_counts_df.collect()} == {3}
    assert 880 < sampled_counts_df.count() < 1120
    assert_same_rows(
        sample_clients(df.repartition(3).checkpoint(), 0.1), sample_clients(df, 0.1)
    )
    assert sample_clients(sample_clients(df, 0.1, seed=1), 0.1).count() < 450
