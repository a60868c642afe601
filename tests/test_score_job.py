"""The scoring job: the layout of its store, reruns, backfills and requested runs."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from stillhere.errors import MissingParametersError, InsufficientClientsError
from stillhere.jobs.gate import DriftGate
from stillhere.jobs.requests import run_score_requests
from stillhere.jobs.score import (
    ScoreOptions,
    ScoreRun,
    backfill_scores,
    publish_pattern_scores,
    run_score,
    score_around_outages,
    score_clients,
)
from stillhere.params import DEFAULT_INITIAL_PARAMS
from stillhere.schemas import REQUEST_SCHEMA
from stillhere.session import create_small_dataframe
from stillhere.sources.population import Population
from stillhere.sources.stores import DatePartitionedStore, ProfileStore
from tests.brute_force import ExactPosterior
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    list_subdirectories,
    june,
    make_lake_source,
    make_lake_row,
)


@pytest.fixture
def store(spark, tmp_path):
    return ProfileStore(spark, str(tmp_path / "profiles"))


def test_scored_profiles_round_trip_through_store(spark, awkward, store, caplog):
    with caplog.at_level(logging.INFO, "stillhere"):
        published_df = run_score(
            spark, june(25), awkward.lake, awkward.param_store, store
        )
    assert_same_rows(
        published_df,
        score_clients(spark, june(25), awkward.lake, awkward.params(june(25))),
    )
    buckets = ["1", "42", "63", "64", "7", "85", "99", "__HIVE_DEFAULT_PARTITION__"]
    assert list_subdirectories(f"{store.path}/submission_date_s3=2024-06-25") == [
        f"sample_id={bucket}" for bucket in buckets
    ]
    assert "of 2024-06-20" in caplog.text and caplog.text.count("Row(") == 5


def test_nothing_is_written_without_parameters(spark, awkward, store):
    with pytest.raises(MissingParametersError):
        run_score(spark, "2024-01-14", awkward.lake, awkward.param_store, store)
    with pytest.raises(MissingParametersError):
        backfill_scores(
            spark,
            ["2024-01-14", "2024-01-15"],
            awkward.lake,
            awkward.param_store,
            store,
        )
    assert not list_subdirectories(store.path)


def test_date_without_clients_publishes_empty_partition(spark, awkward, store):
    assert run_score(
        spark, "2031-01-01", awkward.lake, awkward.param_store, store
    ).isEmpty()
    assert store.last_finished() == date(2031, 1, 1)


def test_rerun_removes_stale_buckets_and_preserves_other_dates(spark, awkward, store):
    backfill_scores(spark, [june(1), june(2)], awkward.lake, awkward.param_store, store)
    mtimes_before = get_parquet_mtimes(store.folder(june(1)))
    single_bucket_options = ScoreOptions(population=Population(sample_ids=7))
    run_score(
        spark, june(2), awkward.lake, awkward.param_store, store, single_bucket_options
    )
    assert list_subdirectories(store.folder(june(2))) == ["sample_id=7"]
    assert get_parquet_mtimes(store.folder(june(1))) == mtimes_before


def test_failed_rerun_preserves_published_partition(spark, awkward, store):
    published_df = run_score(spark, june(1), awkward.lake, awkward.param_store, store)
    mtimes_before = get_parquet_mtimes(store.folder(june(1)))
    with pytest.raises(Exception, match="lost task"):
        store.publish(
            june(1),
            published_df.withColumn(
                "frequency", raise_error("lost task").cast("bigint")
            ),
        )
    assert (
        mtimes_before
        and get_parquet_mtimes(store.path) == mtimes_before
        and store.is_finished(june(1))
    )


def test_drift_gate_quarantines_drifted_run_and_publishes_next_valid_run(
    spark, store, tmp_path
):
    def submit(day: int, *probs: float):
        rows = [(str(client_id), "1", prob) for client_id, prob in enumerate(probs)]
        profiles_df = create_small_dataframe(
            spark, rows, "client_id string, sample_id string, prob_mau double"
        )
        return gate.submit(ScoreRun(june(day), DEFAULT_INITIAL_PARAMS), profiles_df)[1:]

    gate = DriftGate(store, ProfileStore(spark, str(tmp_path / "held")), max_shift=0.25)
    assert submit(1, 0.0, 0.09, 0.95, 1.0) == (4, None, None, True)
    assert submit(2, 0.5, 1.0) == (2, june(1), 0.5, False)
    assert submit(3, 0.0, 0.1, 0.9, 0.9) == (4, june(1), 0.25, True)
    mtimes_before = get_parquet_mtimes(store.path)
    assert submit(3, 0.5) == (1, june(1), 1.0, False)
    with pytest.raises(InsufficientClientsError):
        submit(4)

    assert (
        store.dates() == [june(1), june(3)]
        and get_parquet_mtimes(store.path) == mtimes_before
    )
    assert (
        gate.quarantine.read(june(2)).count() == 2 and gate.held_shift(june(2)) == 0.5
    )


def test_inactivity_during_outage_is_not_treated_as_churn(spark, awkward, tmp_path):
    rows = [
        make_lake_row(client_id, june(day))
        for client_id in "abc"
        for day in range(1, 29)
    ] + [make_lake_row("a", june(29))]
    lake = make_lake_source(tmp_path, rows)
    params = awkward.params()
    outages, scored_df = score_around_outages(
        spark, june(30), lake, awkward.param_store, ScoreOptions(model_days=10)
    )
    assert outages == [june(29), june(30)]
    seen_in_outage = ExactPosterior(params, 8, 8, 8)
    unseen_in_outage = ExactPosterior(params, 7, 7, 7)
    assert_same_rows(
        scored_df.drop("sample_id", "prob_mau"),
        [
            ("a", 1, seen_in_outage.prob_alive(1), seen_in_outage.mean_usage()),
            *(
                (
                    client_id,
                    2,
                    unseen_in_outage.prob_alive(2),
                    unseen_in_outage.mean_usage(),
                )
                for client_id in "bc"
            ),
        ],
    )


def test_restarted_backfill_reprocesses_only_incomplete_dates(spark, awkward, store):
    complete_date, partial_date, missing_date = dates = [june(19), june(20), june(21)]
    backfill_scores(
        spark, [complete_date, partial_date], awkward.lake, awkward.param_store, store
    )
    Path(store.folder(partial_date), "_SUCCESS").unlink()
    mtimes_before = get_parquet_mtimes(store.folder(complete_date))
    assert_same_rows(
        store.read_all().select("submission_date_s3").distinct(), [(complete_date,)]
    )

    assert backfill_scores(spark, dates, awkward.lake, awkward.param_store, store) == [
        partial_date,
        missing_date,
    ]
    assert get_parquet_mtimes(store.folder(complete_date)) == mtimes_before
    for day in dates:
        assert_same_rows(
            store.read(day),
            score_clients(spark, day, awkward.lake, awkward.params(day)),
        )
    assert backfill_scores(spark, dates, awkward.lake, awkward.param_store, store) == []


def test_last_request_per_date_is_stored(spark, awkward, store):
    run_score_requests(
        spark, awkward.requests(), awkward.sources, awkward.param_store, store
    )
    published_dates = ["2024-03-01", "2024-05-27", "2024-06-02", "2024-06-30"]
    assert list_subdirectories(store.path) == [
        f"submission_date_s3={day}" for day in published_dates
    ]
    last_options = ScoreOptions(30, Population(sample_ids=[7, 42]))
    assert_same_rows(
        store.read(june(30)),
        score_clients(
            spark, june(30), awkward.warehouse, awkward.params(), last_options
        ),
    )

    counts_by_date_df = (
        store.read_all().groupBy(col("submission_date_s3").cast("string")).count()
    )
    assert_same_rows(
        counts_by_date_df,
        [(day, store.read(day).count()) for day in published_dates[1:]],
    )


def test_requests_sharing_a_scan_match_separate_runs(spark, awkward, store, tmp_path):
    # The clients and malformed dates are synthetic test data.
    rows = [
        make_lake_row(str(day), june(day), bucket)
        for day in range(-70, 35)
        for bucket in ("1", "2", "01", None)
    ]
    rows += [
        make_lake_row(None, day, bucket)
        for day in (june(1), june(30), None, "20240631")
        for bucket in ("1", None)
    ]
    lake = make_lake_source(tmp_path / "lake", rows * 2)
    runs = [
        (june(-80), 5, []),
        (june(-25), 10, [1, 1]),
        (june(20), 1, [1, 2]),
        (june(33), 7, []),
    ]
    request_rows = [
        (request_id, "score", str(day), *options, None, None)
        for request_id, (day, *options) in enumerate(runs)
    ]
    requests_df = create_small_dataframe(spark, request_rows, REQUEST_SCHEMA)
    report_df = run_score_requests(
        spark, requests_df, {"lake": lake}, awkward.param_store, store
    )
    assert_same_rows(
        report_df.select("request_id", "n_clients"), enumerate([0, 10, 2, 30])
    )
    for day, model_days, buckets in runs:
        options = ScoreOptions(model_days, Population(sample_ids=buckets))
        assert_same_rows(
            store.read(day),
            score_clients(spark, day, lake, awkward.params(day), options),
        )


def test_lookup_table_is_partitioned_by_parameter_date(spark, awkward, tmp_path):
    publish_pattern_scores(
        spark,
        june(25),
        awkward.param_store,
        DatePartitionedStore(spark, str(tmp_path)),
        ScoreOptions(5),
    )
    assert list_subdirectories(tmp_path) == ["submission_date_s3=2024-06-20"]


@pytest.mark.parametrize(
    "options", [{"model_days": 0}, {"horizons": [7, 0]}, {"mau_days": -1}], ids=str
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError, match="at least one day"):
        ScoreOptions(**options)
