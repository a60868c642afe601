"""Plans for the scoring job and other per-client scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillhere.functions.model import param_exprs
from stillhere.jobs.gate import DriftGate, score_with_drift_check
from stillhere.jobs.requests import run_score_requests
from stillhere.jobs.score import (
    ScoreOptions,
    backfill_scores,
    fit_then_score,
    publish_pattern_scores,
    run_score,
    score_around_outages,
)
from stillhere.operators import learning, lifetime, scoring
from stillhere.operators.rfn import summarise_clients
from stillhere.params import ModelParams
from stillhere.periods import MONTH_DAYS, DayRange, scoring_window
from stillhere.plans.dataset import (
    SCORE_DATE,
    WINDOW,
    Dataset,
    create_param_store,
    create_profile_store,
)
from stillhere.plans.fits import ALL_CLIENTS
from stillhere.schemas import CLIENT_KEYS, DIMENSIONS, RUN_DATE
from stillhere.session import new_run_path
from stillhere.sources.activity import events_to_activity
from stillhere.sources.population import Population
from stillhere.sources.registry import open_source
from stillhere.sources.stores import DatePartitionedStore

MONTHLY_SCORES = ("prob_active", scoring.expected_days_column(MONTH_DAYS), "prob_mau")


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all clients active in the last 120 days with the latest parameters and publish the daily profiles."""
    data = Dataset(spark, data_dir)
    source = open_source("lake", data.lake.location)
    return run_score(
        spark, SCORE_DATE, source, data.param_store, create_profile_store(spark)
    )


def score_job_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on a staged warehouse extract."""
    data = Dataset(spark, data_dir)
    source = open_source(
        "warehouse", data.warehouse.location, new_run_path(spark, "staging")
    )
    return run_score(
        spark, SCORE_DATE, source, data.param_store, create_profile_store(spark)
    )


def score_job_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two dates, then rerun the second for two buckets, fully overwriting only that date's partition."""
    data = Dataset(spark, data_dir)
    store = create_profile_store(spark)
    backfill_scores(
        spark, DayRange.ending(SCORE_DATE, 2), data.lake, data.param_store, store
    )
    rerun_options = ScoreOptions(population=Population(sample_ids=[1, 42]))
    run_score(spark, SCORE_DATE, data.lake, data.param_store, store, rerun_options)
    return store.read_all().select(RUN_DATE, *CLIENT_KEYS, "frequency", "prob_active")


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a week of daily profiles in a single scan, using each date's own window and parameters."""
    data = Dataset(spark, data_dir)
    store = create_profile_store(spark)
    backfill_scores(
        spark, DayRange.ending(SCORE_DATE, 7), data.lake, data.param_store, store
    )
    return store.read_all().select(
        RUN_DATE,
        *CLIENT_KEYS,
        "recency",
        "frequency",
        "num_opportunities",
        *MONTHLY_SCORES,
    )


def profiles_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four consecutive Sundays, blocking any run whose scores drift too far from the last published run."""
    data = Dataset(spark, data_dir)
    drift_gate = DriftGate(create_profile_store(spark), create_profile_store(spark))
    run_dates = [date(2024, 3, day) for day in (10, 17, 24, 31)]
    return score_with_drift_check(
        spark, run_dates, data.lake, data.param_store, drift_gate
    )


def outage_corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score 17 April, when most data was lost, treating outage days with no recorded activity as unobserved."""
    data = Dataset(spark, data_dir)
    _, scored_df = score_around_outages(
        spark, date(2024, 4, 17), data.lake, data.param_store
    )
    return scored_df


def fit_then_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish model parameters for a run date, then score all clients with the published parameters."""
    source = Dataset(spark, data_dir).lake
    param_store = create_param_store(spark)
    profiles_df = fit_then_score(
        spark, SCORE_DATE, source, param_store, create_profile_store(spark), ALL_CLIENTS
    )
    return profiles_df.selectExpr(
        *CLIENT_KEYS,
        *param_exprs(param_store.in_force(SCORE_DATE).params),
        *MONTHLY_SCORES,
    )


def score_requests_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each valid scoring request with its date, window, buckets and source, and report every request's status."""
    data = Dataset(spark, data_dir)
    return run_score_requests(
        spark,
        data.requests(),
        data.sources,
        data.param_store,
        create_profile_store(spark),
    )


def pattern_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores for all 288,100 RFN patterns in a 120-day window as a lookup table for other systems."""
    store = DatePartitionedStore(spark, new_run_path(spark, "pattern-scores"))
    return publish_pattern_scores(
        spark, SCORE_DATE, Dataset(spark, data_dir).param_store, store
    )


def survival_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each client's survival probability, active days and return probability at 1, 7, 90 and 365 days."""
    data = Dataset(spark, data_dir)
    return scoring.survival_outlook(
        data.summary(), data.params(), (1, 7, 90, 365), len(WINDOW)
    )


def remaining_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's median days until churn and discounted remaining active days."""
    data = Dataset(spark, data_dir)
    return lifetime.remaining_lifetime(data.summary(), data.params(), len(WINDOW))


def orders_repeat_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers with fixed parameters, treating each day with an order as an active day."""
    orders_df = Dataset(spark, data_dir).table(
        "orders", "o_custkey bigint, o_orderdate timestamp_ntz"
    )
    window = scoring_window(date(2000, 12, 31))
    params = ModelParams(0.825, 0.68, 0.0876, 1.385)
    summary_df = summarise_clients(
        events_to_activity(orders_df, "o_custkey", "o_orderdate", window),
        window,
        keys=["o_custkey"],
    )
    scored_df = scoring.profiles(summary_df, params, len(window), horizons=[14])
    return scored_df.drop("max_day", "min_day", "prob_daily_usage", "prob_daily_leave")


def return_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's probability of returning within 28 days with a supervised challenger model."""
    history = Dataset(spark, data_dir).history(
        WINDOW.widened(before=MONTH_DAYS), DIMENSIONS
    )
    return learning.predict_returns(history, WINDOW)


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clients to five engagement segments based on ``prob_active`` and ``prob_daily_usage``."""
    feature_columns = ("prob_active", "prob_daily_usage")
    return learning.assign_usage_segments(
        Dataset(spark, data_dir).scored().select(*CLIENT_KEYS, *feature_columns),
        feature_columns,
    )
