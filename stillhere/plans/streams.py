"""Streaming jobs, each run until it has processed all available data in its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillhere.periods import MONTH_DAYS
from stillhere.plans.dataset import ALL_DAYS, WINDOW, Dataset
from stillhere.plans.scores import MONTHLY_SCORES
from stillhere.schemas import CLIENT_KEYS
from stillhere.session import new_run_path
from stillhere.streaming.clients import (
    ScoreStream,
    SpellStream,
    SummaryStream,
    UnexpectedReturnStream,
)
from stillhere.streaming.ledgers import (
    ClientDayStream,
    DailyActiveStream,
    LatenessStream,
)


def stream_client_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming raw activity into a date-partitioned table with one row per client and day."""
    return ClientDayStream(
        spark, Dataset(spark, data_dir).lake, new_run_path(spark, "client-days")
    ).catch_up()


def stream_rfn_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's recency, frequency and number of opportunities as activity arrives."""
    source = Dataset(spark, data_dir).lake
    return SummaryStream(
        spark, source, new_run_path(spark, "summaries"), days=WINDOW
    ).catch_up()


def stream_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a run date's scores as its activity arrives from the warehouse."""
    data = Dataset(spark, data_dir)
    job = ScoreStream(
        spark,
        data.warehouse,
        new_run_path(spark, "scores"),
        days=WINDOW,
        params=data.params(),
    )
    return job.catch_up().select(*CLIENT_KEYS, "frequency", *MONTHLY_SCORES)


def stream_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows and distinct clients per day and country, updating past days when late data arrives."""
    return DailyActiveStream(
        spark, Dataset(spark, data_dir).lake, new_run_path(spark, "daily-active")
    ).catch_up()


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's continuous periods as a monthly active user, including lapses and reactivations."""
    source = Dataset(spark, data_dir).lake
    return SpellStream(
        spark, source, new_run_path(spark, "spells"), days=ALL_DAYS
    ).catch_up()


def stream_unexpected_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a client returns despite a predicted return probability below 10%."""
    data = Dataset(spark, data_dir)
    run_path = new_run_path(spark, "unexpected-returns")
    job = UnexpectedReturnStream(
        spark,
        data.lake,
        run_path,
        days=WINDOW.following(MONTH_DAYS),
        scores=data.scored(),
    )
    return job.catch_up()


def stream_delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor delivery lag and how many past days are affected, to identify dates to rescore."""
    return LatenessStream(
        spark, Dataset(spark, data_dir).deliveries, new_run_path(spark, "lateness")
    ).catch_up()
