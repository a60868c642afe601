"""Plans that build, aggregate and sample client RFN (recency, frequency, number of opportunities) summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillhere.jobs.summary import client_summary, population_summaries
from stillhere.operators import patterns, rfn
from stillhere.periods import TimeWindow
from stillhere.plans.dataset import STUDY, WINDOW, Dataset
from stillhere.schemas import DIMENSIONS
from stillhere.sources.activity import CutoverSource, events_to_activity
from stillhere.sources.population import Population


def activity_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the input to the summaries: lake rows for a 90-day window and its holdout, with parsed dates."""
    return Dataset(spark, data_dir).activity(STUDY.span, DIMENSIONS)


def rfn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's recency, frequency and number of return opportunities over the last 90 days."""
    return client_summary(spark, Dataset(spark, data_dir).lake, STUDY)


def rfn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 90-day summaries with each client's active days in the 14-day holdout, for evaluating forecasts."""
    return client_summary(spark, Dataset(spark, data_dir).lake, STUDY, holdout=True)


def rfn_holdout_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy version of ``rfn_holdout``, which counts rows and omits the last holdout day."""
    return client_summary(
        spark, Dataset(spark, data_dir).lake, STUDY, holdout=True, historical=True
    )


def rfn_first_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summaries with the dimensions from each client's first active day, breaking ties deterministically."""
    return client_summary(spark, Dataset(spark, data_dir).lake, STUDY, dims=DIMENSIONS)


def rfn_sample_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sample buckets 1 and 42, a cheap, deterministic sample of clients."""
    return client_summary(
        spark, Dataset(spark, data_dir).lake, STUDY, Population(sample_ids=[1, 42])
    )


def rfn_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the activity reported from Great Britain."""
    return client_summary(
        spark, Dataset(spark, data_dir).lake, STUDY, Population(countries=["GB"])
    )


def rfn_custom_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summaries with holdout counts for three overlapping populations defined by allowed column values."""
    populations = {
        "desktop_slice": Population(
            where={"os": ["Quince", "Floe"], "locale": ["en-US", "de", None]}
        ),
        "other_apps": Population.of({"app_name": ["Mobile", "Mailer"]}),
        "everything": Population.of({}),
    }
    return population_summaries(
        spark, Dataset(spark, data_dir).lake, STUDY, populations
    )


def rfn_source_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise a window that spans the 1 May cutover from the lake to the warehouse."""
    data = Dataset(spark, data_dir)
    return rfn.summarise_clients(
        CutoverSource(data.lake, data.warehouse, date(2024, 5, 1)).read(spark, WINDOW),
        WINDOW,
    )


def events_rfn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build summaries and holdout counts from a raw event log with multiple events per user and day."""
    events_df = Dataset(spark, data_dir).table(
        "events", "user_id bigint, ts timestamp_ntz"
    )
    window = TimeWindow(date(2024, 1, 24), model_days=23, holdout_days=7)
    training_df, holdout_df = (
        events_to_activity(events_df, "user_id", "ts", days)
        for days in (window.model, window.holdout)
    )
    summary_df = rfn.summarise_clients(training_df, window.model, keys=["user_id"])
    return rfn.with_holdout(
        summary_df, rfn.holdout_counts(holdout_df, window.holdout, "user_id")
    )


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients per 120-day RFN pattern. These counts are sufficient statistics for fitting the model."""
    return patterns.pattern_counts(Dataset(spark, data_dir).summary())


def sample_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120-day summaries for a 10% random sample of clients."""
    return patterns.sample_clients(Dataset(spark, data_dir).summary(), fraction=0.1)
