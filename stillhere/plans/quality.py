"""Data quality checks on the activity tables, to run before relying on a fit or its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillhere.operators import quality
from stillhere.periods import DayRange
from stillhere.plans.dataset import ALL_DAYS, SCORE_DATE, WINDOW, Dataset
from stillhere.schemas import DIMENSIONS


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing and low-volume daily partitions, which would make active clients appear to have churned."""
    return quality.partition_health(
        Dataset(spark, data_dir).activity(ALL_DAYS), ALL_DAYS
    )


def rfn_invariant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with more than one row for the same day."""
    return quality.audit_duplicate_days(
        Dataset(spark, data_dir).activity(WINDOW, DIMENSIONS)
    )


def dims_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each dimension's stability, to check whether a client's first value is representative."""
    return quality.dimension_stability(
        Dataset(spark, data_dir).activity(WINDOW, DIMENSIONS)
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the warehouse, counting the clients in both sources or only one for each day."""
    data = Dataset(spark, data_dir)
    return quality.reconcile_sources(
        data.activity(WINDOW), data.activity(WINDOW, source="warehouse"), WINDOW
    )


def stale_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients changed by late deliveries for each of the last 14 run dates, to find dates to rescore."""
    data = Dataset(spark, data_dir)
    run_dates = DayRange.ending(SCORE_DATE, 14)
    days = WINDOW.widened(before=len(run_dates) - 1)
    return quality.find_stale_run_dates(
        data.activity(days), data.deliveries.read(spark, days), run_dates
    )


def approx_shared_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which client ids account for at least 0.1% of all rows, a sign of cloned installations."""
    return quality.find_heavy_hitters(
        Dataset(spark, data_dir).lake.raw(spark), min_share=0.001
    )
