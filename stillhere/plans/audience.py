"""Plans for active user counts, cohort retention and score rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stillhere.operators import audience, movement, rollups
from stillhere.operators.history import History
from stillhere.periods import MONTH_DAYS, add_days, scoring_window
from stillhere.plans.dataset import ALL_DAYS, SCORE_DATE, WINDOW, Dataset
from stillhere.session import checkpoint_to_parquet


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expected MAU and active days by country and OS, by country, and overall."""
    dims = ("country", "os")
    return rollups.segment_forecast(Dataset(spark, data_dir).scored(dims), dims)


def mau_forecast_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAU forecast extrapolated from each 1% sample bucket with the full forecast."""
    return rollups.forecast_by_bucket(Dataset(spark, data_dir).scored())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each published probability for daily monitoring."""
    return rollups.score_quantiles(
        Dataset(spark, data_dir).scored(), (0.05, 0.25, 0.5, 0.75, 0.95)
    )


def at_risk_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 clients with the largest week-over-week drop in expected activity, as win-back targets."""
    return movement.find_at_risk_clients(
        *_build_comparison_runs(Dataset(spark, data_dir), days_apart=7), top=1000
    )


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client transitions between five ``prob_active`` bands over four weeks."""
    return movement.count_band_transitions(
        *_build_comparison_runs(Dataset(spark, data_dir), days_apart=MONTH_DAYS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted weekly retention for each weekly cohort of new clients."""
    data = Dataset(spark, data_dir)
    return audience.cohort_retention(data.history(ALL_DAYS), data.params(ALL_DAYS.last))


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each week's change in WAU by new, retained, resurrected and lost clients."""
    return audience.growth_accounting(Dataset(spark, data_dir).history(ALL_DAYS))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact DAU, WAU, 28-day MAU and newly lapsed client counts for each day."""
    history = Dataset(spark, data_dir).history(ALL_DAYS.widened(before=MONTH_DAYS))
    return audience.rolling_active_users(history, ALL_DAYS)


def approx_rolling_mau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a distinct-count sketch per day and country, and estimate rolling 28-day MAU from the sketches alone."""
    activity_df = Dataset(spark, data_dir).activity(
        ALL_DAYS.widened(before=MONTH_DAYS - 1), ["country"]
    )
    sketches_df = checkpoint_to_parquet(
        audience.build_daily_sketches(activity_df, "country"), "sketches"
    )
    return audience.estimate_rolling_clients(sketches_df, "country", ALL_DAYS)


def _build_comparison_runs(
    data: Dataset, days_apart: int
) -> tuple[History, movement.ScoringRun, movement.ScoringRun]:
    effective_params = data.param_store.in_force_on(
        [add_days(SCORE_DATE, -days_apart), SCORE_DATE]
    )
    previous_run, current_run = (
        movement.ScoringRun(scoring_window(day), row.params)
        for day, row in effective_params.items()
    )
    return data.history(WINDOW.widened(before=days_apart)), previous_run, current_run
