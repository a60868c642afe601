"""Loading, staging and incremental updates of stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillhere.jobs.dimensions import DimensionHistory
from stillhere.jobs.late import DELIVERY_ORDER, ClientDayTable, rescore_late_clients
from stillhere.jobs.load import load_days
from stillhere.jobs.rolling import CurrentProfiles, RollingHistory
from stillhere.jobs.score import ScoreOptions, ScoreRun, score_dates
from stillhere.periods import DayRange, add_days
from stillhere.plans.dataset import SCORE_DATE, STUDY, Dataset, create_profile_store
from stillhere.schemas import DAY, DIMENSIONS
from stillhere.session import new_run_path
from stillhere.sources.staging import StagedSource


def stage_warehouse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the warehouse rows for a 90-day window and its holdout with a four-hour TTL, and return the table."""
    staged_source = StagedSource(
        Dataset(spark, data_dir).warehouse, new_run_path(spark, "staging")
    )
    return staged_source.read(spark, STUDY.span, dims=DIMENSIONS).select(
        "client_id", DAY, "sample_id", *DIMENSIONS
    )


def load_daily_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw rows into a typed, date-partitioned table, quarantine invalid rows, and return both counts."""
    raw_df = Dataset(spark, data_dir).lake.raw(spark)
    return load_days(
        raw_df,
        new_run_path(spark, "typed-days"),
        new_run_path(spark, "quarantine"),
        "clients_daily",
    )


def late_rows_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table with one row per client and day, then upsert late-arriving and corrected rows into it."""
    data = Dataset(spark, data_dir)
    table = ClientDayTable(spark, new_run_path(spark, "client-days"))
    table.load(data.activity(None, DIMENSIONS))
    table.merge(data.deliveries.read(spark, None, dims=(*DELIVERY_ORDER, *DIMENSIONS)))
    return table.read().drop("received_at")


def late_rows_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a day's profiles, then rescore the clients whose history was changed by late-arriving rows."""
    data = Dataset(spark, data_dir)
    store = create_profile_store(spark)
    ScoreRun(SCORE_DATE, data.params()).publish(data.lake, store)
    return rescore_late_clients(spark, SCORE_DATE, data.deliveries, store)


def rfn_daily_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the rolling 120-day summaries over a week, reading one new day of activity at a time."""
    rolling_history = RollingHistory(
        spark, new_run_path(spark, "history"), Dataset(spark, data_dir).lake
    )
    rolling_history.rebuild(add_days(SCORE_DATE, -7))
    return rolling_history.advance_to(SCORE_DATE).summary()


def current_profiles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three scoring runs out of order (oldest last), keeping the latest profile for each client."""
    data = Dataset(spark, data_dir)
    current_profiles = CurrentProfiles(spark, new_run_path(spark, "current-profiles"))
    run_dates = [date(2024, 6, 2), date(2024, 6, 30), date(2024, 5, 5)]
    with score_dates(
        spark,
        run_dates,
        data.lake,
        data.param_store,
        ScoreOptions(dims=(), horizons=()),
    ) as runs:
        for run, profiles_df in runs:
            current_profiles.apply(run.run_date, profiles_df)
    return current_profiles.read()


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of client dimensions through the end of June, then extend it with later data."""
    data = Dataset(spark, data_dir)
    history = DimensionHistory(spark, new_run_path(spark, "dimension-history"))
    for days in (
        DayRange(date.min, SCORE_DATE),
        DayRange(add_days(SCORE_DATE, 1), date.max),
    ):
        history.extend(data.activity(days, DIMENSIONS))
    return history.read()
