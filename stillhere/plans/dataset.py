"""Access to the tables in a data directory, and the dates used by the built-in plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stillhere.operators.evaluation import Trial
from stillhere.operators.history import History
from stillhere.operators.scoring import score
from stillhere.params import ModelParams
from stillhere.periods import DayRange, TimeWindow, add_days, scoring_window
from stillhere.schemas import REQUEST_SCHEMA
from stillhere.session import new_run_path
from stillhere.sources import files
from stillhere.sources.activity import DeliverySource, LakeSource, WarehouseSource
from stillhere.sources.stores import ParamStore, ProfileStore

ALL_DAYS = DayRange(date(2024, 1, 1), date(2024, 8, 4))
SCORE_DATE = date(2024, 6, 30)
FIT_DATE = add_days(SCORE_DATE, 1)

# The 120-day window used both for fitting on FIT_DATE and for scoring on SCORE_DATE.
WINDOW = scoring_window(SCORE_DATE)

# The shorter model window and holdout period used for ad-hoc summaries.
STUDY = TimeWindow(FIT_DATE, model_days=90, holdout_days=14)


class Dataset:
    """A data directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.lake = LakeSource(self.path("clients_daily"))
        self.warehouse = WarehouseSource(self.path("warehouse_daily"))
        self.deliveries = DeliverySource(self.path("late_deliveries"))
        self.sources = {"lake": self.lake, "warehouse": self.warehouse}
        self.param_store = ParamStore(spark, self.path("model_params"))

    def path(self, table: str) -> str:
        return files.child(self.data_dir, f"{table}.parquet")

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def requests(self) -> DataFrame:
        return self.table("run_requests", REQUEST_SCHEMA)

    def params(self, run_date: date = SCORE_DATE) -> ModelParams:
        return self.param_store.in_force(run_date).params

    def activity(
        self,
        days: DayRange | None = WINDOW,
        dims: Sequence[str] = (),
        source: str = "lake",
    ) -> DataFrame:
        return self.sources[source].read(self.spark, days, dims=dims)

    def history(
        self, days: DayRange = WINDOW, dims: Sequence[str] = (), source: str = "lake"
    ) -> History:
        return History.of(self.activity(days, dims, source), days, dims)

    def summary(self, dims: Sequence[str] = (), source: str = "lake") -> DataFrame:
        """Return the client summaries for ``WINDOW``."""
        return self.history(WINDOW, dims, source).summary()

    def scored(self, dims: Sequence[str] = ()) -> DataFrame:
        """Return the client summaries for ``WINDOW``, scored as of ``SCORE_DATE``."""
        return score(self.summary(dims), self.params(), len(WINDOW))

    def trial(self, holdout_days: int, dims: Sequence[str] = ()) -> Trial:
        """Return the clients in ``WINDOW`` with their activity in the following holdout period."""
        return Trial.of(self.history(WINDOW.widened(after=holdout_days), dims), WINDOW)


def create_param_store(spark: SparkSession) -> ParamStore:
    """Create an empty parameter store for a plan to publish to."""
    return ParamStore(spark, new_run_path(spark, "params"))


def create_profile_store(spark: SparkSession) -> ProfileStore:
    """Create an empty profile store for a plan to publish to."""
    return ProfileStore(spark, new_run_path(spark, "profiles"))
