"""Client summaries computed directly from an activity source, for ad-hoc analysis and evaluation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, posexplode

from stillhere.operators.rfn import holdout_counts, summarise_clients, with_holdout
from stillhere.periods import DayRange, TimeWindow
from stillhere.schemas import CLIENT_KEYS, DAY
from stillhere.sources.activity import ActivitySource
from stillhere.sources.population import ALL_SAMPLES, Population


def client_summary(
    spark: SparkSession,
    source: ActivitySource,
    window: TimeWindow,
    population: Population = ALL_SAMPLES,
    dims: Sequence[str] = (),
    holdout: bool = False,
    historical: bool = False,
) -> DataFrame:
    """Return one row per client in the model window. ``holdout`` adds ``n_holdout``, the count of active holdout days.

    ``historical`` reproduces legacy summary tables, which count rows instead of distinct days and exclude
    the last day of the holdout period.
    """
    activity = source.read(spark, window.model, population, dims)
    summary = summarise_clients(activity, window.model, dims, count_rows=historical)
    if not holdout:
        return summary
    if historical and window.holdout_days == 1:
        return summary.withColumn("n_holdout", expr("0L"))
    days = window.holdout.widened(after=-1) if historical else window.holdout
    return with_holdout(
        summary,
        holdout_counts(
            source.read(spark, days, population), days, count_rows=historical
        ),
    )


def population_summaries(
    spark: SparkSession,
    source: ActivitySource,
    window: TimeWindow,
    populations: Mapping[str, Population],
) -> DataFrame:
    """Return ``client_summary`` with holdout counts per named population. Populations share scans and may overlap."""
    columns = sorted(
        {name for population in populations.values() for name in population.allowed}
        - {*CLIENT_KEYS, DAY}
    )
    names = lit(list(populations))
    superset = Population.covering(populations.values())

    def read_labelled_activity(days: DayRange) -> DataFrame:
        activity = source.read(spark, days, superset, columns)
        predicates = array(
            *(population.admits(activity) for population in populations.values())
        )
        exploded = activity.select(
            *CLIENT_KEYS, DAY, posexplode(predicates).alias("population", "admitted")
        )
        return exploded.where("admitted")

    summary = summarise_clients(
        read_labelled_activity(window.model),
        window.model,
        keys=("population", *CLIENT_KEYS),
    )
    counts = holdout_counts(
        read_labelled_activity(window.holdout), window.holdout, by=["population"]
    )
    return with_holdout(summary, counts).withColumn(
        "population", names[col("population")]
    )


def summary_to_pandas(summary: DataFrame, max_rows: int = 1_000_000) -> pd.DataFrame:
    """Collect a small summary to pandas with dates as datetimes. Raise rather than truncate above ``max_rows``."""
    table = summary.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"the summary has more than {max_rows:,} rows; read fewer sample buckets"
        )
    return table.to_pandas(date_as_object=False)
