"""Type 2 slowly changing dimensions per client, for breaking down scores by point-in-time dimension values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
)

from stillhere.functions.daybits import WORD_DAYS
from stillhere.functions.keys import semi_join
from stillhere.functions.terms import quoted
from stillhere.operators.history import deduplicate_daily_activity
from stillhere.schemas import CLIENT_KEYS, DAY, DIMENSIONS
from stillhere.sources.layered import LayeredTable, keep_latest_per_key
from stillhere.sources.scratch import ScratchSpace


class DimensionHistory:
    """SCD Type 2 table with one row per client and ``version``: a maximal run of active days with equal dimensions.

    A day's dimensions come from its first row in sort order. Each version stores its first and last day as
    ``valid_from`` and ``last_seen``, the next version's first day as ``valid_to``, and its ``active_days`` count.
    Inactive days do not close a version.
    """

    def __init__(
        self, spark: SparkSession, path: str, dims: Sequence[str] = DIMENSIONS
    ) -> None:
        self._dims = dims
        self._table = LayeredTable(
            spark, path, keep_latest_per_key((*CLIENT_KEYS, "version"))
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def extend(self, activity: DataFrame) -> None:
        """Load new days incrementally, writing only the current and new versions of the clients in ``activity``.

        Days on or before a client's last stored day are ignored, so the operation is idempotent.
        """
        runs = deduplicate_daily_activity(
            activity, self._dims, in_runs=True
        ).selectExpr(
            "*",
            "date(NULL) AS valid_from",
            "date(NULL) AS last_seen",
            "bigint(NULL) AS active_days",
            "int(NULL) AS version",
        )
        with ScratchSpace(activity.sparkSession, "dimension-days") as scratch:
            if self._table.exists():
                runs = scratch.save(runs)
                clients = runs.select(*CLIENT_KEYS).distinct()
                current = self._table.read(
                    lambda df: semi_join(df, clients, CLIENT_KEYS)
                ).where("valid_to IS NULL")
                runs = runs.unionByName(
                    current.drop("valid_to"), allowMissingColumns=True
                )
            self._table.add(self._versions(_runs_to_versions(runs)))

    def _versions(self, spans: DataFrame) -> DataFrame:
        """Merge consecutive spans with equal dimensions into versions. Assumes at most one span per client and day.

        Running aggregates derive each version from its last span, so a task only has to buffer a single sort.
        """
        dims = list(map(quoted, self._dims))
        window = _client_run_window()
        dim_values = struct(*dims)
        with_boundaries = spans.withColumns(
            {
                "_begins": ~dim_values.eqNullSafe(lag(dim_values).over(window)),
                "_ends": ~dim_values.eqNullSafe(lead(dim_values).over(window)),
                "valid_to": lead("valid_from").over(window),
            }
        )
        versions = with_boundaries.withColumns(
            {
                "version": F.sum(expr("coalesce(version, int(_begins))"))
                .over(window)
                .cast("int"),
                "valid_from": F.max(expr("if(_begins, valid_from, NULL)")).over(window),
                "_days_so_far": F.sum("active_days").over(window),
            }
        ).where("_ends")
        active_days = (
            col("_days_so_far") - lag("_days_so_far", default=0).over(window)
        ).alias("active_days")
        return versions.select(
            *CLIENT_KEYS,
            "version",
            *dims,
            "valid_from",
            "last_seen",
            "valid_to",
            active_days,
        )


def _client_run_window() -> WindowSpec:
    """Return a window over each client's runs by start day. The stored version has a null day, so it sorts first."""
    return Window.partitionBy(*CLIENT_KEYS).orderBy(DAY)


def _runs_to_versions(runs: DataFrame) -> DataFrame:
    """Derive each run's version columns from its days after the stored ``last_seen``. Stored versions are unchanged."""
    last_stored_day = first("last_seen").over(_client_run_window())
    n_stored = least(
        greatest(datediff(last_stored_day, DAY) + 1, lit(0)), lit(WORD_DAYS)
    )
    masked = runs.withColumn("_n_stored", n_stored).withColumn(
        "word", expr("word & shiftleft(-1L, _n_stored)")
    )
    return masked.where("version IS NOT NULL OR word != 0").withColumns(
        {
            "valid_from": expr(
                f"coalesce(valid_from, date_add({DAY}, bit_count(word ^ (word - 1)) - 1))"
            ),
            "last_seen": expr(
                f"coalesce(last_seen, date_add({DAY}, length(bin(word)) - 1))"
            ),
            "active_days": expr("coalesce(active_days, bit_count(word))"),
        }
    )
