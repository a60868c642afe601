"""Compare the holdout accuracy of per-segment models with that of the global model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stillhere.functions import model
from stillhere.functions.keys import null_safe_join_condition
from stillhere.functions.terms import quoted
from stillhere.operators.evaluation import Trial
from stillhere.operators.fit_studies import MIN_SEGMENT_USERS, fit_global_and_segments
from stillhere.operators.fitting import FitSpec
from stillhere.operators.reports import aggregate
from stillhere.operators.scoring import ParamsTable, with_posterior
from stillhere.params import ModelParams
from stillhere.schemas import CLIENT_KEYS, PATTERN_COLUMNS
from stillhere.sources import files
from stillhere.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

_ERROR_METRICS = {
    f"rmse_{fit}": f"sqrt(avg(pow(expected_{fit} - n_holdout, 2)))"
    for fit in ("shared", "segment")
}


@dataclass(frozen=True)
class SegmentEvaluation:
    """Holdout results for the per-segment and global models.

    ``fits`` holds the parameters used for each segment, and ``scored`` holds each client's actual and expected
    active days.
    """

    segment: str
    shared: ModelParams
    fits: DataFrame
    scored: DataFrame

    @classmethod
    def of(
        cls,
        dataset: Trial,
        segment: str,
        horizon: int,
        min_users: int = MIN_SEGMENT_USERS,
        spec: FitSpec = FitSpec(),
    ) -> SegmentEvaluation:
        """Fit the global and per-segment models on the dataset's model window, and score clients with both.

        Segments with at most ``min_users`` clients fall back to the global model.
        """
        expected_days_expr = model.expected_active_days(horizon)
        window_days = len(dataset.window)
        actual_days = dataset.actual_days(horizon).alias("n_holdout")
        with ScratchSpace(dataset.clients.sparkSession, "segment-trial") as scratch:
            clients_df = scratch.save(
                dataset.clients.select(
                    *CLIENT_KEYS, quoted(segment), *PATTERN_COLUMNS, actual_days
                )
            )
            global_params, fits_df = fit_global_and_segments(
                clients_df, segment, min_users, spec
            )
            fits_df, columns = scratch.result(fits_df), [
                *map(quoted, clients_df.columns),
                "expected_segment",
            ]
            segment_scored_df = with_posterior(
                clients_df,
                ParamsTable(segment, fits_df),
                window_days,
                expected_segment=expected_days_expr,
            ).select(*columns)
            scored_df = with_posterior(
                segment_scored_df,
                global_params,
                window_days,
                expected_shared=expected_days_expr,
            ).select(*columns, "expected_shared")
            return cls(segment, global_params, fits_df, scratch.result(scored_df))

    def overall_errors(self) -> DataFrame:
        """Return one row with the RMSE of the global and per-segment predictions over all clients."""
        return aggregate(self.scored, [], n_clients="count(*)", **_ERROR_METRICS)

    def segments(self) -> DataFrame:
        """Return the client count, parameters and error metrics for each segment."""
        return self._joined(
            self.fits, aggregate(self.scored, [self.segment], **_ERROR_METRICS)
        )

    def clients(self) -> DataFrame:
        """Return each client's actual and expected active days, joined with its segment's error metrics."""
        report_columns = (
            "own_fit",
            "n_holdout",
            "expected_shared",
            "expected_segment",
            *_ERROR_METRICS,
        )
        return self._joined(self.scored, self.segments()).select(
            *CLIENT_KEYS, quoted(self.segment), *report_columns
        )

    def write_reports(self, folder: str) -> None:
        """Write ``segments`` and ``overall_errors`` as Parquet tables with those names in a new directory."""
        self.segments().write.parquet(files.child(folder, "segments"))
        self.overall_errors().write.parquet(files.child(folder, "overall_errors"))
        log.info("the fits and errors by %s are in %s", self.segment, folder)

    def _joined(self, df: DataFrame, segment_df: DataFrame) -> DataFrame:
        joined_df = df.alias("own").join(
            segment_df.alias("added"),
            null_safe_join_condition("own", "added", [self.segment]),
        )
        return joined_df.selectExpr("own.*", f"added.* EXCEPT ({quoted(self.segment)})")
