"""Audit a scoring run against the last published run and quarantine it if score drift exceeds a threshold."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stillhere.errors import InsufficientClientsError
from stillhere.jobs.score import DATES_PER_SCAN, ScoreOptions, ScoreRun, score_dates
from stillhere.periods import add_days, as_date
from stillhere.session import create_small_dataframe
from stillhere.sources import files
from stillhere.sources.activity import ActivitySource
from stillhere.sources.stores import ParamStore, ProfileStore

log = logging.getLogger(__name__)

_NUM_BINS = 10
_AUDIT_FILE = "_AUDIT"
_REPORT_SCHEMA = "run_date date, n_clients bigint, baseline_date date, shift double, published boolean"


class AuditResult(NamedTuple):
    run_date: date
    n_clients: int
    baseline_date: date | None
    shift: float | None
    published: bool


@dataclass(frozen=True)
class DriftGate:
    """Write-audit-publish gate that sends a run to ``store``, or to ``quarantine`` if its shift exceeds ``max_shift``.

    The shift is the total variation distance between the ``prob_mau`` histograms (ten equal-width bins) of the run and
    the latest earlier date in the store. A run with no baseline passes. Profiles are written once to a staging path
    hidden from readers and renamed after the audit, so both stores must be on the same file system.
    """

    store: ProfileStore
    quarantine: ProfileStore
    max_shift: float = 0.1

    def submit(
        self, run: ScoreRun, profiles: DataFrame, arranged: bool = False
    ) -> AuditResult:
        """Publish or quarantine a run, storing its audit result alongside it. Raise if the run has no clients."""
        run_date = as_date(run.run_date)
        staged = self.quarantine.draft(profiles, run.settings(), arranged)
        counts = _count_clients_per_bin(self.quarantine.read_draft(staged))
        if not counts.any():
            raise InsufficientClientsError(
                f"there are no clients to score in {run.window}"
            )
        baseline_date = self.store.last_finished(add_days(run_date, -1))
        shift = None
        if baseline_date:
            baseline_counts = _count_clients_per_bin(self.store.read(baseline_date))
            shift = float(
                np.abs(
                    counts / counts.sum()
                    - baseline_counts / max(baseline_counts.sum(), 1)
                ).sum()
                / 2
            )
        audit = AuditResult(
            run_date,
            int(counts.sum()),
            baseline_date,
            shift,
            shift is None or shift <= self.max_shift,
        )
        files.write_text(
            self.store.spark,
            files.child(staged, _AUDIT_FILE),
            json.dumps(audit._asdict(), default=str),
        )
        (self.store if audit.published else self.quarantine).adopt(run_date, staged)
        log.log(logging.INFO if audit.published else logging.WARNING, "%s", audit)
        return audit

    def held_shift(self, run_date: date | str) -> float:
        """Return the shift recorded for a quarantined run date."""
        audit_path = files.child(self.quarantine.current(run_date), _AUDIT_FILE)
        return json.loads(files.read_text(self.quarantine.spark, audit_path))["shift"]


def score_with_drift_check(
    spark: SparkSession,
    run_dates: Iterable[date | str],
    source: ActivitySource,
    param_store: ParamStore,
    gate: DriftGate,
    options: ScoreOptions = ScoreOptions(),
) -> DataFrame:
    """Score the dates in order with shared scans and return their audits. Quarantined runs do not block later ones."""
    dates = sorted(set(map(as_date, run_dates)))
    audits = []
    for start in range(0, len(dates), DATES_PER_SCAN):
        batch = dates[start : start + DATES_PER_SCAN]
        with score_dates(
            spark, batch, source, param_store, options, gate.store.arrange
        ) as runs:
            audits += [
                gate.submit(run, profiles, arranged=True) for run, profiles in runs
            ]
    return create_small_dataframe(spark, audits, _REPORT_SCHEMA)


def _count_clients_per_bin(profiles: DataFrame) -> np.ndarray:
    counts = dict(
        profiles.groupBy(expr(f"least(floor({_NUM_BINS} * prob_mau), {_NUM_BINS - 1})"))
        .count()
        .collect()
    )
    return np.array([counts.get(bin_index, 0) for bin_index in range(_NUM_BINS)])
