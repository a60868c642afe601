"""Registry of the predefined plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stillhere.plans import (
    accuracy,
    audience,
    fits,
    quality,
    scores,
    streams,
    summaries,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (summaries, fits, scores, accuracy, audience, quality, upkeep, streams)


def all_plans() -> dict[str, Plan]:
    """Return all plans by name. Every public function defined in one of ``PLAN_MODULES`` is a plan."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
