"""Resolve activity sources by name for schedulers and the CLI, without reading any data."""

from __future__ import annotations

from collections.abc import Mapping

from stillhere.sources.activity import (
    ActivitySource,
    LakeSource,
    TableSource,
    WarehouseSource,
)
from stillhere.sources.staging import StagedSource

LAYOUTS = {"lake": LakeSource, "warehouse": WarehouseSource}


def open_table(
    name: str,
    location: str | None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> TableSource:
    """Validate the source options and return the matching ``TableSource``."""
    if name not in LAYOUTS:
        raise ValueError(f"unknown source {name!r}; choose one of {', '.join(LAYOUTS)}")
    _require(name, location=location, format=format)
    return LAYOUTS[name](location, format, options or {})


def open_source(
    name: str,
    location: str | None,
    staging_dir: str | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    reuse_staged: bool = False,
) -> ActivitySource:
    """Return a source for a batch job. Unlike ``open_table``, the warehouse is read through a staged extract."""
    table = open_table(name, location, format, options)
    if name == "lake":
        return table
    _require(name, staging_dir=staging_dir)
    return StagedSource(table, staging_dir, reuse=reuse_staged)


def _require(source: str, **options: str | None) -> None:
    if missing := [option for option, value in options.items() if not value]:
        raise ValueError(f"the {source} source needs {' and '.join(missing)}")
