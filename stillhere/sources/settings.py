"""Validate that persisted state is only reused with the settings it was built with."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from stillhere.errors import OtherSettings
from stillhere.sources import files


def require_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save ``settings`` to ``folder`` on first use, and raise ``OtherSettings`` if the stored ones differ."""
    settings_path = files.child(folder, "_SETTINGS")
    requested_settings = json.loads(json.dumps(settings, default=str))
    if not files.exists(spark, settings_path):
        files.write_text(spark, settings_path, json.dumps(requested_settings))
    stored_settings = json.loads(files.read_text(spark, settings_path))
    for name, value in requested_settings.items():
        if stored_settings.get(name) != value:
            message = f"{folder} was begun with the {name} {stored_settings.get(name)}"
            raise OtherSettings(f"{message}; {value} needs a folder of its own")
