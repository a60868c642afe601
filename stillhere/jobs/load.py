"""Validate raw activity and load it into a typed table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from stillhere.functions.days import parse_bucket, parse_compact_day
from stillhere.operators.history import unpack_days, with_day_bit
from stillhere.operators.reports import aggregate
from stillhere.schemas import CLIENT_KEYS, DAY, DIMENSIONS, LAKE_DAY, WAREHOUSE_SCHEMA
from stillhere.session import run_concurrently
from stillhere.sources import files
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.tables import PartitionedTable

_REPORT_KEY = (DAY, "status")
_ATTRIBUTE_COLUMNS = (*CLIENT_KEYS, "app_name", "channel", *DIMENSIONS)


def with_load_status(raw: DataFrame) -> DataFrame:
    """Add each lake row's parsed day and ``status``: the first failed validation check, or 'accepted'."""
    status = (
        when(isnull(DAY), "bad_day")
        .when(expr("client_id IS NULL OR client_id = ''"), "bad_client_id")
        .when(parse_bucket().isNull(), "bad_sample_id")
        .otherwise("accepted")
    )
    return raw.withColumn(DAY, parse_compact_day(LAKE_DAY)).withColumn("status", status)


def load_days(
    raw: DataFrame, table_path: str, quarantine_path: str, load_name: str
) -> DataFrame:
    """Deduplicate accepted rows, load them with the warehouse schema, and return row counts per day and status.

    Only the day partitions present in the load are overwritten. Rejected rows are written unchanged, with their
    status, to ``load=<load_name>`` under ``quarantine_path``, so rerunning with the same name is idempotent.
    """
    spark = raw.sparkSession
    quarantine_dir = files.child(quarantine_path, f"load={load_name}")
    table = PartitionedTable(spark, table_path, WAREHOUSE_SCHEMA, DAY)
    validated = with_load_status(raw)
    rejected = validated.where("status != 'accepted'").drop(DAY)
    with ScratchSpace(spark, "load-report") as scratch:
        steps = [
            lambda: scratch.save(_deduplicate_and_count(validated)),
            lambda: files.replace_folder(rejected, quarantine_dir),
        ]
        grouped, _ = run_concurrently(spark, lambda step: step(), steps)
        accepted = unpack_days(
            grouped.where("NOT is_total AND status = 'accepted'").drop(DAY)
        )
        table.replace_partitions(
            accepted.select(*_ATTRIBUTE_COLUMNS, DAY).withColumn(
                "sample_id", expr("bigint(sample_id)")
            )
        )

        quarantined = with_load_status(
            spark.read.schema(raw.schema).parquet(quarantine_dir).distinct()
        )
        distinct = accepted.select(*_REPORT_KEY).union(quarantined.select(*_REPORT_KEY))
        combined = (
            grouped.where("is_total")
            .select(*_REPORT_KEY, "n_rows")
            .unionByName(distinct, allowMissingColumns=True)
        )
        report = aggregate(
            combined,
            _REPORT_KEY,
            n_rows="sum(n_rows)",
            n_distinct_rows="count_if(n_rows IS NULL)",
        )
        return scratch.result(report)


def _deduplicate_and_count(validated: DataFrame) -> DataFrame:
    """In one pass, deduplicate rows into day bitmaps and count rows per day and status (flagged by ``is_total``)."""
    grouping_sets = [[*_ATTRIBUTE_COLUMNS, "block", "status"], [*_REPORT_KEY]]
    return (
        with_day_bit(validated)
        .groupingSets(grouping_sets, *_ATTRIBUTE_COLUMNS, "block", *_REPORT_KEY)
        .agg(
            expr("bit_or(word) AS word"),
            expr("count(*) AS n_rows"),
            expr("grouping(block) = 1 AS is_total"),
        )
    )
