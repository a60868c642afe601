"""Test activity sources: partition layouts, file formats, population filters and staging."""

import re
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from stillhere.errors import InvalidExtractError
from stillhere.periods import DayRange
from stillhere.sources.activity import CutoverSource, LakeSource, WarehouseSource
from stillhere.sources.population import Population, parse_sample_ids
from stillhere.sources.registry import open_source
from stillhere.sources.staging import StagedSource
from tests.awkward import EDGE_CASE_BUCKETS, EDGE_CASE_DATES
from tests.support import (
    WAREHOUSE_SCHEMA,
    assert_same_rows,
    june,
    make_lake_source,
    make_lake_row,
    physical_plan,
    make_warehouse_row,
    write_rows,
)

JUNE = DayRange(june(1), june(30))


@pytest.mark.parametrize(
    ("given", "buckets"),
    [
        (42, (42,)),
        ("42", (42,)),
        (["42", 1, 1], (1, 42)),
        ((0, 99), (0, 99)),
        (range(2), (0, 1)),
        ([], ()),
        (None, ()),
    ],
)
def test_parse_sample_ids_normalizes_supported_inputs(given, buckets):
    assert parse_sample_ids(given) == buckets


@pytest.mark.parametrize(
    "given", [100, -1, [1, None], "n/a", " 1", 1.5, True, range(101)]
)
def test_invalid_sample_ids_are_rejected(given):
    with pytest.raises(ValueError, match="0..99"):
        Population(sample_ids=given)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (("tape", "here"), "unknown source"),
        (("warehouse", "here"), "staging_dir"),
        (("lake", ""), "location"),
    ],
)
def test_invalid_source_config_is_rejected_before_reading(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        open_source(*arguments)


def parse_date_or_none(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch("[0-9]{8}", text or "") else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    "days", [None, JUNE, DayRange("1999-12-01", "2024-03-01")], ids=str
)
def test_read_returns_only_valid_dates_in_range(spark, tmp_path, days):
    years = (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
    date_strings = EDGE_CASE_DATES + [
        f"{year:04}{month:02}{day:02}"
        for year in years
        for month in range(15)
        for day in range(100)
    ]
    lake = make_lake_source(
        tmp_path, [make_lake_row(text, text) for text in date_strings]
    )
    date_range = days or DayRange(date.min, date.max)
    expected = [
        (text, "1", day)
        for text in date_strings
        if (day := parse_date_or_none(text))
        and date_range.first <= day <= date_range.last
    ]
    assert_same_rows(lake.read(spark, days), expected)


def test_population_filter_matches_strings_exactly(spark, tmp_path):
    rows = [
        make_lake_row("odd bucket", june(1), bucket, country="GB")
        for bucket in EDGE_CASE_BUCKETS
    ]
    rows += [
        make_lake_row(repr(country), june(1), country=country)
        for country in ("GB", "gb", "GB ", None, "it's\\")
    ]
    rows += [
        make_lake_row("beta", june(1), channel="beta", country="GB"),
        make_lake_row("no app", june(1), app_name=None),
    ]
    lake = make_lake_source(tmp_path, rows)

    filtered_df = lake.read(
        spark,
        JUNE,
        Population(sample_ids=[1, 42], countries=["GB", "it's\\"]),
        ["country"],
    )
    assert_same_rows(filtered_df.select("country"), [("GB",), ("it's\\",)])
    assert lake.read(
        spark, JUNE, Population(app_name=None, channel=None)
    ).count() == len(rows)


def test_population_filter_supports_arbitrary_columns_and_nulls(spark, tmp_path):
    rows = [
        make_lake_row(repr(name), june(1), os=name, theme="dark")
        for name in ("Linux", "linux", "", None)
    ]
    rows += [
        make_lake_row("light", june(1), theme="light"),
        make_lake_row("mobile", june(1), app_name="Mobile", theme="dark"),
    ]
    lake = LakeSource(write_rows(tmp_path / "lake.parquet", rows, None))
    filtered_df = lake.read(
        spark, JUNE, Population(where={"os": ["Linux", None], "theme": "dark"})
    )
    assert_same_rows(filtered_df.select("client_id"), [("'Linux'",), ("None",)])
    assert "Or(EqualTo(os,Linux),IsNull(os))" in physical_plan(filtered_df)
    assert (
        lake.read(spark, JUNE, Population(where={"app_name": "Mobile"}))
        .first()
        .client_id
        == "mobile"
    )


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_read_prunes_date_partitions_outside_window(spark, tmp_path, file_format):
    days = (june(0), june(1), june(30), june(31), None, "2024061", "2024-06-15", "*")
    unpartitioned_source = make_lake_source(
        tmp_path, [make_lake_row("a", day, "042") for day in days]
    )
    partitioned_dir = tmp_path / "by_day"
    unpartitioned_source.raw(spark).write.partitionBy("submission_date_s3").save(
        str(partitioned_dir), file_format
    )
    # Deliberately corrupt a partition outside the window so the read fails if it is not pruned.
    for path in partitioned_dir.glob("*=20240701/part-*"):
        path.write_bytes(b"damaged")

    activity_df = LakeSource(str(partitioned_dir), file_format).read(
        spark, JUNE, dims=["os"]
    )
    assert_same_rows(
        activity_df, [("a", "042", june(1), "Linux"), ("a", "042", june(30), "Linux")]
    )
    assert not any("20240701" in path for path in activity_df.inputFiles())


def test_warehouse_read_handles_missing_date_partitions(spark, tmp_path):
    unpartitioned_path = write_rows(
        tmp_path / "flat.parquet",
        [make_warehouse_row("a", june(day)) for day in (0, 1)],
        WAREHOUSE_SCHEMA,
    )
    spark.read.parquet(unpartitioned_path).write.parquet(
        str(tmp_path / "by_day"), partitionBy="submission_date"
    )
    source = WarehouseSource(str(tmp_path / "by_day"))
    assert_same_rows(source.read(spark, JUNE), [("a", 1, june(1))])
    assert source.read(spark, JUNE.following(7)).isEmpty()


def test_catalog_and_file_sources_support_extra_dimensions(spark, tmp_path):
    raw_df = (
        make_lake_source(tmp_path, [make_lake_row("a", june(2))])
        .raw(spark)
        .selectExpr("*", "'dark' AS `ui.theme`")
    )
    raw_df.createOrReplaceTempView("themed_activity")
    raw_df.write.parquet(str(tmp_path / "themed"))
    for source in (
        LakeSource("themed_activity", "table"),
        LakeSource(str(tmp_path / "themed")),
    ):
        assert_same_rows(
            source.read(spark, JUNE, dims=["ui.theme"]), [("a", "1", june(2), "dark")]
        )


def test_staging_table_naming_overwrite_and_expiry(spark, tmp_path):
    location = tmp_path / "warehouse.parquet"
    source = open_source("warehouse", str(location), str(tmp_path / "staging"))
    for client_id in ("first", "second"):
        write_rows(
            location,
            [
                make_warehouse_row(client_id, day)
                for day in (june(1), june(1), june(31), None)
            ],
            WAREHOUSE_SCHEMA,
        )
        assert_same_rows(source.read(spark, JUNE), [(client_id, 1, june(1))] * 2)

    ((table_path, expiry),) = source.expiries(spark).items()
    assert Path(table_path).name == "activity_20240601_20240701"
    assert (
        timedelta(hours=3, minutes=55)
        < expiry - datetime.now(timezone.utc)
        <= timedelta(hours=4)
    )


def test_staged_extract_is_reused_only_if_unexpired_and_query_matches(spark, tmp_path):
    location = tmp_path / "warehouse.parquet"
    staged_at = datetime(2024, 7, 1, tzinfo=timezone.utc)

    def make_source_after(hours: float) -> StagedSource:
        now = staged_at + timedelta(hours=hours)
        return StagedSource(
            WarehouseSource(str(location)),
            str(tmp_path / "staging"),
            reuse=True,
            clock=lambda: now,
        )

    for client_id in ("first", "second"):
        write_rows(location, [make_warehouse_row(client_id, june(1))], WAREHOUSE_SCHEMA)
        assert make_source_after(0).read(spark, JUNE).first().client_id == "first"
    assert make_source_after(3.9).read_staged(spark, JUNE).first().client_id == "first"

    error_cases = {
        "expired": (4, JUNE),
        "no finished extract": (1, JUNE.widened(after=1)),
        "population": (1, JUNE, Population(sample_ids=1)),
        "dimensions": (1, JUNE, Population(), ["os"]),
    }
    for expected_error, (hours, *read_args) in error_cases.items():
        with pytest.raises(InvalidExtractError, match=expected_error):
            make_source_after(hours).read_staged(spark, *read_args)
    assert make_source_after(4).read(spark, JUNE).first().client_id == "second"


@pytest.mark.parametrize(
    ("switch_day", "expected"),
    [
        (1, ["warehouse", "warehouse"]),
        (11, ["lake", "warehouse"]),
        (31, ["lake", "lake"]),
    ],
)
def test_cutover_reads_each_day_from_exactly_one_source(
    spark, tmp_path, switch_day, expected
):
    days = [june(10), june(11)]
    lake = make_lake_source(tmp_path, [make_lake_row("lake", day) for day in days])
    rows = [make_warehouse_row("warehouse", day) for day in days]
    warehouse = WarehouseSource(
        write_rows(tmp_path / "warehouse.parquet", rows, WAREHOUSE_SCHEMA)
    )
    activity_df = CutoverSource(lake, warehouse, june(switch_day)).read(spark, JUNE)
    assert_same_rows(
        activity_df, [(source, "1", day) for source, day in zip(expected, days)]
    )
