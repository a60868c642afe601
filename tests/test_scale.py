"""Test the query plan and session properties that the jobs rely on to scale on a cluster."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from stillhere.functions import keys
from stillhere.jobs.dimensions import DimensionHistory
from stillhere.jobs.late import ClientDayTable
from stillhere.jobs.requests import run_score_requests
from stillhere.operators.evaluation import Trial
from stillhere.operators.history import History
from stillhere.operators.scoring import ParamsBy, score
from stillhere.plans import accuracy, audience, quality, summaries
from stillhere.plans.dataset import WINDOW
from stillhere.schemas import DIMENSIONS, REQUEST_SCHEMA
from stillhere.session import get_shared_folder, create_small_dataframe
from stillhere.sources.layered import LayeredTable
from stillhere.sources.stores import ProfileStore
from tests.support import (
    june,
    make_lake_source,
    make_lake_row,
    physical_plan,
    count_rows_written,
    settings,
    get_stage_metrics,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_summary_uses_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, awkward_dir
):
    plan = physical_plan(summaries.rfn_sample_buckets(spark, awkward_dir))
    scan_details = plan.partition("PushedFilters")[2]
    assert (
        "EqualTo(app_name,Desktop)" in scan_details
        and "In(sample_id, [1,42])" in scan_details
    )
    assert (
        "GreaterThanOrEqual(submission_date_s3,20240402)" in scan_details
        and "locale" not in scan_details
    )
    assert count_shuffles(plan) == 1 and "partial_bit_or" in plan and "Sort" not in plan


def test_sampling_filter_is_applied_before_shuffle(spark, awkward_dir):
    plan = physical_plan(summaries.sample_clients(spark, awkward_dir))
    assert plan.index("xxhash64") > plan.index("partial_bit_or")


@pytest.mark.parametrize("window_days", [120, 616, 617, 5000])
def test_scoring_lookup_adds_no_shuffle_python_udf_or_per_client_aggregate(
    awkward, window_days
):
    summary_df = awkward.summary(DIMENSIONS)
    plan = physical_plan(score(summary_df, awkward.params(), window_days))
    assert count_shuffles(plan) == count_shuffles(physical_plan(summary_df))
    assert (
        "aggregate(" not in plan.partition("BroadcastExchange")[0]
        and "Python" not in plan
    )


@pytest.mark.parametrize(("window_days", "broadcasts"), [(120, 1), (616, 1), (617, 0)])
def test_scoring_forces_broadcast_only_within_size_limit(
    spark, awkward, window_days, broadcasts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(score(awkward.summary(), awkward.params(), window_days))
    assert plan.count("BroadcastExchange") == broadcasts


@pytest.mark.parametrize("window_days", [120, 5000])
def test_parameter_lookup_is_not_repeated_per_client(awkward, window_days):
    params = ParamsBy(
        "country", {"GB": awkward.params(), "US": awkward.params(june(1))}
    )
    plan = physical_plan(score(awkward.summary(["country"]), params, window_days))
    assert (
        plan.count("map(keys") <= 1
        and "map(keys" not in plan.partition("BroadcastExchange")[0]
    )


def test_multiple_populations_add_no_extra_scans(spark, awkward_dir):
    dfs = summaries.rfn_custom_populations(spark, awkward_dir), summaries.rfn_holdout(
        spark, awkward_dir
    )
    plans = map(physical_plan, dfs)
    assert [plan.count("FileScan") for plan in plans] == [2, 2]


def test_score_requests_read_each_source_once(spark, awkward, tmp_path):
    sources = {name: Mock(wraps=source) for name, source in awkward.sources.items()}
    run_score_requests(
        spark,
        awkward.requests(),
        sources,
        awkward.param_store,
        ProfileStore(spark, str(tmp_path)),
    )
    assert [source.read.call_count for source in sources.values()] == [1, 1]


def test_unrequested_rows_are_not_materialized_or_rescanned(spark, awkward, tmp_path):
    rows = [
        make_lake_row(str(client_id), june(day), "2")
        for client_id in range(1000)
        for day in (-100, -30)
    ]
    lake = make_lake_source(
        tmp_path,
        [
            *rows,
            make_lake_row("early", june(-100)),
            make_lake_row("late", june(30), "2"),
        ],
    )
    request_rows = [
        (1, "score", str(june(-100)), 7, [1], None, None),
        (2, "score", str(june(30)), 7, [], None, None),
    ]
    requests_df = create_small_dataframe(spark, request_rows, REQUEST_SCHEMA)
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    spark.sparkContext.setJobGroup("requested runs", "")
    report_df = run_score_requests(
        spark, requests_df, {"lake": lake}, awkward.param_store, store
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row.n_clients for row in report_df.collect()] == [1, 1]
    assert count_rows_written(spark, "requested runs")[0] == 4
    assert (
        sum(
            stage.inputRecords() for stage in get_stage_metrics(spark, "requested runs")
        )
        < len(rows) + 100
    )


def test_null_client_ids_do_not_cause_partition_skew(spark):
    activity_df = spark.range(1000).selectExpr(
        "string(NULL) AS client_id",
        "string(id) AS sample_id",
        "DATE'2024-06-30' AS submission_date",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clients_df = Trial.of(
            History.of(activity_df, WINDOW.widened(after=7)), WINDOW
        ).clients
        rows_per_task = Counter(
            row.task
            for row in clients_df.selectExpr(
                "*", "spark_partition_id() AS task"
            ).collect()
        )
    assert max(rows_per_task.values()) < 300


@pytest.mark.parametrize(
    "report",
    [
        accuracy.holdout_errors,
        accuracy.rolling_backtest,
        accuracy.window_length_comparison,
        accuracy.score_ranking_auc,
        accuracy.daily_active_forecast,
        audience.at_risk_clients,
        audience.cohort_retention,
        audience.rolling_active_users,
        quality.partition_health,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_scan_activity_once_without_cartesian_or_nested_loop_joins(
    spark, awkward_dir, report
):
    plan = physical_plan(report(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    profiles_df = spark.range(40_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS client_id", "if(id % 10 = 0, '1', '42') AS sample_id"
    )
    store = ProfileStore(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        store.publish(june(1), profiles_df)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(store.folder(june(1))).glob("sample_id=42/*.parquet")
    ]
    assert sum(rows_per_file) == 36_000 and max(rows_per_file) < 12_000


def test_client_day_load_merge_and_read_avoid_shuffling_every_row(spark, tmp_path):
    activity_df = spark.range(28_000, numPartitions=2).selectExpr(
        "string(id div 28) AS client_id",
        "'1' AS sample_id",
        "date_add(DATE'2024-06-01', int(id % 28)) AS submission_date",
        "'old' AS os",
    )
    deliveries_df = activity_df.where("client_id = '7'").selectExpr(
        "* EXCEPT (os)",
        "'new' AS os",
        "TIMESTAMP_NTZ'2024-07-01' AS received_at",
        "1L AS delivery_id",
    )
    table = ClientDayTable(spark, str(tmp_path / "days"), ["os"])
    spark.sparkContext.setJobGroup("client days", "")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.load(activity_df)
        table.merge(deliveries_df)
        os_counts = Counter(row.os for row in table.read().collect())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert os_counts == {"old": 27_972, "new": 28}
    assert count_rows_written(spark, "client days")[1] < 14_000


def test_first_merge_reads_and_writes_deliveries_once(spark, tmp_path):
    activity_df = spark.range(100).selectExpr(
        "string(id) AS client_id",
        "'1' AS sample_id",
        "DATE'2024-06-01' AS submission_date",
        "'Linux' AS os",
    )
    table = ClientDayTable(spark, str(tmp_path / "days"), ["os"])
    table.load(activity_df)
    spark.sparkContext.setJobGroup("first merge", "")
    table.merge(
        activity_df.selectExpr(
            "*",
            "TIMESTAMP_NTZ'2024-07-01' AS received_at",
            "bigint(client_id) AS delivery_id",
        )
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(
        stage.inputRecords() for stage in get_stage_metrics(spark, "first merge")
    ) == [0, 100]
    assert count_rows_written(spark, "first merge") == (100, 100)


def test_dimension_history_sorts_once_without_writing_or_shuffling_daily_rows(
    spark, tmp_path
):
    activity_df = spark.range(60_000, numPartitions=2).selectExpr(
        "string(id div 120) AS client_id",
        "'1' AS sample_id",
        "date_add(DATE'2024-05-01', int(id % 120)) AS submission_date",
        "if(id % 120 < 100, 'old', 'new') AS os",
    )
    history = DimensionHistory(spark, str(tmp_path), ["os"])
    spark.sparkContext.setJobGroup("dimension versions", "")
    with patch.object(
        LayeredTable, "add", autospec=True, side_effect=LayeredTable.add
    ) as add_spy:
        history.extend(activity_df.where("submission_date < '2024-07-01'"))
        history.extend(activity_df.where("submission_date >= '2024-07-01'"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert Counter(row.active_days for row in history.read().collect()) == {
        100: 500,
        20: 500,
    }
    assert max(count_rows_written(spark, "dimension versions")) < 20_000
    final_stages = [
        physical_plan(call.args[1]).partition("Exchange")[0]
        for call in add_spy.call_args_list
    ]
    assert [
        (stage.count("Sort "), stage.count("Aggregate")) for stage in final_stages
    ] == [(1, 0), (1, 0)]


def test_anti_join_keeps_unmatched_rows_when_bloom_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "_FILTER_SLOT_BITS", 1)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    unmatched_df = keys.bloom_anti_join(
        df, df.where("key IS NULL OR key % 2 = 0"), ["key"]
    )
    assert sorted(row.key for row in unmatched_df.collect()) == list(range(1, 1000, 2))


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))
