"""Test table loads, merges and incremental updates, including reruns, out-of-order input and failure recovery."""

import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod

from stillhere.errors import OtherSettings
from stillhere.functions.keys import anti_join
from stillhere.jobs.dimensions import DimensionHistory
from stillhere.jobs.late import DELIVERY_ORDER, ClientDayTable, rescore_late_clients
from stillhere.jobs.load import load_days
from stillhere.jobs.rolling import CurrentProfiles, RollingHistory
from stillhere.jobs.score import ScoreOptions, run_score, score_clients
from stillhere.operators.rfn import summarise_clients
from stillhere.periods import DayRange, scoring_window
from stillhere.plans.upkeep import late_rows_rescore
from stillhere.plans.upkeep_sql import (
    DIMENSION_HISTORY,
    LATE_ROWS_MERGE,
    LATE_ROWS_RESCORE,
)
from stillhere.schemas import DIMENSIONS
from stillhere.session import create_small_dataframe
from stillhere.sources import files
from stillhere.sources.activity import LakeSource
from stillhere.sources.population import Population
from stillhere.sources.stores import ProfileStore
from stillhere.sources.tables import PartitionedTable, SnapshotTable
from tests.support import (
    Stop,
    assert_same_rows,
    get_parquet_mtimes,
    list_subdirectories,
    june,
    make_lake_source,
    make_lake_row,
    settings,
    fetch_sql_rows,
    inject_failure,
    inject_failure_after_renames,
    write_rows,
)


def test_load_overwrites_only_input_partitions_and_quarantines_invalid_rows(
    spark, tmp_path
):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    earlier_source = make_lake_source(
        tmp_path / "earlier",
        [make_lake_row("kept", june(1)), make_lake_row("replaced", june(2))],
    )
    load_days(earlier_source.raw(spark), table_path, quarantine_path, "earlier")

    invalid_by_status = {
        "bad_day": make_lake_row(None, "20240631", "042"),
        "bad_client_id": make_lake_row("", june(1), "042"),
        "bad_sample_id": make_lake_row("a", june(2), "042"),
    }
    valid_rows = [
        make_lake_row("a", june(2), "7"),
        make_lake_row("a", june(2), "7"),
        make_lake_row("a", june(2), "7", os=None),
    ]
    later_source = make_lake_source(
        tmp_path / "later",
        [*valid_rows, *invalid_by_status.values(), *invalid_by_status.values()],
    )
    for _ in range(2):
        report_df = load_days(
            later_source.raw(spark), table_path, quarantine_path, "later"
        )

    expected_rejections = [
        (None, "bad_day", 2, 1),
        (june(1), "bad_client_id", 2, 1),
        (june(2), "bad_sample_id", 2, 1),
    ]
    assert_same_rows(report_df, [(june(2), "accepted", 3, 2), *expected_rejections])
    assert_same_rows(
        spark.read.parquet(table_path).select(
            "client_id", "sample_id", "submission_date", "os"
        ),
        [
            ("kept", 1, june(1), "Linux"),
            ("a", 7, june(2), "Linux"),
            ("a", 7, june(2), None),
        ],
    )
    expected_quarantined = [
        (*row.values(), status, "later") for status, row in invalid_by_status.items()
    ]
    assert_same_rows(spark.read.parquet(quarantine_path), expected_quarantined * 2)


@pytest.fixture
def deliveries(spark, awkward):
    return awkward.deliveries.read(spark, None, dims=(*DELIVERY_ORDER, *DIMENSIONS))


@pytest.fixture
def client_days(spark, awkward, tmp_path):
    table = ClientDayTable(spark, str(tmp_path / "days"))
    table.load(awkward.activity(None, DIMENSIONS))
    return table


def test_merge_is_idempotent_and_independent_of_batching(
    awkward_dir, client_days, deliveries, tmp_path
):
    mtimes_before = get_parquet_mtimes(tmp_path / "days")
    for parity in (0, 1, 0):
        client_days.merge(deliveries.where(pmod("delivery_id", lit(2)) == parity))
    client_days.merge(deliveries.limit(0))
    assert_same_rows(
        client_days.read().drop("received_at"),
        fetch_sql_rows(awkward_dir, LATE_ROWS_MERGE),
    )

    mtimes_after = get_parquet_mtimes(tmp_path / "days")
    assert mtimes_before and mtimes_before.items() <= mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        <= deliveries.count()
    )


def test_compacted_deliveries_are_in_date_partitions_and_supersede_older_ones(
    spark, awkward_dir, client_days, deliveries, tmp_path
):
    unaffected_partition = tmp_path / "days" / "submission_date=2019-01-01"
    mtimes_before = get_parquet_mtimes(unaffected_partition)
    expected = fetch_sql_rows(awkward_dir, LATE_ROWS_MERGE)
    client_days.merge(deliveries)
    client_days.compact()
    client_days.merge(deliveries.where("delivery_id < 0"))

    merged_df = client_days.read().drop("received_at")
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "days")).select(merged_df.columns), expected
    )
    assert mtimes_before and get_parquet_mtimes(unaffected_partition) == mtimes_before


def test_compaction_failure_during_partition_swap_loses_no_data(
    awkward_dir, client_days, deliveries
):
    expected = fetch_sql_rows(awkward_dir, LATE_ROWS_MERGE)
    client_days.merge(deliveries)
    with inject_failure_after_renames(4), pytest.raises(Stop):
        client_days.compact()
    assert_same_rows(client_days.read().drop("received_at"), expected)

    client_days.merge(deliveries)
    client_days.compact()
    assert_same_rows(client_days.read().drop("received_at"), expected)


@pytest.mark.parametrize("starts_empty", [False, True])
def test_first_merge_is_durable_and_handles_nulls_duplicates_and_failure(
    spark, tmp_path, starts_empty
):
    def open_table() -> ClientDayTable:
        return ClientDayTable(spark, str(tmp_path / "days"), ["os"])

    base_schema = "client_id string, sample_id string, submission_date date, os string"
    delivery_schema = f"{base_schema}, delivery_id bigint, received_at timestamp_ntz"
    older_rows = [
        (None, None, june(1), "older", 9, datetime(2024, 7, 1)),
        ("", "1", june(1), "older", 3, None),
    ]
    newer_rows = [
        (None, None, june(1), None, 2, datetime(2024, 7, 2)),
        ("", "1", june(1), "newer", 4, None),
    ]
    open_table().load(
        create_small_dataframe(
            spark,
            [(None, None, june(1), "loaded"), (None, "", june(1), "loaded")],
            base_schema,
        )
    )
    if starts_empty:
        open_table().merge(create_small_dataframe(spark, [], delivery_schema))
    with inject_failure(files, "write_text"), pytest.raises(Stop):
        open_table().merge(create_small_dataframe(spark, newer_rows, delivery_schema))
    open_table().merge(
        create_small_dataframe(spark, (newer_rows + older_rows) * 2, delivery_schema)
    )
    open_table().load(
        create_small_dataframe(spark, [("a", "1", june(2), "loaded")], base_schema)
    )
    open_table().merge(create_small_dataframe(spark, older_rows, delivery_schema))
    loaded_rows = [
        (None, "", june(1), "loaded", None, None),
        ("a", "1", june(2), "loaded", None, None),
    ]
    assert_same_rows(open_table().read(), newer_rows + loaded_rows)


def test_late_rows_update_only_affected_profiles(spark, awkward, tmp_path):
    initial_rows = [
        make_lake_row(client_id, june(10), sample_id)
        for client_id in ("gains", "same", None)
        for sample_id in ("1", "", None)
    ]
    initial_rows += [make_lake_row("elsewhere", june(10), "2")]
    new_rows = [
        make_lake_row("gains", june(5), "", os="Darwin"),
        make_lake_row(None, june(11), None),
        make_lake_row("new", june(30)),
    ]
    noop_rows = [
        make_lake_row("same", june(10), os="Darwin"),
        make_lake_row("same", june(31)),
        make_lake_row("elsewhere", june(10), "2"),
    ]
    lake = make_lake_source(tmp_path / "known", initial_rows)
    late_source = make_lake_source(tmp_path / "late", new_rows + noop_rows)
    store, expected_store = (
        ProfileStore(spark, str(tmp_path / name)) for name in ("store", "afresh")
    )
    run_score(spark, june(30), lake, awkward.param_store, store)
    expected_df = run_score(
        spark,
        june(30),
        make_lake_source(tmp_path / "all", initial_rows + new_rows),
        awkward.param_store,
        expected_store,
    )
    published_mtimes = get_parquet_mtimes(store.path)
    unaffected_mtimes = get_parquet_mtimes(f"{store.folder(june(30))}/sample_id=2")
    Path(lake.location).unlink()

    for expected_changes in (
        [("gains", "", 0, 1), (None, None, 0, 1), ("new", "1", None, 0)],
        [],
    ):
        changes_df = rescore_late_clients(spark, june(30), late_source, store)
        assert_same_rows([row[:4] for row in changes_df.collect()], expected_changes)
        assert_same_rows(store.read(june(30)), expected_df)
    assert published_mtimes.items() <= get_parquet_mtimes(store.path).items()
    assert_same_rows(store.read_all(), expected_store.read_all())

    store.compact(june(30))
    assert_same_rows(
        *(
            spark.read.parquet(profile_store.path).drop("history")
            for profile_store in (store, expected_store)
        )
    )
    assert (
        unaffected_mtimes
        and get_parquet_mtimes(f"{store.folder(june(30))}/sample_id=2")
        == unaffected_mtimes
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)], ids=str)
def test_rescoring_late_batches_in_any_order_matches_full_recompute(
    spark, awkward, tmp_path, order
):
    initial_rows = [make_lake_row("a", june(10))]
    batches = [
        [make_lake_row("a", june(day)) for day in (11, 12, 13)]
        + [make_lake_row("new", june(2), os="Z")],
        [
            make_lake_row("a", june(9), os="Z"),
            make_lake_row("new", june(2), os=None),
            make_lake_row("other bucket", june(2), "2"),
        ],
        [make_lake_row("a", june(9), os="Y"), make_lake_row("new", june(3))],
    ]
    options = ScoreOptions(70, Population(sample_ids=1), ["os"], [3])
    store = ProfileStore(spark, str(tmp_path / "store"))
    run_score(
        spark,
        june(30),
        make_lake_source(tmp_path / "known", initial_rows),
        awkward.param_store,
        store,
        options,
    )
    for batch_index in order:
        rescore_late_clients(
            spark,
            june(30),
            make_lake_source(tmp_path / str(batch_index), batches[batch_index]),
            store,
        )
    full_source = make_lake_source(tmp_path / "all", sum(batches, initial_rows))
    assert_same_rows(
        store.read(june(30)),
        score_clients(spark, june(30), full_source, awkward.params(), options),
    )


def test_rescoring_without_broadcast_join_gives_same_result(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            late_rows_rescore(spark, awkward_dir),
            fetch_sql_rows(awkward_dir, LATE_ROWS_RESCORE),
        )


def test_rolling_history_rejects_different_population(spark, tmp_path):
    lake = make_lake_source(
        tmp_path, [make_lake_row("a", june(1)), make_lake_row("b", june(1), "2")]
    )
    history = RollingHistory(
        spark, str(tmp_path / "state"), lake, population=Population(sample_ids=1)
    )
    history.advance_to(june(1))
    with pytest.raises(OtherSettings, match="population"):
        replace(history, population=Population()).advance_to(june(2))


def test_dimension_history_extend_is_idempotent(spark, tmp_path):
    os_by_day = {1: "A", 2: "A", 9: "A", 10: None, 11: None, 20: "A"}
    rows = [
        make_lake_row("a", june(day), os=os_name) for day, os_name in os_by_day.items()
    ] + [make_lake_row("a", june(2), os="B")]
    lake = make_lake_source(
        tmp_path, [*rows, make_lake_row(None, june(1), None, os="C")]
    )
    history = DimensionHistory(spark, str(tmp_path / "history"), ["os"])
    for first_day, last_day in ((1, 2), (3, 10), (3, 10), (10, 30), (1, 2)):
        history.extend(
            lake.read(spark, DayRange(june(first_day), june(last_day)), dims=["os"])
        )
    assert_same_rows(
        history.read(),
        [
            ("a", "1", 1, "A", june(1), june(9), june(10), 3),
            ("a", "1", 2, None, june(10), june(11), june(20), 2),
            ("a", "1", 3, "A", june(20), june(20), None, 1),
            (None, None, 1, "C", june(1), june(1), None, 1),
        ],
    )


def test_dimension_history_with_overlapping_and_empty_batches_matches_full_recompute(
    spark, tmp_path
):
    # The clients and malformed dates are synthetic test data.
    rng = random.Random(3)
    days = [date.min, *DayRange(june(-70), june(70)), date.max]
    rows = [make_lake_row("steady", day) for day in (*days, None, "20240631")]
    rows += [
        make_lake_row("blank", day, **dict.fromkeys(DIMENSIONS)) for day in days[::3]
    ]
    for client_id in (None, "", "a", "A"):
        for sample_id, n_rows in ((None, 10), ("", 60), ("1", 300)):
            day_os_pairs = zip(
                rng.choices(days, k=n_rows),
                rng.choices([None, "", "A", "B"], [1, 1, 9, 3], k=n_rows),
            )
            rows += [
                make_lake_row(client_id, day, sample_id, os=os_name)
                for day, os_name in day_os_pairs
            ]
    lake = LakeSource(write_rows(tmp_path / "clients_daily.parquet", rows * 2))
    activity_df = lake.read(spark, None, dims=DIMENSIONS)
    history = DimensionHistory(spark, str(tmp_path / "history"))
    history.extend(activity_df.limit(0))
    for last_day in (june(-20), june(10), june(11), date.max, june(10)):
        history.extend(activity_df.where(f"submission_date <= '{last_day}'"))
    history.extend(activity_df.limit(0))
    assert_same_rows(history.read(), fetch_sql_rows(str(tmp_path), DIMENSION_HISTORY))


def test_rolling_history_advances_using_only_stored_state_and_new_days(spark, tmp_path):
    old_rows = [
        make_lake_row("expires", june(1)),
        make_lake_row("moves on", june(1)),
        make_lake_row("moves on", june(5)),
    ]
    new_rows = [
        make_lake_row("moves on", june(66)),
        make_lake_row(None, june(67), None),
        make_lake_row("tomorrow", june(68)),
    ]
    history = RollingHistory(
        spark,
        str(tmp_path / "state"),
        make_lake_source(tmp_path / "old", old_rows),
        model_days=64,
    )
    history.advance_to(june(64))
    history = replace(history, source=make_lake_source(tmp_path / "new", new_rows))
    history.advance_to(june(66))
    state_dir = tmp_path / "state" / "model_days=64"
    (state_dir / f"submission_date_s3={june(66)}" / "_SUCCESS").unlink()
    mtimes_before = get_parquet_mtimes(state_dir / f"submission_date_s3={june(65)}")

    window = scoring_window(june(67), 64)
    expected_df = summarise_clients(
        make_lake_source(tmp_path / "all", old_rows + new_rows).read(spark, window),
        window,
    )
    assert_same_rows(history.advance_to(june(67)).summary(), expected_df)
    assert history.read(june(67)).frame.count() == 2
    assert len([*state_dir.glob("submission_date_s3=*")]) == 4
    assert (
        get_parquet_mtimes(state_dir / f"submission_date_s3={june(65)}")
        == mtimes_before
    )


@pytest.mark.parametrize("order", [(1, 2, 3), (3, 1, 2, 1, 3)], ids=str)
def test_current_profiles_are_independent_of_run_order(spark, tmp_path, order):
    scores_by_day = {
        1: [("a", "1", 0.1), (None, None, 0.1)],
        2: [("a", "1", 0.2), ("a", None, 0.2)],
        3: [(None, None, 0.3)],
    }
    for day in order:
        profiles = CurrentProfiles(spark, str(tmp_path), ["prob_mau"])
        profiles.apply(
            june(day),
            create_small_dataframe(
                spark,
                scores_by_day[day],
                "client_id string, sample_id string, prob_mau double",
            ),
        )
    assert_same_rows(
        profiles.read(),
        [
            ("a", "1", june(1), june(2), 0.2),
            ("a", None, june(2), june(2), 0.2),
            (None, None, june(1), june(3), 0.3),
        ],
    )


def test_current_profiles_match_clients_across_sources(spark, tmp_path):
    profiles = CurrentProfiles(spark, str(tmp_path), ["prob_mau"])
    for day, sample_id_sql in ((1, "42L"), (2, "'42'"), (3, "'n/a'")):
        profiles.apply(
            june(day),
            spark.sql(
                f"SELECT 'a' AS client_id, {sample_id_sql} AS sample_id, 0.5D AS prob_mau"
            ),
        )
    assert_same_rows(
        profiles.read(),
        [("a", "42", june(1), june(2), 0.5), ("a", "n/a", june(3), june(3), 0.5)],
    )


def test_append_ignores_task_output_from_killed_job(spark, tmp_path):
    orphaned_file = (
        tmp_path
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
        / "part=1"
        / "part-00000.parquet"
    )
    write_rows(orphaned_file, [{"key": "a"}], None)
    table = PartitionedTable(spark, str(tmp_path), "key string, part int", "part")
    table.append_missing(
        create_small_dataframe(spark, [("a", 1), ("b", 2)], table.schema), ["key"]
    )
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_snapshot_table_ignores_uncommitted_versions_and_prunes_only_versions_it_wrote(
    spark, tmp_path
):
    def make_changes(value: date):
        return create_small_dataframe(
            spark, [(None, value), (str(value), value)], "key string, value date"
        )

    def upsert(existing_df, changes_df):
        return anti_join(existing_df, changes_df, ["key"]).union(changes_df)

    SnapshotTable(spark, str(tmp_path)).update(make_changes(june(1)), upsert)
    table = SnapshotTable(spark, str(tmp_path))
    for day in (2, 3, 4):
        table.update(make_changes(june(day)), upsert)
    assert list_subdirectories(tmp_path) == ["version=0", "version=2", "version=3"]

    (tmp_path / "version=3" / "_SUCCESS").unlink()
    assert_same_rows(
        table.read(),
        [(None, june(3)), *((str(june(day)), june(day)) for day in (1, 2, 3))],
    )
