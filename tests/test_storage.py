"""Test that table and store writes are atomic and that each run cleans up only its own files."""

from pathlib import Path

import pytest

from stillhere.params import ModelParams
from stillhere.session import create_small_dataframe
from stillhere.sources import files
from stillhere.sources.layered import LayeredTable, keep_latest_per_key
from stillhere.sources.scratch import ScratchSpace
from stillhere.sources.stores import ParamStore, ProfileStore
from stillhere.sources.tables import PartitionedTable
from tests.support import (
    Stop,
    assert_same_rows,
    list_subdirectories,
    june,
    physical_plan,
    inject_failure,
    inject_failure_after_renames,
)

ROW_SCHEMA = "key string, part int"


def make_layered_table(spark, folder) -> LayeredTable:
    return LayeredTable(spark, str(folder), keep_latest_per_key(["key"]))


def test_layered_table_compacts_batches(spark, tmp_path):
    table = make_layered_table(spark, tmp_path)
    for batch_id in range(18):
        table.add(
            create_small_dataframe(
                spark, [(None, batch_id), (str(batch_id % 12), batch_id)], ROW_SCHEMA
            )
        )
    assert_same_rows(
        table.read(),
        [(None, 17), *((str(batch_id % 12), batch_id) for batch_id in range(6, 18))],
    )
    assert list_subdirectories(tmp_path) == [
        "batches=0_7_0",
        "batches=16_16_0",
        "batches=17_17_0",
        "batches=8_15_0",
    ]


def test_layers_are_sorted_only_after_shuffle(spark, tmp_path):
    table = make_layered_table(spark, tmp_path)
    for batch in ([(None, 1), ("", 1), ("a", 1)] * 2, [(None, 2), ("a", None)] * 2, []):
        table.add(create_small_dataframe(spark, batch, ROW_SCHEMA))
    assert_same_rows(table.read(), [(None, 2), ("", 1), ("a", None)])
    assert physical_plan(table.read()).count("Sort ") == 1


def test_uncommitted_batch_is_hidden_and_not_deleted_by_other_runs(spark, tmp_path):
    def add_batch(value: int, batch_id: int) -> None:
        make_layered_table(spark, tmp_path).add(
            create_small_dataframe(spark, [("a", value)], ROW_SCHEMA), batch_id
        )

    add_batch(1, 0)
    with inject_failure(files, "write_text"), pytest.raises(Stop):
        add_batch(2, 1)
    assert_same_rows(make_layered_table(spark, tmp_path).read(), [("a", 1)])
    add_batch(3, 1)
    add_batch(4, 1)
    assert_same_rows(make_layered_table(spark, tmp_path).read(), [("a", 3)])
    assert make_layered_table(spark, tmp_path).superseded() == [
        f"{tmp_path}/batches=1_1_0"
    ]


@pytest.mark.parametrize("renames", range(5))
def test_partition_replacement_is_atomic_for_readers(spark, tmp_path, renames):
    table = PartitionedTable(spark, str(tmp_path), ROW_SCHEMA, "part")
    old_rows = [("old", 1), ("old", 2)]
    new_rows = [("new", 2), ("new", None)]
    table.replace_partitions(create_small_dataframe(spark, old_rows, ROW_SCHEMA))
    with inject_failure_after_renames(renames), pytest.raises(Stop):
        table.replace_partitions(create_small_dataframe(spark, new_rows, ROW_SCHEMA))
    expected = old_rows[:1] + new_rows if renames else old_rows
    assert_same_rows(table.read(), expected)

    table.replace_partitions(create_small_dataframe(spark, [("next", 3)], ROW_SCHEMA))
    assert_same_rows(spark.read.parquet(table.path), [*expected, ("next", 3)])


@pytest.mark.parametrize("renames", range(3))
def test_date_partition_remains_readable_after_interrupted_rerun(
    spark, tmp_path, renames
):
    param_store = ParamStore(spark, str(tmp_path / "params"))
    profile_store = ProfileStore(spark, str(tmp_path / "profiles"))
    versions_by_store = {
        param_store: [ModelParams(run, 1, 1, 1) for run in (1, 2)],
        profile_store: [
            spark.sql(f"SELECT 'a' AS client_id, '{run}' AS sample_id")
            for run in (1, 2)
        ],
    }
    for store, (first_version, second_version) in versions_by_store.items():
        store.publish(june(1), first_version)
        with inject_failure_after_renames(renames), pytest.raises(Stop):
            store.publish(june(1), second_version)
    run = 2 if renames else 1
    assert [row.params.alpha for row in param_store.newest()] == [run]
    assert_same_rows(profile_store.read_all(), [("a", str(run), june(1))])


def test_scratch_space_deletes_temp_tables_on_exit_and_keeps_results(spark):
    with pytest.raises(Stop), ScratchSpace(spark, "test") as scratch:
        temp_df = scratch.save(spark.range(3))
        result_df = scratch.result(temp_df)
        raise Stop
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in temp_df.inputFiles()
    )
    assert result_df.count() == 3
