"""End-to-end tests for the CLI commands, invoked as a scheduler would invoke them."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from stillhere.cli import main
from stillhere.jobs.score import ScoreOptions, score_clients
from stillhere.jobs.summary import client_summary
from stillhere.operators.patterns import pattern_counts
from stillhere.periods import TimeWindow
from stillhere.plans.summaries import rfn_holdout
from stillhere.sources.population import Population
from stillhere.sources.stores import ParamStore, ProfileStore
from tests.brute_force import assert_local_minimum
from tests.support import (
    assert_same_rows,
    list_subdirectories,
    june,
    make_lake_source,
    make_lake_row,
    write_rows,
)

NO_SAMPLING_ARGS = "--sample-ids --sample-fraction 1 --min-users 1"


@pytest.fixture
def run(awkward, tmp_path):
    """Return a CLI runner that expands placeholders such as {lake} and {params} into an option and its path."""
    options = {
        "lake": f"--location {awkward.lake.location}",
        "warehouse": f"--source warehouse --location {awkward.warehouse.location}",
        "deliveries": f"--deliveries {awkward.deliveries.location}",
        "given_params": f"--params {awkward.param_store.path}",
        "data": f"--data-dir {awkward.data_dir}",
        "staging": f"--staging-dir {tmp_path}/staging",
        **{
            name: f"--{name} file://{tmp_path}/{name}"
            for name in ("params", "profiles", "output", "table", "folder")
        },
    }
    return lambda line: main(line.format(**options).split())


def test_fit_then_score_with_options(spark, awkward, run, tmp_path):
    assert (
        run(
            "fit --run-date 2024-06-20 {lake} {params} --penalizer 0.1 --start 1 1 1 1 "
            + NO_SAMPLING_ARGS
        )
        == 0
    )
    score_args = "--model-days 30 --sample-ids 7 42 --dims os --horizons 3"
    assert (
        run(
            "score --run-date 2024-06-21 {warehouse} {staging} {params} {profiles} "
            + score_args
        )
        == 0
    )

    (latest_fit,) = ParamStore(spark, str(tmp_path / "params")).newest()
    options = ScoreOptions(30, Population(sample_ids=[7, 42]), ["os"], [3])
    expected_df = score_clients(
        spark, june(21), awkward.warehouse, latest_fit.params, options
    )
    assert_same_rows(
        ProfileStore(spark, str(tmp_path / "profiles")).read(june(21)), expected_df
    )
    assert list_subdirectories(tmp_path / "staging") == ["activity_20240523_20240622"]


@pytest.mark.parametrize(
    ("line", "folder", "dates"),
    [
        (
            "fit-and-score --run-date 2024-06-20 {lake} {params} {profiles} "
            + NO_SAMPLING_ARGS,
            "profiles",
            [20],
        ),
        (
            "backfill-fits --run-dates 2024-06-01 2024-06-08 {lake} {params} "
            + NO_SAMPLING_ARGS,
            "params",
            [1, 8],
        ),
        (
            "backfill-scores --run-dates 2024-06-01..2024-06-02 {lake} {given_params} {profiles}",
            "profiles",
            [1, 2],
        ),
    ],
    ids=["fit-and-score", "backfill-fits", "backfill-scores"],
)
def test_commands_write_one_partition_per_run_date(run, tmp_path, line, folder, dates):
    assert run(line) == 0
    assert list_subdirectories(tmp_path / folder) == [
        f"submission_date_s3={june(day)}" for day in dates
    ]


def test_rescore_late_adds_new_clients(spark, run, tmp_path):
    late_source = make_lake_source(tmp_path, [make_lake_row("newcomer", june(9), "55")])
    assert (
        run(
            "score --run-date 2024-06-30 {lake} {given_params} {profiles} --sample-ids 55"
        )
        == 0
    )
    assert (
        run(
            f"rescore-late --run-date 2024-06-30 --deliveries {late_source.location} {{profiles}} --compact"
        )
        == 0
    )
    assert_same_rows(
        ProfileStore(spark, str(tmp_path / "profiles")).read_all().select("client_id"),
        [("newcomer",)],
    )
    assert pq.read_table(tmp_path / "profiles")["client_id"].to_pylist() == ["newcomer"]


def test_fit_and_score_accept_filters_on_any_column(spark, awkward, run, tmp_path):
    common_args = "--run-date 2024-06-30 {lake} {params} --where os Linux Darwin --where locale de --where-null locale"
    assert (
        run(f"fit {common_args} {NO_SAMPLING_ARGS}")
        == run(f"score {common_args} {{profiles}} --write-tasks 2")
        == 0
    )

    population = Population(where={"os": ["Linux", "Darwin"], "locale": ["de", None]})
    (latest_fit,) = ParamStore(spark, str(tmp_path / "params")).newest()
    summary_df = client_summary(
        spark, awkward.lake, TimeWindow(june(30), 120), population
    )
    assert_local_minimum(latest_fit.params, pattern_counts(summary_df).collect())
    expected_df = score_clients(
        spark,
        june(30),
        awkward.lake,
        latest_fit.params,
        ScoreOptions(population=population),
    )
    assert_same_rows(
        ProfileStore(spark, str(tmp_path / "profiles")).read(june(30)), expected_df
    )


def test_retry_reuses_staged_extract_without_reading_warehouse(run, tmp_path):
    line = "score --run-date 2024-06-30 {staging} {given_params} {profiles} --sample-ids 7 "
    assert run(line + "{warehouse}") == 0
    first_result = pq.read_table(tmp_path / "profiles").sort_by("client_id")
    assert (
        run(line + f"--source warehouse --location {tmp_path}/nowhere --reuse-staged")
        == 0
    )
    assert pq.read_table(tmp_path / "profiles").sort_by("client_id") == first_result


def test_long_report_is_printed_or_saved_without_truncation(run, tmp_path, capsys):
    lake = make_lake_source(
        tmp_path, [make_lake_row("", june(day)) for day in range(150)]
    )
    line = f"load --location {lake.location} {{table}} --quarantine {tmp_path}/quarantine --name first"
    assert run(line) == run(line + " {output}") == 0
    assert (
        capsys.readouterr().out.count("bad_client_id")
        == pq.read_table(tmp_path / "output").num_rows
        == 150
    )


def test_summary_accepts_date_relative_to_today(spark, awkward_dir, run, tmp_path):
    assert (
        run(
            f"summary {{lake}} {{output}} --holdout --days-from-today {(june(31) - date.today()).days}"
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output")), rfn_holdout(spark, awkward_dir)
    )


def test_requests_are_validated_and_run(awkward, run, tmp_path, capsys):
    requests = [
        (1, "fit", "2024-06-01"),
        (2, "score", "2024-06-02"),
        (3, "score", "June"),
    ]
    rows = [
        dict(zip(("request_id", "command", "submission_date"), request))
        for request in requests
    ]
    requests_path = write_rows(tmp_path / "requests.parquet", rows, None)
    table_args = f"--requests {requests_path} --lake {awkward.lake.location} --warehouse {awkward.warehouse.location}"
    assert (
        run("check-fit-requests " + table_args) == 0
        and "too_few_users" in capsys.readouterr().out
    )
    assert (
        run("run-score-requests {given_params} {profiles} " + table_args) == 0
        and "bad_date" in capsys.readouterr().out
    )
    assert list_subdirectories(tmp_path / "profiles") == [
        "submission_date_s3=2024-06-02"
    ]


@pytest.fixture
def two_visits(tmp_path):
    """Return the path of a lake with one client that is active in March and unexpectedly returns in July."""
    return make_lake_source(
        tmp_path, [make_lake_row("a", date(2024, 3, 10)), make_lake_row("a", june(35))]
    ).location


@pytest.mark.parametrize(
    ("line", "folder", "n_rows"),
    [
        (
            "load --location LAKE {table} --quarantine HERE/quarantine --name first",
            "table",
            2,
        ),
        ("merge-late --base LAKE {deliveries} {table} --countries IN", "table", 2),
        ("roll --location LAKE --run-date 2024-06-30 --state HERE/state", "state", 1),
        (
            "track-dimensions --location LAKE {table} --days 2024-01-01..2024-12-31",
            "table",
            1,
        ),
        (
            "score-outages --location LAKE --run-date 2024-06-30 {given_params} {output}",
            "output",
            1,
        ),
        (
            "compare-segments --location LAKE --run-date 2024-06-30 {output}",
            "output/segments",
            1,
        ),
        (
            "score-gated --location LAKE --run-dates 2024-06-30 {given_params} {profiles} --quarantine HERE/held",
            "profiles",
            1,
        ),
        (
            "stream-summaries --location LAKE {folder} --run-date 2024-07-05",
            "folder/table",
            1,
        ),
        (
            "stream-scores --location LAKE {folder} --run-date 2024-07-05 {given_params}",
            "folder/table",
            1,
        ),
        (
            "stream-spells --location LAKE {folder} --days 2024-01-01..2024-08-04",
            "folder/table",
            1,
        ),
        ("stream-daily-active --location LAKE {folder}", "folder/table", 2),
        ("stream-client-days --location LAKE {folder}", "folder/table", 2),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_commands_populate_output_tables(
    run, tmp_path, two_visits, line, folder, n_rows
):
    assert run(line.replace("LAKE", two_visits).replace("HERE", str(tmp_path))) == 0
    assert pq.read_table(tmp_path / folder).num_rows == n_rows


def test_published_profiles_feed_current_table_and_return_alerts(
    run, tmp_path, two_visits
):
    profile_args = "--run-date 2024-06-30 {profiles}"
    assert run(f"score --location {two_visits} {{given_params}} {profile_args}") == 0
    assert run(f"update-current {{table}} {profile_args}") == 0
    assert run(f"stream-returns --location {two_visits} {{folder}} {profile_args}") == 0
    assert pq.read_table(tmp_path / "table")["last_scored"].to_pylist() == [june(30)]
    assert pq.read_table(tmp_path / "folder" / "table")["return_day"].to_pylist() == [
        june(35)
    ]


def test_lateness_stream_counts_each_delivery_once(awkward, run, tmp_path):
    assert run("stream-lateness {deliveries} {folder}") == 0
    counts = pq.read_table(tmp_path / "folder" / "table")["n_deliveries"].to_pylist()
    assert sum(counts) == len(
        pq.read_table(awkward.deliveries.location)["delivery_id"].unique()
    )


def test_plan_command_prints_result(run, capsys):
    assert run("plan dims_stability {data}") == 0
    assert "n_changing" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["fit", "promote", "score {profiles}"])
def test_failed_precondition_exits_with_code_1_and_writes_nothing(
    run, tmp_path, caplog, command
):
    assert run(command + " --run-date 2024-06-20 {lake} {params}") == 1
    assert "refused" in caplog.text and not list_subdirectories(tmp_path)


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ("--sample-ids 100", "0..99"),
        ("--source tape", "invalid choice"),
        ("--source warehouse", "staging_dir"),
        ("--run-date 2024-06-31", "--run-date"),
        ("--model-days 0", "at least one day"),
    ],
)
@pytest.mark.parametrize("command", ["fit", "score {profiles}"])
def test_invalid_arguments_exit_with_code_2(run, capsys, command, mistake, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(command + " --run-date 2024-06-20 {lake} {params} " + mistake)
    assert (
        exc_info.value.code == 2
        and complaint in capsys.readouterr().err.splitlines()[-1]
    )
