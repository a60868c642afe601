"""Streams give the batch result whatever the order of arrival, the batch boundaries and the restarts."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stillhere.errors import OtherSettings
from stillhere.jobs.score import ScoreOptions, score_clients
from stillhere.plans import streams_sql
from stillhere.plans.dataset import ALL_DAYS, WINDOW
from stillhere.session import create_small_dataframe
from stillhere.sources.activity import DeliverySource, LakeSource
from stillhere.sources.population import Population
from stillhere.streaming.clients import (
    ScoreStream,
    SpellStream,
    SummaryStream,
    UnexpectedReturnStream,
)
from stillhere.streaming.ledgers import (
    ClientDayStream,
    DailyActiveStream,
    LatenessStream,
)
from tests.support import (
    DELIVERY_SCHEMA,
    assert_same_rows,
    assert_same_table,
    list_subdirectories,
    june,
    make_lake_source,
    make_lake_row,
    count_rows_written,
    run_sql,
    inject_failure,
    write_rows,
)

# Per job: the table that it reads, the SQL for its final result, and its options.
STREAMS = {
    ClientDayStream: ("lake", streams_sql.STREAM_CLIENT_DAYS, lambda data: {}),
    DailyActiveStream: ("lake", streams_sql.STREAM_DAILY_ACTIVE, lambda data: {}),
    LatenessStream: (
        "deliveries",
        streams_sql.STREAM_DELIVERY_LATENESS,
        lambda data: {},
    ),
    SummaryStream: (
        "lake",
        streams_sql.STREAM_RFN_STATE,
        lambda data: {"days": WINDOW},
    ),
    SpellStream: (
        "lake",
        streams_sql.STREAM_ACTIVITY_SPELLS,
        lambda data: {"days": ALL_DAYS},
    ),
    ScoreStream: (
        "warehouse",
        streams_sql.STREAM_SCORES,
        lambda data: {"days": WINDOW, "params": data.params()},
    ),
    UnexpectedReturnStream: (
        "lake",
        streams_sql.STREAM_UNEXPECTED_RETURNS,
        lambda data: {"days": WINDOW.following(28), "scores": data.scored()},
    ),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_and_a_replayed_one_change_nothing(
    spark, awkward, tmp_path, job
):
    table, sql, options = STREAMS[job]
    whole = getattr(awkward, table)
    inbox = tmp_path / "inbox"
    source = replace(whole, location=str(inbox), options={"maxFilesPerTrigger": "1"})
    rows = pq.read_table(whole.location)
    inbox.mkdir()

    def deliver(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), inbox / f"{part}.parquet"
        )

    def catch_up():
        return job(spark, source, str(tmp_path / "job"), **options(awkward)).catch_up()

    deliver(0)
    catch_up()
    deliver(1)
    with inject_failure(job, "write_batch", after_call=True), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        catch_up()
    deliver(2)
    catch_up()

    expected = run_sql(awkward.data_dir, sql)
    assert_same_table(catch_up().select(*expected.column_names).toArrow(), expected)


def test_a_late_row_joins_two_spells(spark, tmp_path):
    job = SpellStream(
        spark, LakeSource(str(tmp_path / "inbox")), str(tmp_path / "job"), days=ALL_DAYS
    )
    write_rows(
        tmp_path / "inbox" / "first.parquet",
        [make_lake_row("a", june(1)), make_lake_row("a", june(57))],
    )
    assert_same_rows(
        job.catch_up(),
        [
            ("a", "1", june(1), june(1), 1, True),
            ("a", "1", june(57), june(57), 1, False),
        ],
    )
    write_rows(tmp_path / "inbox" / "late.parquet", [make_lake_row("a", june(29))])
    assert_same_rows(job.catch_up(), [("a", "1", june(1), june(57), 3, False)])


def test_a_stream_does_not_resume_on_the_state_of_other_days(spark, tmp_path):
    job = SummaryStream(
        spark,
        make_lake_source(tmp_path, [make_lake_row("a", june(1))]),
        str(tmp_path / "job"),
        days=WINDOW,
    )
    job.catch_up()
    with pytest.raises(ValueError, match="folder of its own"):
        replace(job, days=WINDOW.widened(before=-1, after=1)).catch_up()


@pytest.mark.parametrize(
    "job",
    [job for job in STREAMS if job is not LatenessStream],
    ids=lambda job: job.__name__,
)
def test_a_stream_does_not_resume_on_the_state_of_another_population(
    spark, awkward, tmp_path, job
):
    table, _, options = STREAMS[job]
    (tmp_path / "inbox").mkdir()
    source = replace(getattr(awkward, table), location=str(tmp_path / "inbox"))
    begun = job(
        spark,
        source,
        str(tmp_path / "job"),
        population=Population(sample_ids=1),
        **options(awkward),
    )
    begun.start().awaitTermination()
    with pytest.raises(OtherSettings, match="population"):
        replace(begun, population=Population()).start()


def test_a_restart_under_new_parameters_equals_a_fresh_run(spark, awkward, tmp_path):
    lake = LakeSource(str(tmp_path / "inbox"))
    new_params = awkward.params(june(1))
    job = ScoreStream(
        spark, lake, str(tmp_path / "job"), days=WINDOW, params=awkward.params()
    )
    write_rows(tmp_path / "inbox" / "first.parquet", [make_lake_row("a", june(1))])
    job.catch_up()
    write_rows(tmp_path / "inbox" / "second.parquet", [make_lake_row("b", june(1))])
    for params in (new_params, awkward.params()):
        afresh = score_clients(spark, june(30), lake, params, ScoreOptions(dims=()))
        assert_same_rows(replace(job, params=params).catch_up(), afresh)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_small_batch_after_a_large_one_writes_and_shuffles_only_a_few_rows(
    spark, awkward, tmp_path, job
):
    def deliver(name: str, numbers: range, day: int) -> None:
        arrival = datetime(2024, 7, 1)
        rows = [
            {
                "delivery_id": n * 100 + day,
                "received_at": arrival,
                **make_lake_row(str(n), june(day)),
            }
            for n in numbers
        ]
        write_rows(tmp_path / "inbox" / f"{name}.parquet", rows, DELIVERY_SCHEMA)

    options = STREAMS[job][2](awkward)
    if job is UnexpectedReturnStream:
        scores = spark.range(5000).selectExpr(
            "string(id) AS client_id", "'1' AS sample_id", "0D AS prob_mau"
        )
        options = {"days": WINDOW, "scores": scores}
    stream = job(
        spark, DeliverySource(str(tmp_path / "inbox")), str(tmp_path / "job"), **options
    )
    deliver("large", range(1, 5000), 2)
    stream.catch_up()
    deliver("small", range(1), 2)
    query = stream.start()
    query.awaitTermination()
    written, shuffled = count_rows_written(spark, str(query.runId))
    assert 1 <= written <= 2 and shuffled < 30


@pytest.mark.parametrize("prob_mau", [0.05, 0.1])
def test_alerts_keep_the_first_scores_and_the_earliest_return(
    spark, tmp_path, prob_mau
):
    lake = LakeSource(str(tmp_path / "inbox"))
    days = WINDOW.following(28)
    for day, chance in ((40, prob_mau), (35, 0.01)):
        write_rows(
            tmp_path / "inbox" / f"{day}.parquet", [make_lake_row("a", june(day), "2")]
        )
        scores = create_small_dataframe(
            spark,
            [("a", "1", chance)],
            "client_id string, sample_id string, prob_mau double",
        )
        alerts = UnexpectedReturnStream(
            spark, lake, str(tmp_path / "job"), days=days, scores=scores
        ).catch_up()
        assert_same_rows(
            alerts, [("a", "1", prob_mau, june(day))] if prob_mau < 0.1 else []
        )


def test_client_days_are_filed_by_day_and_rows_without_one_are_set_aside(
    spark, tmp_path
):
    job = ClientDayStream(
        spark, LakeSource(str(tmp_path / "inbox")), str(tmp_path / "job")
    )
    undated = make_lake_row("b", "2024-06-01")
    write_rows(
        tmp_path / "inbox" / "rows.parquet",
        [make_lake_row("a", june(1)), make_lake_row("a", june(2)), undated],
    )
    job.catch_up()
    assert list_subdirectories(job.path("table")) == [
        "submission_date=2024-06-01",
        "submission_date=2024-06-02",
    ]
    assert_same_rows(job.quarantined(), [(*undated.values(), 0)])
