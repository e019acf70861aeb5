"""Streaming results are independent of batch size, restarts and mid-batch failures."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.queries import monitoring_sql, streams_sql
from riskloom.queries.scoring import load_saved_bundle
from riskloom.queries.streams import PAYMENTS, PREDICTIONS
from riskloom.schemas import PAYMENT_TOPIC
from riskloom.sources.topics import read_topic, stream_topic
from riskloom.streaming.analytics import (
    ActionTotals,
    HourlyStatistics,
    RiskiestPayments,
)
from riskloom.streaming.cards import CardSessions, CardVelocity, LiveVelocityScorer
from riskloom.streaming.events import UniqueEvents
from riskloom.streaming.job import running
from riskloom.streaming.matching import PredictionMatcher
from riskloom.streaming.scoring import ContinuousScorer, RequestParser, Scorer
from riskloom.streaming.sinks import BatchLog, MutableTable
from riskloom.streaming.tracking import BatchTracker
from tests.awkward_tables import CARD, START, make_event, make_message, write_messages
from tests.support import assert_same_rows, make_table, records, run_sql

JOBS = [
    (RequestParser, [PAYMENTS], streams_sql.PARSED_MESSAGES),
    (Scorer, [PAYMENTS], streams_sql.BACKLOG_DECISIONS),
    (LiveVelocityScorer, [PAYMENTS], streams_sql.LIVE_VELOCITY_DECISIONS),
    (UniqueEvents, [PAYMENTS], streams_sql.UNIQUE_EVENTS),
    (CardVelocity, [PAYMENTS], streams_sql.EVENT_VELOCITY),
    (CardSessions, [PAYMENTS], streams_sql.CARD_SESSIONS),
    (ActionTotals, [PREDICTIONS], streams_sql.ACTION_TOTALS),
    (HourlyStatistics, [PREDICTIONS], streams_sql.HOURLY_STATISTICS),
    (PredictionMatcher, [PAYMENTS, PREDICTIONS], streams_sql.MATCHED_PAYMENTS),
    (RiskiestPayments, [PREDICTIONS], monitoring_sql.RISKIEST_PREDICTIONS),
    (BatchTracker, ["inference_log"], monitoring_sql.TRACKED_BATCHES),
]


@pytest.fixture(scope="module")
def bundle(spark, awkward_dir):
    return load_saved_bundle(spark, awkward_dir)


def with_failure_after_second_batch(job_class: type) -> type:
    class FailingJob(job_class):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == 1:
                raise OSError("lost before the commit")

    return FailingJob


def write_overlapping_files(table_name: str, data_dir: str, output_dir: Path) -> None:
    """Split a table into three files that each span its full time range, like topic partitions."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    (output_dir / table_name).mkdir()
    for file_index in range(3):
        pq.write_table(
            table[file_index::3], output_dir / table_name / f"{file_index}.parquet"
        )


def offsets(job) -> list[int]:
    return sorted(row.msg_offset for row in job.result().select("msg_offset").collect())


@pytest.mark.parametrize(
    ("kind", "topics", "sql"), JOBS, ids=[kind.__name__ for kind, _, _ in JOBS]
)
def test_job_with_small_batches_matches_reference_sql_after_failure_and_restart(
    spark, data_dir, folder, kind, topics, sql
):
    for topic in topics:
        write_overlapping_files(topic, data_dir, Path(folder.path))
    archives = [folder / topic for topic in topics]
    batch_bytes = min(archive.size() for archive in archives) // 3 + 1
    model_args = (
        [load_saved_bundle(spark, data_dir)]
        if kind in (Scorer, LiveVelocityScorer)
        else []
    )

    with pytest.raises(Exception, match="lost before the commit"):
        with_failure_after_second_batch(kind)(folder, *model_args).catch_up(
            *archives, batch_bytes=batch_bytes
        )
    job = kind(folder, *model_args)
    job.catch_up(*archives, batch_bytes=batch_bytes)
    result_df = job.close() if kind is BatchTracker else job.result()

    expected = run_sql(sql, data_dir)
    assert "2" in (folder / "checkpoint" / "commits").children()
    assert_same_rows(records(result_df.select(*expected[0])), expected)


def test_late_event_merges_two_sessions_across_midnight(folder, tmp_path):
    midnight = 20_000 * 86_400
    for batch_id, times in enumerate([(-1900, 1700, 3501), (-100,)]):
        payloads = enumerate(
            (
                make_event(time, unix_time=midnight + time, amt=float(time))
                for time in times
            ),
            9 * batch_id,
        )
        write_messages(
            tmp_path / "topic" / f"{batch_id}.parquet",
            [make_message(*args) for args in payloads],
        )
        sessions_df = CardSessions(folder / "job").drain(stream_topic(folder / "topic"))
    assert sorted(sessions_df.collect()) == [
        (CARD, midnight - 1900, midnight + 1700, 3, 1700.0),
        (CARD, midnight + 3501, midnight + 3501, 1, 3501.0),
    ]


@pytest.mark.parametrize(
    ("kind", "table", "days"),
    [(CardVelocity, "velocities", 2), (CardSessions, "sessions", 1)],
)
def test_late_event_rewrites_only_its_card_bucket_and_is_reported(
    spark, folder, tmp_path, kind, table, days
):
    events = [
        make_event(n, cc_num=n % 20, unix_time=(20_000 + n // 20) * 86_400)
        for n in range(80)
    ]
    write_messages(
        tmp_path / "topic" / "0.parquet",
        [make_message(*args) for args in enumerate(events, 10)],
    )
    job = kind(folder / "job")
    job.catch_up(folder / "topic")
    write_messages(
        tmp_path / "topic" / "1.parquet",
        [make_message(0, make_event(99, cc_num=7, unix_time=20_000 * 86_400 + 5))],
    )
    job.catch_up(folder / "topic")

    rewritten_parts = getattr(job, table).parts_written(1)
    assert len(getattr(job, table).parts_written(0)) == 4 * job.card_buckets
    assert (
        len(rewritten_parts) == days
        and len({part % job.card_buckets for part in rewritten_parts}) == 1
    )
    assert [job.arrivals(batch_id)["batches_out_of_order"] for batch_id in (0, 1)] == [
        0,
        1,
    ]
    state_df = spark.read.format("statestore").load((job.folder / "checkpoint").path)
    assert (
        state_df.select("key.*").columns == ["event_id"]
        and "cc_num" not in state_df.schema.simpleString()
    )


def test_scorer_publishes_keyed_json_in_bounded_batches_and_stores_dead_letters(
    folder, tmp_path, bundle
):
    write_messages(
        tmp_path / "topic" / "0.parquet",
        [make_message(0, make_event(0)), make_message(1, "ping")],
    )
    write_messages(
        tmp_path / "topic" / "1.parquet",
        [make_message(2, make_event(2, amt="much")), make_message(3, make_event(3))],
    )
    forwarded_batches = []
    scorer = Scorer(
        folder / "job", bundle, forward=lambda df: forwarded_batches.append(records(df))
    )
    scorer.drain(stream_topic(folder / "topic", batch_bytes=1))

    assert [len(batch) for batch in forwarded_batches] == [1, 1]
    for message in records(read_topic(scorer.predictions.location)):
        payload = json.loads(message["payload"])
        assert list(payload) == [
            "event_id",
            "cc_num",
            "original_data",
            "prediction",
            "processed_at",
            "batch_id",
        ]
        assert message["msg_key"] == payload["cc_num"] == str(CARD)
    dead_letters = dict(
        scorer.dead_letters.read().select("parse_status", "payload").collect()
    )
    assert dead_letters == {
        "malformed": "ping",
        "bad_field": json.dumps(make_event(2, amt="much")),
    }
    assert (folder / "job" / "messages_of_last_run.json").read_json() == {
        "ok": 2,
        "malformed": 1,
        "bad_field": 1,
    }


def test_continuous_scorer_starts_from_committed_offset_polls_resumes_and_resets(
    spark, folder, tmp_path, bundle
):
    def publish(*msg_offsets: int) -> None:
        staging_path = tmp_path / "topic" / "_arriving"
        write_messages(
            staging_path,
            [make_message(offset, make_event(offset)) for offset in msg_offsets],
        )
        staging_path.rename(staging_path.with_name(f"{msg_offsets[0]}.parquet"))

    def open_scorer(offset_reset: str | None = None) -> ContinuousScorer:
        return ContinuousScorer.open(
            folder / "store",
            bundle,
            "risk",
            read_topic(topic),
            commits_df,
            offset_reset,
        )

    topic = folder / "topic"
    schema = "group_name string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp_ntz"
    commits_df = make_table(spark, [("risk", PAYMENT_TOPIC, 0, 2, START)], schema)
    publish(1, 2, 3)
    initial_scorer = open_scorer()
    with running(initial_scorer.start(stream_topic(topic), poll_seconds=0.05)) as query:
        query.processAllAvailable()
        publish(4)
        # Wait twice: the first call may return after a poll that listed the topic just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    assert offsets(initial_scorer) == [2, 3, 4]

    publish(5)
    resumed_scorer = open_scorer()
    resumed_scorer.drain(stream_topic(topic))
    assert offsets(resumed_scorer) == [2, 3, 4, 5]
    assert sorted(
        row.next_offset for row in resumed_scorer.commits.read().collect()
    ) == [4, 5, 6]

    for offset_reset, expected in (("earliest", [1, 2, 3, 4, 5]), ("latest", [])):
        restarted_scorer = open_scorer(offset_reset)
        restarted_scorer.drain(stream_topic(topic))
        assert offsets(restarted_scorer) == expected


def test_batch_log_keeps_committed_batch_and_overwrites_uncommitted_batch(
    spark, folder
):
    log = BatchLog(folder / "log", "id bigint")
    files = log.append(spark.range(3), 0).inputFiles()
    assert log.append(spark.range(3), 0).inputFiles() == files

    Path(log.location.path, "batch=0", "_SUCCESS").unlink()
    log.append(spark.range(4), 0)
    assert log.read().count() == 4


def test_mutable_table_retains_two_versions_and_replayed_batch_reads_previous_version(
    spark, folder
):
    table = MutableTable(folder / "table", "value int, part int")
    table.replace([0, 1], make_table(spark, [(0, 0), (7, 1)], table.schema), 0)
    for batch_id in (1, 2, 3, 3):
        table.replace(
            [0],
            table.read_before(batch_id, [0]).selectExpr("value + 1 AS value", "part"),
            batch_id,
        )

    assert sorted(row.value for row in table.read().collect()) == [3, 7]
    assert len(table.location.glob("batch=*/part=*")) == 3
    assert (table.location / "_index").children() == ["2", "3"]
