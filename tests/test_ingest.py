"""Tests for the ingest job across stops, failures and restarts."""

import logging
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orbitrail.operators.envelopes import (
    MESSAGE_ORDER,
    messages_to_feed,
    flatten_messages,
)
from orbitrail.operators.speed import with_batch_speed
from orbitrail.schemas import MESSAGES
from orbitrail.session import setting
from orbitrail.sources import topic
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.topic import FolderTopic, StartPosition
from orbitrail.streaming.batches import Progress
from orbitrail.streaming.drills import (
    Fault,
    FaultyTable,
    ingest_with_fault_injection,
    stream_restart_resume,
)
from orbitrail.streaming.ingest import (
    create_outputs,
    polls_to_daily_stats,
    start_ingest,
    write_positions,
)
from orbitrail.streaming.jobs import LiveJob
from orbitrail.streaming.replay import Replay
from tests.comparison import assert_same_rows, run_named_sql
from tests.rows import (
    DAY,
    NEW_YEAR,
    read_parquet_bytes,
    envelope,
    fix,
    make_df,
    corrupt_files,
    make_message,
    collect_sorted_rows,
)


def make_position_message(
    message_id, arrival_offset_s, event_offsets_s, name="ALPHA", **message_fields
):
    """Build a message with positions for satellite 1 at the given offsets, in seconds, from NEW_YEAR."""
    fixes = [
        fix(
            1,
            None if offset is None else NEW_YEAR + offset,
            0.0,
            (offset or 0) ** 2 % 90,
            satname=name,
        )
        for offset in event_offsets_s
    ]
    return make_message(
        message_id, NEW_YEAR + arrival_offset_s, envelope(fixes), **message_fields
    )


def make_edge_case_messages():
    """Build one window of messages with a duplicate, null timestamps, null satellite IDs and a null payload."""
    null_satid_envelope = envelope([fix(None, NEW_YEAR), fix(None, NEW_YEAR + 1, 1.0)])
    return [
        *[make_position_message(1, 0, [None, 0, 1, 2])] * 2,
        make_message(2, NEW_YEAR, null_satid_envelope),
        make_message(3, NEW_YEAR, None),
    ]


def finish_query(query, ends):
    query.awaitTermination()
    if ends:
        query.end_input()


class FailingArchive(HourlyArchive):
    def append(self, df):
        super().append(df.where("position_index < 3"))
        raise OSError("made-up failure halfway through a write")


class IngestHarness:
    """Run ingest from a topic within one directory. Each run starts only from the state persisted there."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.archive, self.positions = create_outputs(spark, f"{folder}/outputs")

    def publish(self, *messages):
        self.topic.publish(make_df(self.spark, MESSAGES, list(messages)))

    def run(
        self,
        start_position=StartPosition.EARLIEST,
        archive=None,
        checkpoint="checkpoint",
        ends=True,
    ):
        default_archive, positions = create_outputs(
            self.spark, f"{self.folder}/outputs"
        )
        checkpoint_config = Progress(f"{self.folder}/{checkpoint}", trigger_s=None)
        finish_query(
            start_ingest(
                self.topic,
                archive or default_archive,
                positions,
                checkpoint_config,
                start_position,
            ),
            ends,
        )

    def run_live_statistics(self, ends=True):
        checkpoint_config = Progress(f"{self.folder}/live-checkpoint", trigger_s=None)
        feed_df = messages_to_feed(
            self.topic.stream(StartPosition.EARLIEST, checkpoint_config.checkpoint)
        )
        finish_query(
            LiveJob.DAILY_STATS.start(
                feed_df, f"{self.folder}/live", checkpoint_config
            ),
            ends,
        )

    def outputs(self):
        return (
            self.archive.read(),
            self.positions.read(),
            LiveJob.DAILY_STATS.read(self.spark, f"{self.folder}/live"),
        )

    def archived_seconds(self):
        return [
            timestamp and timestamp - NEW_YEAR
            for (timestamp,) in collect_sorted_rows(self.archive.read(), "timestamp")
        ]


@pytest.fixture
def job(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_computes_speed_within_each_batch_and_upserts_latest_rows(job):
    job.publish(
        make_position_message(1, 0, [0, 1]),
        make_position_message(2, 29.9, [2]),
        make_position_message(3, 30, [3]),
        make_position_message(4, 60, [0, 1], name="RESENT"),
    )
    job.run()
    assert job.archived_seconds() == [0, 0, 1, 1, 2, 3]
    assert collect_sorted_rows(job.positions.read(), "timestamp", "satname") == [
        (NEW_YEAR + 1, "RESENT"),
        (NEW_YEAR + 2, "ALPHA"),
    ]


def test_writes_nothing_without_positions_or_new_messages(job):
    job.publish(
        make_message(1, NEW_YEAR, None), make_message(2, NEW_YEAR, {"positions": []})
    )
    job.run()
    assert not (job.folder / "outputs").exists()

    job.publish(make_position_message(3, 0, [0, 1]))
    job.run()
    output_files = read_parquet_bytes(job.folder / "outputs")
    job.run()
    assert output_files and read_parquet_bytes(job.folder / "outputs") == output_files


@pytest.mark.usefixtures("always_sliced")
def test_unskewed_load_is_scanned_once_for_sizing_and_once_for_both_sinks(spark, job):
    uniform_messages = [
        make_position_message(index, 30 * index, [index, index + 1])
        for index in range(10, 500)
    ]
    decoded_df = flatten_messages(
        make_df(
            spark, MESSAGES, [*make_edge_case_messages(), *uniform_messages]
        ).coalesce(1)
    )
    columns = ["satid", "timestamp", "speed_km_s"]
    expected = collect_sorted_rows(
        with_batch_speed(decoded_df, MESSAGE_ORDER), *columns
    )
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    write_positions(
        decoded_df.where(count_row.asNondeterministic()()),
        job.archive,
        job.positions,
        "load",
        False,
    )
    assert rows_read.value == 2 * len(expected)
    assert collect_sorted_rows(job.archive.read(), *columns) == expected


def test_retry_completes_partial_archive_write_without_duplicates(job):
    job.publish(
        make_position_message(1, 0, [None, -DAY, 0, 0, 1, None]),
        make_message(2, NEW_YEAR + 60, None),
    )
    with pytest.raises(StreamingQueryException, match="halfway"):
        job.run(archive=FailingArchive(job.spark, job.archive.path))
    assert job.archived_seconds() == [None, -DAY, 0]
    job.run()
    assert job.archived_seconds() == [None, None, -DAY, 0, 0, 1]
    assert collect_sorted_rows(job.positions.read(), "timestamp") == [
        (NEW_YEAR,),
        (NEW_YEAR + 1,),
    ]


def test_interrupted_final_flush_completes_before_new_messages(job):
    job.publish(make_position_message(1, 0, range(5)))
    with pytest.raises(OSError, match="halfway"):
        job.run(archive=FailingArchive(job.spark, job.archive.path))
    job.publish(make_position_message(2, 90, [7]))
    job.run()
    assert job.archived_seconds() == [0, 1, 2, 3, 4, 7]


def test_batch_boundaries_and_restarts_within_window_do_not_change_outputs(
    spark, tmp_path
):
    # Message 2 has earlier event times than message 1. One partition advances before message 5 arrives.
    deliveries = [
        [make_position_message(1, 1, [10, 11])],
        [make_position_message(2, 20, [5, 6])],
        [
            make_position_message(3, 25, [12]),
            make_position_message(4, 100, [20, 21], topic_partition=1),
        ],
        [make_position_message(5, 29, [8])],
    ]
    restarted_job = IngestHarness(spark, tmp_path / "cut")
    single_run_job = IngestHarness(spark, tmp_path / "uncut")
    for job, runs in (
        (restarted_job, deliveries),
        (single_run_job, [sum(deliveries, [])]),
    ):
        for messages in runs:
            job.publish(*messages)
            job.run(ends=messages is runs[-1])
            job.run_live_statistics(ends=messages is runs[-1])
    assert collect_sorted_rows(restarted_job.positions.read(), "timestamp") == [
        (NEW_YEAR + offset,) for offset in (6, 8, 10, 11, 12, 21)
    ]
    for actual_df, expected_df in zip(
        restarted_job.outputs(), single_run_job.outputs()
    ):
        assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_window_closes_when_topic_is_idle(job):
    job.publish(make_position_message(1, 1, [0, 1]))
    checkpoint_config = Progress(f"{job.folder}/checkpoint", trigger_s=1, quiet_s=1)
    query = start_ingest(
        job.topic, job.archive, job.positions, checkpoint_config, StartPosition.EARLIEST
    )
    deadline = time.monotonic() + 120
    while not job.positions.exists() and time.monotonic() < deadline:
        time.sleep(0.2)
    query.stop()
    assert job.archived_seconds() == [0, 1]
    job.run()
    assert job.archived_seconds() == [0, 1]


def test_backlog_is_processed_in_bounded_batches_with_same_result(
    spark, awkward_capture, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, logger="orbitrail")
    monkeypatch.setattr(topic, "MESSAGES_PER_FILE", 80)
    stats_df = polls_to_daily_stats(spark, awkward_capture, partition_bytes=1)
    assert caplog.text.count("is written") > 3
    assert_same_rows(
        stats_df.toArrow(), run_named_sql("polls_to_daily_stats", awkward_capture)
    )


def test_runs_are_distinguished_despite_limited_progress_history(
    spark, awkward_capture, monkeypatch
):
    monkeypatch.setattr("orbitrail.streaming.replay.ROWS_PER_PARTITION", 12)
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"):
        runs_df = stream_restart_resume(spark, awkward_capture)
    assert_same_rows(
        runs_df.toArrow(), run_named_sql("stream_restart_resume", awkward_capture)
    )


def test_new_checkpoint_is_not_treated_as_retry(job):
    job.publish(make_position_message(1, 0, [0]))
    job.run()
    job.run(checkpoint="another")
    assert job.archived_seconds() == [0, 0]


def test_latest_skips_backlog_without_reading_it_on_first_start_only(job):
    job.publish(make_position_message(1, 0, [0]))
    corrupt_files(read_parquet_bytes(job.topic.path))
    job.run(StartPosition.LATEST)
    job.publish(make_position_message(2, -DAY, [-DAY]))
    job.run(StartPosition.LATEST)
    job.publish(make_position_message(3, 2, [5]))
    job.run(StartPosition.EARLIEST)
    assert job.archived_seconds() == [-DAY, 5]


@pytest.mark.parametrize(
    "closed_by",
    [[], [make_message(9, NEW_YEAR + 60, None)]],
    ids=["end of input", "later message"],
)
def test_load_committed_to_both_sinks_is_not_rewritten(spark, job, closed_by):
    job.publish(*make_edge_case_messages(), *closed_by)
    job.run()

    replay = Replay.by_arrival(job.topic.read(), cuts=[])
    archive = HourlyArchive(spark, f"{replay.workspace}/archive")
    positions = FaultyTable(spark, f"{replay.workspace}/positions", list(Fault))
    assert ingest_with_fault_injection(replay, archive, positions) == list(Fault)
    assert positions.revision() == 1
    assert_same_rows(archive.read().toArrow(), job.archive.read().toArrow())
    assert_same_rows(positions.read().toArrow(), job.positions.read().toArrow())


def test_fault_injection_reports_each_injected_fault(spark):
    replay = Replay.by_arrival(
        make_df(spark, MESSAGES, [make_position_message(1, 0, [0, 1])])
    )
    archive = HourlyArchive(spark, f"{replay.workspace}/archive")
    positions = FaultyTable(spark, f"{replay.workspace}/positions", list(Fault))
    assert ingest_with_fault_injection(replay, archive, positions) == [
        Fault.BETWEEN_WRITES,
        Fault.AFTER_WRITES,
    ]
    assert (archive.read().count(), positions.read().count()) == (2, 1)
