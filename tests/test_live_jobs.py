"""Test that streaming jobs are independent of batch boundaries, recover from crashes and evict expired state."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orbitrail.functions.utc import utc_datetime
from orbitrail.operators.envelopes import messages_to_feed
from orbitrail.schemas import DAILY_STATS, FEED, MESSAGES
from orbitrail.session import setting
from orbitrail.sources.capture import read_table
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.topic import StartPosition
from orbitrail.sources.workspace import new_workspace
from orbitrail.streaming.alerts import RECENT_POINTS
from orbitrail.streaming.batches import BatchStateStore
from orbitrail.streaming.ingest import create_outputs, start_ingest
from orbitrail.streaming.jobs import LiveJob
from orbitrail.streaming.live_statistics import count_late_rows
from orbitrail.streaming.lost_offsets import LOST_RANGES
from orbitrail.streaming.replay import Replay, compute_arrival_boundaries
from tests.awkward import LIVE_MIDNIGHT
from tests.comparison import assert_same_rows, run_named_sql
from tests.rows import (
    DAY,
    NEW_YEAR,
    envelope,
    fix,
    make_df,
    make_message,
    moment,
    collect_sorted_rows,
)
from tests.together import run_selected_cases

# These boundaries fall in the densest part of the edge-case capture, within and between windows of interdependent rows.
DELIVERY_BOUNDARIES = [
    LIVE_MIDNIGHT - 390,
    LIVE_MIDNIGHT - 4,
    LIVE_MIDNIGHT,
    LIVE_MIDNIGHT + 30,
    LIVE_MIDNIGHT + 600,
]
CRASHING_BATCH = 2

# Each job is keyed by the name of the reference SQL query that defines its expected output.
JOBS = {
    "stream_daily_stats": LiveJob.DAILY_STATS,
    "stream_deduplicate_positions": LiveJob.DEDUPLICATION,
    "stream_latest_position": LiveJob.LATEST_POSITIONS,
    "stream_orbit_alerts": LiveJob.ORBIT_ALERTS,
    "stream_proximity_alerts": LiveJob.PROXIMITY_ALERTS,
    "stream_silence_alerts": LiveJob.SILENCE_ALERTS,
    "stream_stateful_speed": LiveJob.SPEEDS,
    "stream_window_stats": LiveJob.WINDOW_STATS,
}


def start(job, replay, stats_table=None):
    return job.start(
        replay.stream(), f"{replay.workspace}/output", replay.progress, stats_table
    )


def read_job_output(job, replay):
    return job.read(replay.spark, f"{replay.workspace}/output")


def inject_crash_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make every query fail once, after it has written all outputs and state of one batch."""
    crashed_query_ids = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if batch_id == CRASHING_BATCH and query_id not in crashed_query_ids:
                crashed_query_ids.add(query_id)
                raise OSError("made-up crash")

        return original_foreach_batch(writer, process_and_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)


def replay_with_restart(replay, start_job):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay.play(start_job())
    replay.play(start_job())


@pytest.fixture(scope="module")
def results_after_a_crash(request, spark, awkward_capture):
    messages_df, feed_df, stats_df = (
        read_table(spark, awkward_capture, table)
        for table in ("topic_messages", "position_feed", "served_daily_stats")
    )
    stats_table = ParquetTable.holding(
        stats_df, new_workspace(spark, "statistics"), DAILY_STATS
    )

    def run_ingest(replay):
        archive, _ = create_outputs(spark, replay.workspace)
        lost_offsets_sink = CommitFolder(spark, f"{replay.workspace}/lost")
        replay_with_restart(
            replay,
            lambda: start_ingest(
                replay.topic(),
                archive,
                None,
                replay.progress,
                StartPosition.EARLIEST,
                lost_offsets_sink,
            ),
        )
        return {
            "stream_ingest_archive": archive.read(),
            "stream_lost_offsets": lost_offsets_sink.read(LOST_RANGES),
        }

    def run_case(name):
        if name == "stream_lost_offsets":
            return run_ingest(
                Replay(
                    messages_df.withColumn(
                        "delivery", F.floor(F.col("msg_offset") / 900)
                    )
                )
            )[name]
        if name == "stream_ingest_archive":
            return run_ingest(Replay.by_arrival(messages_df, DELIVERY_BOUNDARIES))[name]
        replay = Replay.by_arrival(
            messages_to_feed(messages_df) if name == "stream_daily_stats" else feed_df,
            DELIVERY_BOUNDARIES,
        )
        replay_with_restart(replay, lambda: start(JOBS[name], replay, stats_table))
        return read_job_output(JOBS[name], replay).drop("position_index")

    with pytest.MonkeyPatch.context() as monkeypatch:
        inject_crash_before_commit(monkeypatch)
        return run_selected_cases(request, run_case)


def make_feed_replay(spark, *deliveries):
    """Build a feed replay from deliveries of (satid, event time, arrival time), with times in seconds from NEW_YEAR."""
    rows = [
        (delivery_id, *row)
        for delivery_id, delivery in enumerate(deliveries)
        for row in delivery
    ]
    fixes = [
        fix(
            satid,
            NEW_YEAR + event_offset_s,
            fix_id=fix_id,
            arrived_at=moment(NEW_YEAR + arrival_offset_s),
            delivery=delivery_id,
        )
        for fix_id, (delivery_id, satid, event_offset_s, arrival_offset_s) in enumerate(
            rows
        )
    ]
    return Replay(make_df(spark, FEED.toNullable().add("delivery", "integer"), fixes))


@pytest.mark.parametrize(
    "name", [*JOBS, "stream_ingest_archive", "stream_lost_offsets"]
)
def test_batch_boundaries_and_crash_do_not_change_results(
    results_after_a_crash, awkward_capture, name
):
    assert_same_rows(
        results_after_a_crash[name].result().toArrow(),
        run_named_sql(name, awkward_capture),
    )


@pytest.mark.parametrize(
    ("job", "keys_per_row"), [(LiveJob.DEDUPLICATION, 1), (LiveJob.WINDOW_STATS, 2)]
)
def test_state_is_evicted_after_watermark_passes(spark, job, keys_per_row):
    initial_rows = [(satid, 0, 0) for satid in range(50)]
    replay = make_feed_replay(spark, initial_rows, [(1, DAY, DAY)], [(1, DAY, DAY + 1)])
    query = start(job, replay)
    replay.play(query)
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert (state_row_counts[0], state_row_counts[-1]) == (
        len(initial_rows) * keys_per_row,
        keys_per_row,
    )


def test_future_timestamp_does_not_make_other_rows_late_and_late_rows_are_quarantined(
    spark,
):
    replay = make_feed_replay(
        spark,
        [(1, DAY, 0)],
        [(2, 0, 1)],
        [(3, 0, 600), (2, 0, 600), (4, 0, 601), (None, 601, 601)],
    )
    replay.play(start(LiveJob.DEDUPLICATION, replay))
    quarantined_df = CommitFolder(spark, f"{replay.workspace}/output/set_aside").read(
        FEED
    )
    assert collect_sorted_rows(
        read_job_output(LiveJob.DEDUPLICATION, replay), "satid", "fix_id"
    ) == [(1, 0), (2, 1), (3, 2)]
    assert collect_sorted_rows(quarantined_df, "satid") == [(None,), (4,)]


def test_deduplication_emits_key_once_when_earlier_arrival_is_in_later_batch(spark):
    replay = make_feed_replay(spark, [(1, 0, 9), (1, 0, 8)], [(1, 0, 3)])
    replay.play(start(LiveJob.DEDUPLICATION, replay))
    assert collect_sorted_rows(
        read_job_output(LiveJob.DEDUPLICATION, replay), "satid", "fix_id"
    ) == [(1, 1)]


def test_late_rows_are_counted_across_batches_and_restarts(spark):
    replay = make_feed_replay(
        spark,
        *(
            [(1, 0, 601 + batch)] * batch + [(2, 601, 601 + batch)]
            for batch in range(1, 5)
        ),
    )
    with setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "2"):
        replay.play_with_restart(lambda: start(LiveJob.WINDOW_STATS, replay))
    assert (
        count_late_rows(CommitFolder(spark, f"{replay.workspace}/output/late_counts"))
        == 1 + 2 + 3 + 4
    )


def test_large_message_preserves_position_order_with_extreme_message_id(spark):
    steps_by_message_id = {2**63 - 2: range(5000), 2**63 - 1: range(5000, 5010)}
    messages = [
        make_message(
            message_id,
            NEW_YEAR,
            envelope([fix(1, NEW_YEAR + step, 0.0, step / 100) for step in steps]),
        )
        for message_id, steps in steps_by_message_id.items()
    ]
    replay = Replay.by_arrival(messages_to_feed(make_df(spark, MESSAGES, messages)))
    replay.play(start(LiveJob.SPEEDS, replay))
    speeds_df = read_job_output(LiveJob.SPEEDS, replay)
    assert speeds_df.select("fix_id", "position_index").distinct().count() == 5010
    assert collect_sorted_rows(speeds_df.where("speed_km_s IS NULL"), "timestamp") == [
        (NEW_YEAR,)
    ]


def test_orbit_alerts_use_updated_daily_stats(spark, tmp_path):
    def make_daily_stats(day, min_altitude):
        row = {
            "satid": 1,
            "day": date(2024, 12, day),
            "min_altitude": min_altitude,
            "max_altitude": 410.0,
        }
        return make_df(spark, DAILY_STATS.schema, [row])

    stats_table = ParquetTable.holding(
        make_daily_stats(30, 405.0), str(tmp_path), DAILY_STATS
    )
    replay = make_feed_replay(spark, [(1, 0, 0)], [(1, 1, 1)])
    replay.release(through=0)
    query = start(
        LiveJob.ORBIT_ALERTS, replay, ParquetTable(spark, str(tmp_path), DAILY_STATS)
    )
    query.processAllAvailable()
    stats_table.upsert(make_daily_stats(31, 401.0))
    replay.play(query)
    assert collect_sorted_rows(
        read_job_output(LiveJob.ORBIT_ALERTS, replay), "breaches", "max_excess_m"
    ) == [(1, 5000)]


def test_proximity_state_evicts_positions_that_can_no_longer_match(spark):
    replay = make_feed_replay(
        spark, [(1, 0, 0), (1, 1, 0)], [(2, 0, 600)], [(3, 601, 601)]
    )
    replay.play(start(LiveJob.PROXIMITY_ALERTS, replay))
    alerts_df = read_job_output(LiveJob.PROXIMITY_ALERTS, replay)
    state_df = BatchStateStore(
        spark, replay.progress, "recent_points", RECENT_POINTS
    ).before("next")
    assert collect_sorted_rows(alerts_df, "satid_a", "satid_b", "detected_at") == [
        (1, 2, moment(NEW_YEAR + 600))
    ]
    assert collect_sorted_rows(state_df, "satid", "timestamp") == [
        (1, NEW_YEAR + 1),
        (3, NEW_YEAR + 601),
    ]


def test_silence_alert_opens_during_gap_ignores_late_row_and_closes_after_restart(
    spark,
):
    replay = make_feed_replay(
        spark, [(1, 0, 0), (None, 0, 300)], [(1, 0, -5), (None, 0, 301)], [(1, 0, 400)]
    )
    snapshots = []
    for delivery in range(3):
        replay.play(start(LiveJob.SILENCE_ALERTS, replay), through=delivery)
        snapshots.append(
            collect_sorted_rows(
                read_job_output(LiveJob.SILENCE_ALERTS, replay),
                "last_heard_at",
                "resumed_at",
            )
        )
    assert snapshots == [
        [],
        [(moment(NEW_YEAR), None)],
        [(moment(NEW_YEAR), moment(NEW_YEAR + 400))],
    ]


@pytest.mark.parametrize(
    ("rows", "deliveries"), [(0, 1), (1000, 3), (4000, 5), (240_000, 300)]
)
def test_delivery_count_scales_with_table_size_without_limit(
    spark, monkeypatch, rows, deliveries
):
    monkeypatch.setattr("orbitrail.streaming.replay.ROWS_PER_PARTITION", 100)
    boundaries = compute_arrival_boundaries(
        spark.range(rows).select(
            utc_datetime(NEW_YEAR + F.col("id") % 9973).alias("arrived_at")
        )
    )
    assert len(set(boundaries)) + 1 == deliveries


def test_outlier_arrival_time_does_not_skew_delivery_boundaries(spark):
    arrival_seconds = F.when(F.col("id") == 0, 0).otherwise(NEW_YEAR + F.col("id"))
    boundaries = compute_arrival_boundaries(
        spark.range(9000).select(utc_datetime(arrival_seconds).alias("arrived_at"))
    )
    assert boundaries == pytest.approx([NEW_YEAR + 3000, NEW_YEAR + 6000], abs=120)
