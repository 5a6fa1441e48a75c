"""Streaming ingestion of raw messages into the archive and the serving table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.operators.envelopes import (
    MESSAGE_ORDER,
    select_positions,
    unpack_messages,
)
from orbitrail.operators.figures import is_servable
from orbitrail.operators.speed import estimate_batch_sizes, with_batch_speed
from orbitrail.plans.intake.publish import publish_polls
from orbitrail.plans.serving.tables import copy_served_positions, ensure_table
from orbitrail.plans.statistics.daily import update_daily_stats
from orbitrail.schemas import DAILY_STATS, POSITIONS
from orbitrail.sources.archive import HourlyArchive, with_partition_columns
from orbitrail.sources.capture import read_table
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.sources.topic import PARTITION_BYTES, FolderTopic, StartPosition, Topic
from orbitrail.sources.workspace import cached, new_workspace
from orbitrail.streaming.batches import Progress
from orbitrail.streaming.lost_offsets import LOST_RANGES, OffsetGapMonitor
from orbitrail.streaming.replay import Replay
from orbitrail.streaming.windows import WindowedQuery

log = logging.getLogger(__name__)


def start_ingest(
    topic: Topic,
    archive: HourlyArchive,
    serving_table: ServingTable | None,
    config: Progress,
    start_position: StartPosition = StartPosition.LATEST,
    lost_ranges: CommitFolder | None = None,
) -> WindowedQuery:
    """Decode the topic, compute speeds, archive every position and upsert those that have a speed.

    The archive is written first, so the serving table can always be rebuilt from it. A batch retried after a
    failure archives only the missing rows, and is skipped if it was already applied to the serving table.
    Positions are written once their 30-second arrival window closes, so neither output depends on triggers,
    rate limits or restarts. When no more messages are expected, call ``end_input`` to flush the last window.

    Args:
        serving_table: table to upsert positions into; ``None`` writes only the archive.
        start_position: where to start reading when no checkpoint exists.
        lost_ranges: optional sink for offset ranges missing from the topic.
    """
    gap_monitor = OffsetGapMonitor(lost_ranges, config) if lost_ranges else None

    def write_windows(unpacked_df: DataFrame, load_id: str, may_be_retry: bool) -> None:
        write_positions(
            select_positions(unpacked_df), archive, serving_table, load_id, may_be_retry
        )

    def check_offsets(unpacked_df: DataFrame, load_id: str) -> None:
        gap_monitor.check(
            unpacked_df.where(F.zeroifnull("position_index") == 0), load_id
        )

    unpacked_df = unpack_messages(topic.stream(start_position, config.checkpoint))
    return WindowedQuery(
        unpacked_df,
        write_windows,
        config,
        on_arrival=check_offsets if gap_monitor else None,
    )


def write_positions(
    decoded_df: DataFrame,
    archive: HourlyArchive,
    serving_table: ServingTable | None,
    load_id: str,
    may_be_retry: bool,
) -> None:
    """Compute speeds for a batch of positions and write it to both sinks. Empty batches are skipped."""
    # The serving table is written last, so any load applied to it is already in the archive.
    if may_be_retry and serving_table and serving_table.has_applied(load_id):
        log.info("load %s is in both outputs already", load_id)
        return
    batch_sizes = estimate_batch_sizes(decoded_df)
    if not batch_sizes.total:
        log.info("load %s has no positions; nothing was written", load_id)
        return
    with cached(with_batch_speed(decoded_df, MESSAGE_ORDER, batch_sizes)) as speeds_df:
        output_df = with_partition_columns(speeds_df).withColumn(
            "load_id", F.lit(load_id)
        )
        archive.append(
            archive.missing_from_load(output_df, load_id) if may_be_retry else output_df
        )
        if serving_table:
            serving_table.upsert(get_latest_servable_rows(output_df), load_id)
    log.info("load %s is written", load_id)


def get_latest_servable_rows(df: DataFrame) -> DataFrame:
    """Return, for each key, the row from the latest 30-second batch in which it has a speed."""
    return (
        df.where(is_servable())
        .groupBy(*POSITIONS.key)
        .agg(F.max_by(F.struct(*POSITIONS.schema.names), "batch_start").alias("latest"))
        .select("latest.*")
    )


def create_outputs(
    spark: SparkSession, workspace: str
) -> tuple[HourlyArchive, ParquetTable]:
    """Return the archive and serving table for a workspace. Both are empty in a new workspace."""
    return HourlyArchive(spark, f"{workspace}/archive"), ParquetTable(
        spark, f"{workspace}/positions", POSITIONS
    )


def stream_ingest_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through ingest into a copy of the serving table and return its contents."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "topic_messages"))
    archive = HourlyArchive(spark, f"{replay.workspace}/archive")
    serving_table = copy_served_positions(spark, data_dir)
    replay.play(
        start_ingest(
            replay.topic(),
            archive,
            serving_table,
            replay.progress,
            StartPosition.EARLIEST,
        )
    )
    return serving_table.read()


def stream_ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through ingest into an empty archive and return its contents."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "topic_messages"))
    archive, serving_table = create_outputs(spark, replay.workspace)
    replay.play(
        start_ingest(
            replay.topic(),
            archive,
            serving_table,
            replay.progress,
            StartPosition.EARLIEST,
        )
    )
    return archive.read()


def stream_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a topic with data loss and return the missing offset ranges."""
    replay = Replay.by_offset(read_table(spark, data_dir, "topic_messages"))
    archive = HourlyArchive(spark, f"{replay.workspace}/archive")
    lost_ranges = CommitFolder(spark, f"{replay.workspace}/lost_ranges")
    replay.play(
        start_ingest(
            replay.topic(),
            archive,
            None,
            replay.progress,
            StartPosition.EARLIEST,
            lost_ranges,
        )
    )
    return lost_ranges.read(LOST_RANGES)


def polls_to_daily_stats(
    spark: SparkSession, data_dir: str, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Run the pipeline end to end: create the tables, publish the poll log, ingest it and compute daily statistics.

    Each micro-batch reads about ``partition_bytes`` from the topic per shuffle partition.
    """
    workspace = new_workspace(spark, "end-to-end")
    archive, serving_table = create_outputs(spark, workspace)
    stats_table = ParquetTable(spark, f"{workspace}/daily_stats", DAILY_STATS)
    ensure_table(serving_table)
    ensure_table(stats_table)

    topic = FolderTopic(spark, f"{workspace}/topic", partition_bytes)
    publish_polls(read_table(spark, data_dir, "poll_log"), topic)
    available_now_config = Progress(f"{workspace}/checkpoint", trigger_s=None)
    query = start_ingest(
        topic, archive, serving_table, available_now_config, StartPosition.EARLIEST
    )
    query.awaitTermination()
    query.end_input()

    update_daily_stats(archive.read(), stats_table)
    return stats_table.read()
