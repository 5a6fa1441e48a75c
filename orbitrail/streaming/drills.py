"""Recovery drills that replay a recorded topic through ingest with restarts, injected faults or a late start.

They verify, on real data and the cluster's own file system, that no rows are lost or duplicated.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from enum import StrEnum
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import BATCH_S, epoch_seconds, utc_date
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.schemas import POSITIONS
from orbitrail.sources.archive import ARCHIVE_WITH_PROVENANCE, HourlyArchive
from orbitrail.sources.capture import read_table
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.topic import StartPosition
from orbitrail.streaming.ingest import create_outputs, start_ingest
from orbitrail.streaming.replay import Replay, compute_arrival_boundaries

log = logging.getLogger(__name__)


class Fault(StrEnum):
    """A point in batch processing where a failure can be injected."""

    BETWEEN_WRITES = "drill failure between the archive write and the serving write"
    AFTER_WRITES = "drill failure after both writes, before progress is recorded"


class FaultyTable(ParquetTable):
    """A positions table that injects the given faults in order, one per upsert."""

    def __init__(self, spark: SparkSession, path: str, faults: Sequence[Fault]):
        super().__init__(spark, path, POSITIONS)
        self._faults = iter(faults)

    def upsert(self, df: DataFrame, label: str = "upsert") -> DataFrame:
        fault = next(self._faults, None)
        if fault is Fault.BETWEEN_WRITES:
            raise RuntimeError(fault.value)
        upserted_df = super().upsert(df, label)
        if fault is Fault.AFTER_WRITES:
            raise RuntimeError(fault.value)
        return upserted_df


def ingest_with_fault_injection(
    replay: Replay, archive: HourlyArchive, serving_table: FaultyTable
) -> list[Fault]:
    """Run ingest, restarting from the checkpoint after each injected fault, and return the faults observed.

    Any other failure is re-raised.
    """
    observed_faults = []
    while True:
        try:
            replay.play(
                start_ingest(
                    replay.topic(),
                    archive,
                    serving_table,
                    replay.progress,
                    StartPosition.EARLIEST,
                )
            )
            return observed_faults
        except (StreamingQueryException, RuntimeError) as exc:
            injected_faults = [fault for fault in Fault if fault.value in str(exc)]
            if not injected_faults:
                raise
            log.warning("ingest stopped by a %s; restarting", injected_faults[0])
            observed_faults += injected_faults


def stream_restart_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: datetime = datetime(2025, 1, 6, 12, tzinfo=UTC),
) -> DataFrame:
    """Stop ingest at ``stop_at``, resume it, restart it again, and count the rows archived by each run.

    The third run has no new input, so only runs 1 and 2 appear in the result.
    """
    messages_df = read_table(spark, data_dir, "topic_messages")
    stop_s = int(stop_at.timestamp())
    boundaries = sorted({stop_s, *compute_arrival_boundaries(messages_df, at_least=1)})
    replay = Replay.by_arrival(messages_df, boundaries)
    load_dfs = []
    for run_no, last_delivery in enumerate(
        [boundaries.index(stop_s), None, None], start=1
    ):
        archive, serving_table = create_outputs(spark, replay.workspace)
        query = start_ingest(
            replay.topic(),
            archive,
            serving_table,
            replay.progress,
            StartPosition.EARLIEST,
        )
        replay.play(query, through=last_delivery, complete=stop_s % BATCH_S == 0)
        # The file listing is resolved at read time, so this is a snapshot of the archive after this run.
        archived_df = archive.read(ARCHIVE_WITH_PROVENANCE)
        load_dfs.append(archived_df.select("load_id", F.lit(run_no).alias("run_no")))
    first_run_df = (
        reduce(DataFrame.union, load_dfs)
        .groupBy("load_id")
        .agg(F.min("run_no").alias("run_no"))
    )
    return (
        archived_df.join(broadcast_if_small(first_run_df), "load_id")
        .groupBy("run_no", "satid")
        .agg(
            F.count("*").alias("archived_rows"),
            F.count("speed_km_s").alias("speed_rows"),
            F.avg("speed_km_s").alias("avg_speed"),
        )
    )


def stream_crash_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults between and after ingest's two writes, then count rows in both sinks per satellite and day."""
    messages_df = read_table(spark, data_dir, "topic_messages")
    replay = Replay.by_arrival(
        messages_df, compute_arrival_boundaries(messages_df, at_least=2)
    )
    archive = HourlyArchive(spark, f"{replay.workspace}/archive")
    serving_table = FaultyTable(spark, f"{replay.workspace}/positions", list(Fault))
    ingest_with_fault_injection(replay, archive, serving_table)

    key_cols = list(POSITIONS.key)
    archived_df = (
        archive.read()
        .select(*key_cols, F.lit(True).alias("archived"))
        .dropna(subset=key_cols)
    )
    serving_df = serving_table.read().select(*key_cols, F.lit(False).alias("archived"))
    return (
        archived_df.unionByName(serving_df)
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count_if("archived").alias("archived_rows"),
            F.count_if(~F.col("archived")).alias("served_rows"),
        )
    )


def stream_start_latest(
    spark: SparkSession,
    data_dir: str,
    started_at: datetime = datetime(2025, 1, 6, tzinfo=UTC),
) -> DataFrame:
    """Start ingest from the latest offsets at ``started_at``, skipping the backlog, and return the serving table.

    The job is later restarted to show that messages that arrived during the downtime are not skipped as backlog.
    """
    messages_df = read_table(spark, data_dir, "topic_messages")
    start_s = int(started_at.timestamp())
    boundaries = compute_arrival_boundaries(
        messages_df.where(epoch_seconds("arrived_at") >= start_s), at_least=2
    )
    replay = Replay.by_arrival(
        messages_df,
        [start_s, *(boundary for boundary in boundaries if boundary > start_s)],
    )
    archive, serving_table = create_outputs(spark, replay.workspace)

    replay.release(through=0)
    replay.play(
        start_ingest(
            replay.topic(),
            archive,
            serving_table,
            replay.progress,
            StartPosition.LATEST,
        ),
        through=1,
    )
    replay.release()
    replay.play(
        start_ingest(
            replay.topic(),
            archive,
            serving_table,
            replay.progress,
            StartPosition.LATEST,
        )
    )
    return serving_table.read()
