"""Daily statistics per satellite: the batch job and its incremental, deduplicated and sigma-clipped variants."""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import utc_date
from orbitrail.operators.arrays import Columns, map_satellite_days
from orbitrail.operators.figures import (
    is_servable,
    rollup_aggregates,
    nulls_last,
    position_aggregates,
)
from orbitrail.operators.points import speed_readings
from orbitrail.operators.speed import with_batch_speed
from orbitrail.schemas import (
    BIGINT,
    DAILY_STATS,
    DATE,
    DOUBLE,
    STATS_FIELDS,
    INT,
    STRING,
    TableDefinition,
    struct_of,
)
from orbitrail.sources.archive import HourlyArchive
from orbitrail.sources.capture import read_table
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.sources.parquet import writer_for
from orbitrail.sources.workspace import checkpointed, new_workspace

log = logging.getLogger(__name__)

CLIP_DEVIATIONS = 3
CLIP_FLOOR_KM_S = 0.01

# A single outlier among ten speeds is exactly three standard deviations from the mean; rounding must not drop it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12

CLIPPED_SPEEDS = struct_of(
    satid=BIGINT,
    day=DATE,
    readings=BIGINT,
    kept=BIGINT,
    rounds=INT,
    clipped_speed=DOUBLE,
)
REFRESHED_STATS = TableDefinition(
    struct_of(
        satid=BIGINT, satname=STRING, day=DATE, **STATS_FIELDS, new_records=BIGINT
    ),
    key=("satid", "satname", "day"),
)


class DailyStatsReport(NamedTuple):
    """Counts of (satellite, name, day) groups aggregated from the archive and of rows written to the table."""

    aggregated_rows: int
    written_rows: int


def summarize_days(positions: DataFrame) -> DataFrame:
    """Compute mean speed, altitude range and record count per satellite, exact name and UTC day.

    Rows with a null speed are excluded. Duplicates are not removed.
    """
    return (
        positions.where(F.col("speed_km_s").isNotNull())
        .groupBy("satid", "satname", utc_date("timestamp").alias("day"))
        .agg(*position_aggregates())
    )


def deduplicate_daily_stats(stats: DataFrame) -> DataFrame:
    """Keep the row with the most records for each table key, breaking ties by name ascending, nulls last."""
    precedence = F.struct(-F.col("total_records"), nulls_last("satname"))
    return (
        stats.dropna(subset=list(DAILY_STATS.key))
        .groupBy(*DAILY_STATS.key)
        .agg(F.min_by(F.struct(*DAILY_STATS.schema.names), precedence).alias("winner"))
        .select("winner.*")
    )


def update_daily_stats(archive: DataFrame, table: ServingTable) -> DailyStatsReport:
    """Run the batch job: compute statistics for complete archived days and upsert them.

    The job is idempotent and skips the write if there are no statistics.
    """
    stats = checkpointed(summarize_days(archive))
    report = DailyStatsReport(
        *stats.agg(F.count("*"), F.count_distinct(*DAILY_STATS.key)).first()
    )
    if report.written_rows:
        table.upsert(deduplicate_daily_stats(stats))
        log.info("aggregated %d rows and upserted %d", *report)
    else:
        log.warning(
            "the archive is missing or has no satellite day with a speed; nothing was written"
        )
    return report


def refresh_affected_days(feed: DataFrame, partitioned_archive: DataFrame) -> DataFrame:
    """Recompute statistics over the archive and feed for only the satellite days where the feed adds speeds.

    ``partitioned_archive`` is partitioned by ``date``, the UTC date of ``timestamp``, and only the affected
    partitions are read. Collecting their dates is safe: 32-bit timestamps span fewer than 50,000 days.
    """
    feed_stats = checkpointed(
        summarize_days(
            with_batch_speed(feed.where(F.col("satid").isNotNull()), ["fix_id"])
        )
    )
    affected_dates = feed_stats.agg(F.collect_set("day")).first()[0]
    archive_stats = summarize_days(
        partitioned_archive.where(F.col("date").isin(affected_dates))
    )
    return (
        archive_stats.withColumn("new_records", F.lit(0))
        .unionByName(feed_stats.withColumn("new_records", F.col("total_records")))
        .groupBy(*REFRESHED_STATS.key)
        .agg(*rollup_aggregates(), F.sum("new_records").alias("new_records"))
        .join(feed_stats, ["satid", "day"], "left_semi")
        .select(REFRESHED_STATS.schema.names)
    )


def summarize_deduplicated_days(archive: DataFrame) -> DataFrame:
    """Compute daily statistics from the lowest-speed row per satellite and timestamp, ignoring the name."""
    return (
        archive.where(is_servable())
        .groupBy("timestamp", "satid")
        .agg(
            F.min(nulls_last("speed_km_s", "sataltitude")).alias("kept"),
            F.count("*").alias("copies"),
        )
        .select("satid", "timestamp", "kept.*", "copies")
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            *position_aggregates(), F.sum(F.col("copies") - 1).alias("repeats_dropped")
        )
    )


def clip_daily_speeds(archive: DataFrame) -> DataFrame:
    """Compute mean speed per satellite and day, sigma clipping iteratively until no outliers remain."""
    return map_satellite_days(
        speed_readings(archive), _sigma_clip_daily_speeds, CLIPPED_SPEEDS
    )


def _sigma_clip_daily_speeds(readings: Columns, opens_day: np.ndarray) -> Columns:
    group_ids = np.cumsum(opens_day) - 1
    speeds = readings["speed_km_s"]
    initial_counts = np.bincount(group_ids)
    iterations = np.zeros(len(initial_counts), dtype=np.int32)
    while True:
        counts = np.bincount(group_ids)
        mean = np.bincount(group_ids, speeds) / counts
        abs_dev = np.abs(speeds - mean[group_ids])
        stddev = np.sqrt(np.bincount(group_ids, abs_dev**2) / counts)
        is_outlier = (
            abs_dev
            > np.maximum(
                CLIP_DEVIATIONS * stddev * _ROUNDING_TOLERANCE_FACTOR, CLIP_FLOOR_KM_S
            )[group_ids]
        )
        if not is_outlier.any():
            break
        iterations[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        speeds = speeds[~is_outlier]
    group_keys = {
        "satid": readings["satid"][opens_day],
        "day": readings["day_no"][opens_day],
    }
    return {
        **group_keys,
        "readings": initial_counts,
        "kept": counts,
        "rounds": iterations,
        "clipped_speed": mean,
    }


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean speed, altitude range and record count per satellite, name and day."""
    return summarize_days(read_table(spark, data_dir, "position_archive"))


def daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job from an hourly partitioned copy of the archive into a copy of the statistics table."""
    workspace = new_workspace(spark, "daily-stats")
    archive = HourlyArchive.holding(
        read_table(spark, data_dir, "position_archive"), f"{workspace}/archive"
    )
    existing_stats = read_table(spark, data_dir, "served_daily_stats")
    table = ParquetTable.holding(
        existing_stats, f"{workspace}/daily_stats", DAILY_STATS
    )
    update_daily_stats(archive.read(), table)
    return table.read()


def daily_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh statistics for the satellite days affected by the feed, reading only those date partitions."""
    workspace = new_workspace(spark, "incremental-stats")
    positions = read_table(spark, data_dir, "position_archive").withColumn(
        "date", utc_date("timestamp")
    )
    writer_for(positions.hint("rebalance", "date")).parquet(
        f"{workspace}/archive", partitionBy="date"
    )
    archive = spark.read.schema(positions.schema).parquet(f"{workspace}/archive")
    table = ParquetTable(spark, f"{workspace}/daily_stats", REFRESHED_STATS)
    table.upsert(
        refresh_affected_days(read_table(spark, data_dir, "position_feed"), archive)
    )
    return table.read()


def daily_stats_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics without duplicates from replays, overlapping pollers or satellite renames."""
    return summarize_deduplicated_days(read_table(spark, data_dir, "position_archive"))


def clipped_daily_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean speeds that are robust to outliers from position jumps and stale positions."""
    return clip_daily_speeds(read_table(spark, data_dir, "position_archive"))
