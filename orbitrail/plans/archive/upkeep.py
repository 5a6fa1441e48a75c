"""Append, compaction and backfill jobs for the archive. Existing files are never modified or deleted."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.operators.joins import broadcast_if_small, join_null_safe
from orbitrail.operators.points import track_points, with_neighbours
from orbitrail.operators.speed import speed_since_previous, with_batch_speed
from orbitrail.schemas import PARTITION_COLUMNS
from orbitrail.sources.archive import (
    ROWS_PER_FILE,
    ARCHIVE_WITH_PROVENANCE,
    HourlyArchive,
    with_partition_columns,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import new_workspace


def append_feed(archive: HourlyArchive, feed: DataFrame) -> str:
    """Append every feed row, with its speed, to its event-time partition and return the load ID."""
    load_id = uuid4().hex
    archive.append(
        with_partition_columns(with_batch_speed(feed, ["fix_id"])).withColumn(
            "load_id", F.lit(load_id)
        )
    )
    return load_id


def describe_load(archive: HourlyArchive, load_id: str) -> DataFrame:
    """Summarize each partition: rows added by the given load, other rows, satellite count and time range."""
    is_from_load = F.col("load_id").eqNullSafe(load_id)
    return (
        archive.read(ARCHIVE_WITH_PROVENANCE)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count_if(~is_from_load).alias("rows_before"),
            F.count_if(is_from_load).alias("rows_added"),
            F.count_distinct("satid").alias("satellites"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )


def compact_archive(
    rows: DataFrame, target: HourlyArchive, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Drop exact duplicates and copy the archived rows into as few files as ``rows_per_file`` allows.

    ``target`` must be a new location. The source is not modified, so an interrupted run loses no data;
    point readers at the target once the job has finished. Load provenance is not preserved, so let
    ingest finish its last batch before switching it to the target. Returns a summary of each partition.
    """
    sizes = broadcast_if_small(
        rows.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows_before"))
    )
    file_bucket = F.pmod(
        F.xxhash64(*rows.columns), F.ceil(F.col("rows_before") / rows_per_file)
    )
    partitioned = join_null_safe(rows.distinct(), sizes, PARTITION_COLUMNS).repartition(
        *PARTITION_COLUMNS, file_bucket
    )
    sorted_rows = partitioned.sortWithinPartitions(
        *PARTITION_COLUMNS, "satid", "timestamp"
    )
    target.write_as_partitioned(
        sorted_rows, mode="errorifexists", rows_per_file=rows_per_file
    )

    stats = (
        target.read()
        .withColumn("file", F.input_file_name())
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rows_after"),
            F.count("speed_km_s").alias("speed_rows"),
            F.avg("speed_km_s").alias("avg_speed"),
            F.count_distinct("file").alias("files_after"),
        )
    )
    return join_null_safe(stats, sizes, PARTITION_COLUMNS).select(
        *sizes.columns, *stats.drop(*PARTITION_COLUMNS).columns
    )


def find_missing_speeds(archive: DataFrame) -> DataFrame:
    """Compute speeds for points archived without one, using the previous point on the same track."""
    points = track_points(archive, has_speed=F.bool_or(F.col("speed_km_s").isNotNull()))
    previous = F.col("previous")
    return (
        with_neighbours(points)
        .where(~F.col("has_speed") & previous.isNotNull())
        .select(
            "satid",
            "timestamp",
            previous["timestamp"].alias("previous_timestamp"),
            speed_since_previous().alias("speed_km_s"),
        )
    )


def backfill_speeds(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill missing speeds, leaving other values unchanged. Returns all archive rows and the speed updates."""
    updates = broadcast_if_small(find_missing_speeds(archive))
    speed_lookup = updates.select(
        "satid", "timestamp", F.col("speed_km_s").alias("recovered")
    )
    is_speed_missing = F.col("speed_km_s").isNull()
    backfilled = (
        archive.where(is_speed_missing)
        .join(speed_lookup, ["satid", "timestamp"], "left")
        .withColumn("speed_km_s", F.col("recovered"))
    )
    return (
        archive.where(~is_speed_missing).unionByName(backfilled.drop("recovered")),
        updates,
    )


def archive_append_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to an hourly partitioned copy of the archive and summarize the resulting partitions."""
    archived_rows = read_table(spark, data_dir, "position_archive")
    archive = HourlyArchive.holding(archived_rows, new_workspace(spark, "archive"))
    return describe_load(
        archive, append_feed(archive, read_table(spark, data_dir, "position_feed"))
    )


def archive_period_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 30, 18),
    end: datetime = datetime(2025, 1, 2, 6),
) -> DataFrame:
    """Read a time range from an hourly partitioned copy of the archive, using partition pruning."""
    archived_rows = read_table(spark, data_dir, "position_archive")
    return HourlyArchive.holding(
        archived_rows, new_workspace(spark, "archive")
    ).read_period(start, end)


def archive_compaction(
    spark: SparkSession, data_dir: str, append_every_min: int = 20
) -> DataFrame:
    """Compact a copy of the archive built with several appends per hourly partition to simulate live ingest."""
    workspace = new_workspace(spark, "compaction")
    archived_rows = read_table(spark, data_dir, "position_archive")
    fragmented = HourlyArchive(spark, f"{workspace}/fragmented")
    minute = F.zeroifnull(F.minute("datetime"))
    for start in range(0, 60, append_every_min):
        fragmented.append(
            archived_rows.where((minute >= start) & (minute < start + append_every_min))
        )
    return compact_archive(
        fragmented.read(), HourlyArchive(spark, f"{workspace}/compacted")
    )


def speed_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill speeds left null at batch boundaries into a copy of the archive and return the updates.

    The copy is partitioned by hour and written to ``target``, which defaults to a new workspace.
    """
    backfilled, updates = backfill_speeds(
        read_table(spark, data_dir, "position_archive")
    )
    HourlyArchive(spark, target or new_workspace(spark, "repaired-archive")).append(
        backfilled
    )
    return updates
