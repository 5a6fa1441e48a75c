"""Retention for the serving table: expired rows are deleted only after they have been archived."""

import logging
import math
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import DAY_S, utc_date
from orbitrail.plans.serving.tables import KEY, copy_served_positions
from orbitrail.sources.archive import HourlyArchive, with_partition_columns
from orbitrail.sources.capture import read_table
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.workspace import checkpointed, new_workspace

log = logging.getLogger(__name__)

# Epoch day of the minimum signed 32-bit timestamp.
_MIN_EPOCH_DAY = -(2**31) // DAY_S


class ExpiryResult(NamedTuple):
    """The expired keys, flagged ``rescued`` if they had to be archived first, and the folders now safe to delete."""

    keys: DataFrame
    unused_folders: list[str]


def expire_positions(
    table: ParquetTable, archive: HourlyArchive, cutoff: datetime
) -> ExpiryResult:
    """Delete rows older than ``cutoff``, first archiving those whose key is missing from the archive.

    This is idempotent: the archive is written first, and only with missing keys, so retrying an interrupted run
    neither loses nor duplicates rows. Only the day containing the cutoff is rewritten in the table.

    Files of expired days are deleted immediately if this ``table`` instance wrote them. The library never deletes
    files from earlier runs; it returns their folders instead. No other writer may run concurrently.
    """
    cutoff_ts = cutoff.replace(tzinfo=cutoff.tzinfo or UTC).timestamp()
    days = range(_MIN_EPOCH_DAY, int(cutoff_ts // DAY_S) + 1)
    is_expired = F.col("timestamp") < math.ceil(cutoff_ts)
    expired = table.read(days).where(is_expired)
    expired_count, min_timestamp = expired.agg(F.count("*"), F.min("timestamp")).first()

    # A row may be in any partition, so rely on predicate pushdown: file statistics skip data outside these bounds.
    archived_keys = (
        archive.read()
        .where(is_expired & (F.col("timestamp") >= min_timestamp))
        .select(*KEY)
        .distinct()
    )
    flagged = expired.join(
        archived_keys.withColumn("rescued", F.lit(False)), KEY, "left"
    ).fillna({"rescued": True})
    flagged = checkpointed(flagged)
    if unarchived_count := flagged.where("rescued").count():
        archive.append(
            with_partition_columns(flagged.where("rescued").drop("datetime"))
        )
    if expired_count:
        table.replace_days(days, table.read(days[-1:]).where(~is_expired))
        table.folder.remove_own_retired()
    log.info(
        "expired %d served rows, of which %d had to be archived first",
        expired_count,
        unarchived_count,
    )
    return ExpiryResult(flagged.select(*KEY, "rescued"), table.folder.unused_folders())


def serving_expiry(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 1, 4, 12, tzinfo=UTC),
) -> DataFrame:
    """Run expiry on copies of the serving table and the archive, and return row counts per satellite and day."""
    table = copy_served_positions(spark, data_dir)
    archive = HourlyArchive.holding(
        read_table(spark, data_dir, "position_archive"), new_workspace(spark, "archive")
    )
    expired_keys = expire_positions(table, archive, cutoff).keys

    def tag_keys(df: DataFrame, source: Column) -> DataFrame:
        return df.select(*KEY, source.alias("found_in"))

    source = F.col("found_in")
    return (
        tag_keys(expired_keys, F.when(F.col("rescued"), "rescued").otherwise("expired"))
        .union(tag_keys(table.read(), F.lit("table")))
        .union(tag_keys(archive.read(), F.lit("archive")))
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count_if(source.isin("expired", "rescued")).alias("expired_rows"),
            F.count_if(source == "rescued").alias("rescued_rows"),
            F.count_if(source == "table").alias("served_rows"),
            F.count_if(source == "archive").alias("archive_rows"),
        )
        .where(F.col("expired_rows") + F.col("served_rows") > 0)
    )
