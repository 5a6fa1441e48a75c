"""Reader for captures: directories that store each recorded table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orbitrail import schemas

TABLES = {
    "observers": schemas.OBSERVERS,
    "site_register": schemas.SITE_REGISTER,
    "poll_log": schemas.POLLS,
    "topic_messages": schemas.MESSAGES,
    "position_feed": schemas.FEED,
    "position_archive": schemas.ARCHIVE,
    "served_positions": schemas.POSITIONS.schema,
    "legacy_positions": schemas.LEGACY_POSITIONS.schema,
    "served_daily_stats": schemas.DAILY_STATS.schema,
    "maneuver_labels": schemas.MANEUVER_LABELS,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from the capture in ``folder`` using its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )
