"""Archive of all received positions, stored as Parquet partitioned by year/month/day/hour."""

from datetime import datetime, timedelta
from secrets import randbits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitrail.functions.utc import calendar_columns
from orbitrail.schemas import ARCHIVE, BIGINT, PARTITION_COLUMNS, INT, STRING, struct_of
from orbitrail.sources import files
from orbitrail.sources.parquet import (
    empty_dataframe,
    parallelize_small_writes,
    writer_for,
)

# About 100 MB of Parquet.
ROWS_PER_FILE = 4_000_000

# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Optional columns that identify the load that wrote a row and its source message.
PROVENANCE = struct_of(load_id=STRING, message_id=BIGINT, position_index=INT)
ARCHIVE_WITH_PROVENANCE = StructType([*ARCHIVE, *PROVENANCE])


def with_partition_columns(positions: DataFrame) -> DataFrame:
    """Add ``datetime`` and the partition columns, which are all null if the timestamp is null."""
    return positions.select("*", *calendar_columns())


class HourlyArchive:
    """An append-only archive partitioned by hour. A missing archive reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def holding(cls, df: DataFrame, path: str) -> "HourlyArchive":
        """Append ``df`` to the archive at ``path`` and return the archive."""
        archive = cls(df.sparkSession, path)
        archive.append(df)
        return archive

    def exists(self) -> bool:
        """Return whether the archive path exists."""
        return files.exists(self.spark, self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions as new files.

        Rebalancing writes a small partition as one file and splits a large one across many tasks.
        """
        self.write_as_partitioned(
            self._stored_columns(df).hint("rebalance", *PARTITION_COLUMNS),
            mode="append",
        )

    def write_as_partitioned(
        self, df: DataFrame, mode: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Write rows without a shuffle: one file per task and partition, or more if over ``rows_per_file``."""
        # A unique staging directory prevents this write from committing files left staged by a killed write.
        options = {
            "maxRecordsPerFile": rows_per_file,
            "mapreduce.job.application.attempt.id": randbits(30),
        }
        with parallelize_small_writes(df.sparkSession):
            writer_for(self._stored_columns(df)).options(**options).parquet(
                self.path, mode=mode, partitionBy=PARTITION_COLUMNS
            )

    def missing_from_load(self, df: DataFrame, load_id: str) -> DataFrame:
        """Return the rows of a load that no earlier attempt has stored, regardless of where it failed.

        Only the rows' target partitions are read, and file statistics skip data from other loads.
        A batch spans few partitions, and the range of 32-bit timestamps bounds the collected list in any case.
        A load is usually stored completely or not at all, which a count detects without shuffling for a join.
        """
        if not self.exists():
            return df
        expected_counts = {
            self._folder(*values): count
            for *values, count in df.groupBy(PARTITION_COLUMNS).count().collect()
        }
        stored_rows = self._read(list(expected_counts), ARCHIVE_WITH_PROVENANCE).where(
            F.col("load_id") == load_id
        )
        stored_count = stored_rows.count()
        if not stored_count:
            return df
        if stored_count == sum(expected_counts.values()):
            return df.limit(0)
        return df.join(stored_rows, ["message_id", "position_index"], "left_anti")

    def read(self, schema: StructType = ARCHIVE) -> DataFrame:
        """Read all rows, recovering the partition columns from the directory names."""
        return self._read([self.path], schema)

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read the partitions for the UTC hours from ``start`` (inclusive) to ``end`` (exclusive).

        Only the period's day directories are listed and only its hourly partitions are scanned.
        Partitions whose values do not form a valid timestamp are always excluded.
        """
        days = [
            start.date() + timedelta(days=n)
            for n in range((end.date() - start.date()).days + 1)
        ]
        df = self._read(
            [self._folder(day.year, day.month, day.day) for day in days], ARCHIVE
        )
        partition_hour = F.try_make_timestamp_ntz(
            *PARTITION_COLUMNS, F.lit(0), F.lit(0)
        )
        lower_bound, upper_bound = (
            F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
        )
        return df.where(
            (partition_hour >= lower_bound) & (partition_hour < upper_bound)
        )

    def _folder(self, *values: int | None) -> str:
        segments = (
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(PARTITION_COLUMNS, values)
        )
        return "/".join([self.path, *segments])

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(schema.names)

    @staticmethod
    def _stored_columns(df: DataFrame) -> DataFrame:
        return df.select(
            *ARCHIVE.names, *(name for name in PROVENANCE.names if name in df.columns)
        )
