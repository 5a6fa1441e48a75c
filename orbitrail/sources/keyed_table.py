"""Serving tables that hold one row per primary key and are updated by upsert."""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orbitrail.functions.utc import day_number, date_to_day_number
from orbitrail.schemas import BIGINT, DATE, DATETIME, TableDefinition
from orbitrail.sources.commits import (
    COMMIT_NUMBER,
    COMPACTION_INTERVAL,
    CommitFolder,
    Part,
    group_parts_by_day,
)

# Deduplicate a day's oldest part with an anti join if it is over this many times the size of the newer parts combined.
BULK_RATIO = 2


class ServingTable(Protocol):
    """The interface that jobs use to access a keyed store."""

    definition: TableDefinition

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create(self) -> None:
        """Create an empty table with the declared schema."""

    def stored_schema(self) -> StructType:
        """Return the stored schema, which may come from an older table definition."""

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns to the table. They are null for existing rows."""

    def upsert(self, df: DataFrame, label: str = "upsert") -> object:
        """Insert or fully overwrite the row for each key. Keys must be unique within ``df``."""

    def has_applied(self, label: str) -> bool:
        """Return whether an upsert with this label is known to have completed. If not, it is safe to retry."""

    def read(self) -> DataFrame:
        """Return the latest row for each key."""

    def revision(self) -> int:
        """Return a cheaply computed revision number that changes when cached reads should be refreshed."""


def key_day(definition: TableDefinition) -> Column:
    """Return the UTC day number of the key's time column, or 0 if it is null or the key has no time column."""
    if "timestamp" in definition.key:
        return F.zeroifnull(day_number("timestamp"))
    time_cols = [
        name
        for name in definition.key
        if definition.schema[name].dataType in (DATE, DATETIME)
    ]
    return (
        F.zeroifnull(F.unix_date(F.col(time_cols[0]).cast(DATE)))
        if time_cols
        else F.lit(0)
    )


class ParquetTable:
    """A merge-on-read :class:`ServingTable` backed by plain Parquet, for clusters without a keyed store.

    Rows are partitioned by the UTC day of their key. An upsert only appends the incoming rows, so its cost is
    independent of table size and an interrupted upsert loses no data. Reads take each key from the latest part
    that contains it. A partition with no upserts for ``merge_every`` commits is compacted into a single part,
    which can then be read without deduplication.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definition: TableDefinition,
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.definition = definition
        self.folder = CommitFolder(
            spark, path, merge_every, key_day(definition), self._current_rows
        )

    @classmethod
    def holding(
        cls, df: DataFrame, path: str, definition: TableDefinition
    ) -> "ParquetTable":
        """Create a new table populated from ``df``."""
        table = cls(df.sparkSession, path, definition)
        table._require_absent()
        table.folder.replace([], df.to(definition.schema))
        return table

    def exists(self) -> bool:
        return self.revision() > 0

    def create(self) -> None:
        self._require_absent()
        self._declare(self.definition.schema)

    def stored_schema(self) -> StructType:
        return self.folder.version().schema or self.definition.schema

    def add_columns(self, fields: Sequence[StructField]) -> None:
        self._declare(StructType([*self.stored_schema(), *fields]))

    def revision(self) -> int:
        return self.folder.version().number

    def upsert(self, df: DataFrame, label: str = "upsert") -> DataFrame:
        """Upsert ``df`` and return its rows as stored. ``label`` is recorded for :meth:`has_applied`."""
        schema = self.stored_schema()
        return self.folder.read(schema, self.folder.append(df.to(schema), label))

    def has_applied(self, label: str) -> bool:
        """Return whether a recent upsert with this label wrote any rows."""
        return self.folder.has(label)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Return a snapshot of the table that stays valid for at least ``merge_every`` more commits.

        Pass ``days`` (as numbered by :func:`key_day`) to prune partitions; other days are not listed or opened.
        """
        return self._current_rows(self.stored_schema(), self._parts(days))

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows whose keys fall between ``start_date`` and ``end_date`` (UTC, inclusive)."""
        return self.read(
            range(date_to_day_number(start_date), date_to_day_number(end_date) + 1)
        )

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition days in ``df``. Collecting is safe, as there is only one row per day."""
        return {
            day for (day,) in df.select(key_day(self.definition)).distinct().collect()
        }

    def replace_days(self, days: Collection[int], df: DataFrame) -> None:
        """Overwrite the given day partitions with ``df`` in a single commit."""
        self.folder.replace(self._parts(days), df.to(self.stored_schema()))

    def consolidate(self) -> list[str]:
        """Compact every day partition that has multiple parts. Must not run concurrently with another writer.

        Returns the directories that are no longer referenced. Active readers may still use
        them, so they are left in place until the operator's retention policy expires them.
        """
        self.folder.merge(
            [
                part
                for parts in group_parts_by_day(self._parts())
                if len(parts) > 1
                for part in parts
            ]
        )
        return self.folder.unused_folders()

    def _parts(self, days: Collection[int] | None = None) -> list[Part]:
        return [
            part
            for part in self.folder.version().parts
            if days is None or part.day in days
        ]

    def _current_rows(self, schema: StructType, parts: Sequence[Part]) -> DataFrame:
        """Return the latest row for each key in ``parts``. Filters on key columns are pushed down to the scan.

        Each day's parts are read once and deduplicated with a window rank. Where it reduces shuffling, the
        oldest part is excluded from the ranking and anti-joined against the keys of the newer parts instead.
        """
        base_parts = []
        delta_parts = []
        single_parts = []
        parts_to_rank = []
        for day_parts in group_parts_by_day(parts):
            if self._is_cheaper_to_filter_oldest(day_parts):
                base_parts.append(day_parts.pop(0))
                delta_parts += day_parts
            (parts_to_rank if len(day_parts) > 1 else single_parts).extend(day_parts)

        key = self.definition.key
        df = self.folder.read(schema, single_parts)
        if base_parts:
            base_df = self.folder.read(schema, base_parts)
            delta_df = self.folder.read(schema, delta_parts)
            df = df.union(
                base_df.join(
                    delta_df,
                    [base_df[col].eqNullSafe(delta_df[col]) for col in key],
                    "left_anti",
                )
            )
        if parts_to_rank:
            versions_df = self.folder.read(
                StructType([*schema, StructField(COMMIT_NUMBER, BIGINT)]), parts_to_rank
            )
            rank = F.rank().over(
                Window.partitionBy(*key).orderBy(F.desc(COMMIT_NUMBER))
            )
            df = df.union(
                versions_df.withColumn("_rank", rank)
                .where(F.col("_rank") == 1)
                .select(schema.names)
            )
        return df

    def _is_cheaper_to_filter_oldest(self, day_parts: Sequence[Part]) -> bool:
        """Return whether anti-joining the oldest part is cheaper than ranking it.

        The anti join reads the newer keys twice. This pays off for a single upsert into a compacted
        partition, or when the oldest part is much larger than the rest.
        """
        base_part, *delta_parts = day_parts
        if base_part.merged and len(delta_parts) == 1:
            return True
        return bool(delta_parts) and self.folder.size(
            [base_part]
        ) > BULK_RATIO * self.folder.size(delta_parts)

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.folder.path}")

    def _declare(self, schema: StructType) -> None:
        self.folder.replace([], self.folder.read(schema, []))
