"""Atomic commits to a Parquet directory, with a per-write cost independent of the length of the commit history."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitrail.functions.utc import date_to_day_number
from orbitrail.sources import files
from orbitrail.sources.parquet import (
    empty_dataframe,
    parallelize_small_writes,
    writer_for,
)

COMMIT_NUMBER = "commit_number"

# One hour of 30-second micro-batches, and one day of hourly compactions.
COMPACTION_INTERVAL = 120
MAX_COMPACTED_PARTS = 24

# Retention can be short: only the latest batch is ever retried, and readers open a version right after listing it.
RECENT_LABELS = 16
RECENT_VERSIONS = 4

# Each run leaves its last version files behind. Grouping them keeps listings short however often a job restarts.
VERSIONS_PER_GROUP = 1000

_DAY = "day_no"


class Part(NamedTuple):
    """The data written by one commit for one UTC day. ``folder`` is relative to the dataset root."""

    day: int
    number: int
    folder: str
    merged: bool


class Version(NamedTuple):
    """A snapshot of the dataset after a commit: its schema, active parts (oldest first) and recent labels."""

    number: int = 0
    schema: StructType | None = None
    parts: Sequence[Part] = ()
    labels: Sequence[str] = ()


def group_parts_by_day(parts: Iterable[Part]) -> list[list[Part]]:
    """Group parts by day, preserving their order."""
    parts_by_day = defaultdict(list)
    for part in parts:
        parts_by_day[part.day].append(part)
    return list(parts_by_day.values())


class CommitFolder:
    """A Parquet dataset where each write goes to a new subdirectory and is committed by a small version file.

    Partial writes are never visible, and readers can locate data without listing it. A day's uncompacted parts
    are compacted once there are ``merge_every`` of them, and all of its parts once it has had no writes for that
    many commits. Supports concurrent readers, but only one writer at a time.

    Args:
        day_of: expression for the day number that rows are partitioned by; defaults to the day of the write.
        combine: takes a schema and parts and returns their compacted rows; defaults to keeping all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_every: int = COMPACTION_INTERVAL,
        day_of: Column | None = None,
        combine: Callable[[StructType, Sequence[Part]], DataFrame] | None = None,
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._merge_every, self._day_of, self._combine = (
            merge_every,
            day_of,
            combine or self.read,
        )
        self._own_data = files.FolderAllocator(spark)
        self._own_versions = files.FolderAllocator(spark)
        self._retired_at: dict[Part, int] = {}

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if there are no commits."""
        for group_dir in reversed(
            files.matching(self.spark, f"{self.path}/_versions/[0-9]*")
        ):
            if latest_path := files.last_matching(self.spark, f"{group_dir}/[0-9]*"):
                commit_number, schema, parts, labels = json.loads(
                    files.read_text(self.spark, latest_path)
                )
                return Version(
                    commit_number,
                    StructType.fromJson(schema),
                    [Part(*part) for part in parts],
                    labels,
                )
        return Version()

    def has(self, label: str) -> bool:
        """Return whether a recent commit has this label."""
        return label in self.version().labels

    def append(self, df: DataFrame, label: str) -> list[Part]:
        """Append ``df`` as a new commit, run any pending compaction, and return the appended parts."""
        new_parts = self._commit(df, [label], replacing=[], merged=False)
        version = self.version()
        self.merge(
            [
                part
                for parts in group_parts_by_day(version.parts)
                for part in self._due(parts, version.number)
            ]
        )
        # Active readers may still use the replaced parts, so retain them for one compaction interval.
        self.remove_own_retired(up_to=version.number - self._merge_every)
        return new_parts

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a recent commit has the same label, making retries idempotent."""
        if not self.has(label):
            self.append(df, label)

    def replace(self, parts: Sequence[Part], df: DataFrame) -> None:
        """Replace the given parts with ``df`` in a single commit."""
        self._commit(df, [], replacing=parts, merged=True)

    def merge(self, parts: Sequence[Part]) -> None:
        """Compact the given parts into one per day. They must be the latest parts of their days."""
        if parts:
            self.replace(parts, self._combine(self.version().schema, parts))

    def read(
        self, schema: StructType, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the given parts, or all active parts by default. Columns missing from a part are null."""
        paths = [
            f"{self.path}/{part.folder}"
            for part in (self.version().parts if parts is None else parts)
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def size(self, parts: Sequence[Part]) -> int:
        """Return the total size of the given parts in bytes."""
        return sum(
            files.size(self.spark, f"{self.path}/{part.folder}") for part in parts
        )

    def remove_own_retired(self, up_to: float = float("inf")) -> None:
        """Delete parts written by this instance that were replaced at or before commit ``up_to``."""
        for part in [
            part
            for part, commit_number in self._retired_at.items()
            if commit_number <= up_to
        ]:
            self._own_data.remove_within(f"{self.path}/{part.folder}")
            del self._retired_at[part]

    def unused_folders(self) -> list[str]:
        """Return the data directories that the current version does not reference.

        This requires a full directory listing, so it is intended for maintenance.
        """
        active_dirs = {part.folder for part in self.version().parts}
        all_dirs = files.matching(self.spark, f"{self.path}/[0-9]*/[0-9]*/{_DAY}=*")
        return [
            path
            for path in all_dirs
            if "/".join(path.split("/")[-3:]) not in active_dirs
        ]

    def _due(self, parts: list[Part], commit_number: int) -> list[Part]:
        uncompacted = [part for part in parts if not part.merged]
        is_idle = len(parts) > 1 and commit_number - parts[
            -1
        ].number >= self._merge_every > len(uncompacted)
        if is_idle or len(parts) - len(uncompacted) > MAX_COMPACTED_PARTS:
            return parts
        return uncompacted if len(uncompacted) >= self._merge_every else []

    def _commit(
        self, df: DataFrame, labels: list[str], replacing: Sequence[Part], merged: bool
    ) -> list[Part]:
        previous = self.version()
        schema = df.schema.toNullable()
        number = previous.number + 1
        new_parts = [
            Part(day, number, folder, merged)
            for day, folder in self._write(df, number, merged)
        ]
        if new_parts or replacing or schema != previous.schema:
            retired = dict.fromkeys(replacing, number)
            parts = [
                *(part for part in previous.parts if part not in retired),
                *new_parts,
            ]
            manifest = [
                number,
                schema.jsonValue(),
                parts,
                [*previous.labels, *labels][-RECENT_LABELS:],
            ]
            path = self._own_versions.new(
                f"{self.path}/_versions/{number // VERSIONS_PER_GROUP:07d}/{number:010d}_"
            )
            files.write_text(self.spark, path, json.dumps(manifest))
            self._own_versions.keep_newest(RECENT_VERSIONS)
            self._retired_at |= retired
        return new_parts

    def _write(
        self, df: DataFrame, commit_number: int, merged: bool
    ) -> list[tuple[int, str]]:
        """Write ``df`` with a ``commit_number`` column and return ``(day, relative path)`` for each partition."""
        today = datetime.now(UTC).date()
        commit_dir = self._own_data.new(f"{self.path}/{today}/{commit_number:010d}_")
        day_expr = (
            F.lit(date_to_day_number(today)) if self._day_of is None else self._day_of
        )
        output_df = df.withColumns(
            {COMMIT_NUMBER: F.lit(commit_number).cast("long"), _DAY: day_expr}
        )
        if merged or self._day_of is not None:
            output_df = output_df.hint("rebalance", _DAY)
        with parallelize_small_writes(df.sparkSession):
            writer = writer_for(output_df).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            writer.parquet(commit_dir, partitionBy=_DAY)

        days = [
            int(path.rpartition("=")[2])
            for path in files.matching(self.spark, f"{commit_dir}/{_DAY}=*")
        ]
        if not days:
            self._own_data.remove_within(commit_dir)
        return [
            (day, f"{commit_dir.removeprefix(f'{self.path}/')}/{_DAY}={day}")
            for day in sorted(days)
        ]
