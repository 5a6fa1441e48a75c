"""Helpers for idempotent micro-batch processing with ``foreachBatch``."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orbitrail.functions.utc import BATCH_S
from orbitrail.session import setting
from orbitrail.sources import files
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.parquet import empty_dataframe, writer_for
from orbitrail.sources.workspace import cached


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming job.

    With ``trigger_s=None`` the job processes the available data and stops. Jobs that buffer arrival-time windows
    flush their open windows after being idle for one trigger interval plus ``quiet_s``; ``quiet_s=None`` disables this.
    """

    checkpoint: str
    trigger_s: int | None = BATCH_S
    quiet_s: int | None = BATCH_S + 10


def make_load_id(query_id: str, batch_id: int) -> str:
    """Build a micro-batch ID that is stable across retries and unique across checkpoints."""
    return f"{query_id}-{batch_id}"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, str], None],
    config: Progress,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_fn(rows, load_id)`` on every micro-batch. Exceptions stop the query and propagate through it."""
    spark = stream_df.sparkSession

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch_fn(
            rows,
            make_load_id(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(mode)
    if config.trigger_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{config.trigger_s} seconds")

    # None of these jobs emit output without input, so no-data micro-batches would only add empty commits.
    # A query copies the session config at startup, so a temporary override is enough.
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        return writer.start(checkpointLocation=config.checkpoint)


class SavedState(NamedTuple):
    """A state snapshot written by one load, stored in a directory named ``<number>_<load_id>_<random>``."""

    number: int
    load_id: str
    path: str

    @classmethod
    def at(cls, path: str) -> "SavedState":
        version, suffix = path.rpartition("/")[2].split("_", 1)
        return cls(int(version), suffix.rpartition("_")[0], path)


class BatchStateStore:
    """Persists state between micro-batches as Parquet snapshots in the job's checkpoint directory.

    Spark's built-in keyed state sends all rows for a key to one task. State stored as a DataFrame can instead be
    merged with the next batch using regular aggregations, which partially aggregate hot keys before the shuffle.
    """

    def __init__(
        self, spark: SparkSession, config: Progress, name: str, schema: StructType
    ):
        self._spark = spark
        self._folder = f"{config.checkpoint}/carried/{name}"
        self._schema = schema
        self._own = files.FolderAllocator(spark)
        markers = files.matching(spark, f"{self._folder}/[0-9]*_*_*/_SUCCESS")
        # A retried batch needs the snapshot preceding its own, and a window flush may have followed that snapshot.
        self._latest = deque(
            (SavedState.at(marker.removesuffix("/_SUCCESS")) for marker in markers),
            maxlen=2,
        )

    def newest(self) -> SavedState | None:
        """Return the latest snapshot, or ``None`` if there is none."""
        return self._latest[-1] if self._latest else None

    def has(self, load_id: str) -> bool:
        """Return whether a previous attempt at this batch already saved its state."""
        return any(snapshot.load_id == load_id for snapshot in self._latest)

    def before(self, load_id: str) -> DataFrame:
        """Read the state as of the start of this batch, ignoring any snapshot saved by a previous attempt at it."""
        previous_paths = [
            snapshot.path for snapshot in self._latest if snapshot.load_id != load_id
        ]
        if not previous_paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(previous_paths[-1])

    def save(self, rows: DataFrame, load_id: str) -> None:
        """Save ``rows`` as the next batch's state and delete this run's snapshots no longer needed for retries."""
        if not self.has(load_id):
            version = self._latest[-1].number + 1 if self._latest else 1
            path = self._own.new(f"{self._folder}/{version:010d}_{load_id}_")
            writer = writer_for(rows.to(self._schema))
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(path)
            self._latest.append(SavedState(version, load_id, path))
            self._own.keep_newest(2)


def upsert_totals(
    table: ParquetTable,
    totals_df: DataFrame,
    merge_exprs: Sequence[Column],
    load_id: str,
) -> None:
    """Merge a batch's per-key totals into the table exactly once, reading only affected days and writing affected keys.

    The table is the only state, so arbitrarily late data is handled without growing in-memory state.
    """
    if table.has_applied(load_id):
        return
    key_cols = list(table.definition.key)
    with cached(totals_df):
        if days := table.days_of(totals_df):
            existing_df = table.read(days).join(totals_df, key_cols, "left_semi")
            table.upsert(
                existing_df.unionByName(totals_df).groupBy(key_cols).agg(*merge_exprs),
                load_id,
            )
