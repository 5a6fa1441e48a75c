"""Replay a recorded table as a stream to backfill an output or test a job on historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitrail.functions.utc import epoch_seconds, utc_datetime
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.session import shuffle_partitions
from orbitrail.sources import files
from orbitrail.sources.parquet import writer_for
from orbitrail.sources.topic import FolderTopic, stream_folder
from orbitrail.sources.workspace import new_workspace
from orbitrail.streaming.batches import Progress
from orbitrail.streaming.windows import WindowedQuery

# Larger tables are split into more deliveries so that each micro-batch and its state fit on the cluster.
MIN_DELIVERIES = 3
ROWS_PER_PARTITION = 500_000


def compute_arrival_boundaries(
    rows: DataFrame, at_least: int = MIN_DELIVERIES
) -> list[int]:
    """Return arrival-time boundaries, in epoch seconds, for ``at_least`` or more buckets of similar, bounded size."""
    row_count = rows.count()
    num_buckets = max(
        at_least,
        math.ceil(
            row_count / (ROWS_PER_PARTITION * shuffle_partitions(rows.sparkSession))
        ),
    )
    if not row_count or num_buckets == 1:
        return []
    percentiles_sql = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    quantiles = F.expr(
        f"percentile_approx(arrived_at, array({percentiles_sql}), {100 * num_buckets})"
    )
    return rows.agg(F.transform(quantiles, epoch_seconds)).first()[0]


def _bucket_index(cuts: Sequence[int], start_index: int = 0) -> Column:
    """Build a binary search expression for the index of the first boundary after the row's arrival time."""
    if not cuts:
        return F.lit(start_index)
    mid = len(cuts) // 2
    left = _bucket_index(cuts[:mid], start_index)
    right = _bucket_index(cuts[mid + 1 :], start_index + mid + 1)
    return F.when(F.col("arrived_at") < utc_datetime(F.lit(cuts[mid])), left).otherwise(
        right
    )


class Replay:
    """Stages recorded rows in a new workspace as numbered chunks (*deliveries*) and releases them to a stream in order.

    Each delivery is a directory of one or more files, depending on its size. It is moved into the stream's source
    directory with a single atomic rename, so a micro-batch never sees a partial delivery.
    """

    def __init__(self, rows: DataFrame):
        """Stage ``rows``, which must include a ``delivery`` column holding each row's delivery number."""
        self.spark = rows.sparkSession
        self.workspace = new_workspace(self.spark, "replay")
        self.progress = Progress(
            f"{self.workspace}/checkpoint", trigger_s=0, quiet_s=None
        )
        self._schema = rows.drop("delivery").schema
        self._live = f"{self.workspace}/live"
        files.make_folder(self.spark, self._live)
        writer_for(rows).parquet(f"{self.workspace}/waiting", partitionBy="delivery")
        staged_paths = files.matching(
            self.spark, f"{self.workspace}/waiting/delivery=*"
        )
        self._waiting = dict(
            sorted((int(path.rpartition("=")[2]), path) for path in staged_paths)
        )

    @classmethod
    def by_arrival(cls, rows: DataFrame, cuts: Sequence[int] | None = None) -> "Replay":
        """Create a replay in arrival order. ``cuts[n]`` is the exclusive end of delivery ``n``, in epoch seconds."""
        return cls(
            rows.withColumn(
                "delivery",
                _bucket_index(
                    compute_arrival_boundaries(rows) if cuts is None else cuts
                ),
            )
        )

    @classmethod
    def by_offset(cls, messages_df: DataFrame) -> "Replay":
        """Create a replay that mimics a consumer, fetching each partition up to the highest offset that has arrived."""
        by_delivery = messages_df.groupBy(
            "topic_partition",
            _bucket_index(compute_arrival_boundaries(messages_df)).alias("delivery"),
        )
        by_partition = by_delivery.agg(F.max("msg_offset").alias("offset")).groupBy(
            "topic_partition"
        )
        end_offsets_df = broadcast_if_small(
            by_partition.agg(
                F.collect_list(F.struct("delivery", "offset")).alias("ends")
            )
        )
        candidate_deliveries = F.filter(
            "ends", lambda end: F.col("msg_offset") <= end.offset
        )
        delivery = F.array_min(candidate_deliveries["delivery"]).alias("delivery")
        return cls(
            messages_df.join(end_offsets_df, "topic_partition").select(
                *messages_df.columns, delivery
            )
        )

    def stream(self) -> DataFrame:
        """Return the released rows as a streaming DataFrame."""
        return stream_folder(self.spark, self._live, self._schema)

    def topic(self) -> FolderTopic:
        """Return the released rows as a topic. The rows must be topic messages."""
        return FolderTopic(self.spark, self._live, partition_bytes=None)

    def release(self, through: int | None = None) -> None:
        """Immediately release pending deliveries up to and including ``through``, or all if it is ``None``."""
        for delivery in self._due(through):
            files.move(
                self.spark,
                self._waiting.pop(delivery),
                f"{self._live}/delivery-{delivery}",
            )

    def play(
        self,
        query: StreamingQuery | WindowedQuery,
        through: int | None = None,
        complete: bool = False,
    ) -> None:
        """Process deliveries one at a time, up to and including ``through`` (all if ``None``), then stop the query.

        Open windows are flushed when no deliveries remain, or when the caller marks them as ``complete``.
        """
        try:
            query.processAllAvailable()
            for delivery in self._due(through):
                self.release(delivery)
                query.processAllAvailable()
            if isinstance(query, WindowedQuery) and (complete or not self._waiting):
                query.end_input()
        finally:
            query.stop()

    def play_with_restart(self, start_query: Callable[[], StreamingQuery]) -> None:
        """Replay all deliveries, restarting the query from its checkpoint after the first one."""
        self.play(start_query(), through=min(self._waiting, default=0))
        self.play(start_query())

    def _due(self, through: int | None) -> list[int]:
        return [
            delivery
            for delivery in self._waiting
            if through is None or delivery <= through
        ]
