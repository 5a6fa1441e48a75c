"""Offset gap detection for lost topic records, which the source skips silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitrail.operators.slices import slice_hot_keys, with_previous_row
from orbitrail.schemas import BIGINT, DATETIME, INT, struct_of
from orbitrail.sources.commits import CommitFolder
from orbitrail.streaming.batches import BatchStateStore, Progress

LOST_RANGES = struct_of(
    topic_partition=INT,
    first_lost=BIGINT,
    last_lost=BIGINT,
    lost_count=BIGINT,
    resumed_message_id=BIGINT,
    resumed_at=DATETIME,
)
_LAST_OFFSETS = struct_of(topic_partition=INT, msg_offset=BIGINT)


def find_lost_ranges(offsets_df: DataFrame) -> DataFrame:
    """Return the offset gaps within each topic partition, along with the first record after each gap."""
    offset = F.col("msg_offset")
    previous_offset = F.col("previous.msg_offset")
    key_cols = ["topic_partition"]
    order_cols = ["msg_offset", "message_id"]
    return (
        with_previous_row(
            slice_hot_keys(offsets_df, key_cols, order_cols), key_cols, order_cols
        )
        .where(offset - previous_offset > 1)
        .select(
            "topic_partition",
            (previous_offset + 1).alias("first_lost"),
            (offset - 1).alias("last_lost"),
            (offset - previous_offset - 1).alias("lost_count"),
            F.col("message_id").alias("resumed_message_id"),
            F.col("arrived_at").alias("resumed_at"),
        )
    )


class OffsetGapMonitor:
    """Records offset gaps for each micro-batch, including gaps between consecutive batches."""

    def __init__(self, lost_ranges: CommitFolder, config: Progress):
        self._lost_ranges = lost_ranges
        self._last_offsets = BatchStateStore(
            lost_ranges.spark, config, "last_offsets", _LAST_OFFSETS
        )

    def check(self, messages_df: DataFrame, load_id: str) -> None:
        """Record the gaps that end in this batch exactly once, and save the maximum offset per partition."""
        last_offsets_df = self._last_offsets.before(load_id)
        batch_offsets_df = messages_df.select(
            "topic_partition", "msg_offset", "message_id", "arrived_at"
        )
        offsets_df = batch_offsets_df.unionByName(
            last_offsets_df, allowMissingColumns=True
        )
        self._lost_ranges.append_once(find_lost_ranges(offsets_df), load_id)
        max_offsets_df = offsets_df.groupBy("topic_partition").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        self._last_offsets.save(max_offsets_df, load_id)
