"""Late-data filtering and watermarks for state eviction in the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitrail.functions import ColumnOrName, as_column
from orbitrail.functions.utc import BATCH_S, epoch_seconds, add_seconds, utc_datetime
from orbitrail.plans.intake.feed import LATE_AFTER_S


def is_late(arrived_at: ColumnOrName = "arrived_at") -> Column:
    """Return whether ``arrived_at`` is more than ``LATE_AFTER_S`` seconds after the row's ``timestamp``."""
    return as_column(arrived_at) > add_seconds(utc_datetime("timestamp"), LATE_AFTER_S)


def drop_late_rows(feed_df: DataFrame) -> DataFrame:
    """Drop late rows from a streaming feed and add a watermarked ``event_time`` column derived from ``timestamp``.

    Positions are predicted ahead of time, so with only an event-time watermark, one future-dated row could
    make all others look late. A second branch of the stream emits no rows but carries an arrival-time
    watermark. Spark uses the minimum of the two, so state is evicted only once every row that could
    still update it would be late.
    """
    watermark_delay = f"{LATE_AFTER_S + BATCH_S} seconds"
    arrival_time = F.timestamp_seconds(epoch_seconds("arrived_at"))
    on_time_df = feed_df.where(~is_late()).withColumn(
        "event_time", F.timestamp_seconds("timestamp")
    )
    on_time_df = on_time_df.withWatermark("event_time", watermark_delay)
    arrival_watermark_df = feed_df.withColumn("event_time", arrival_time).withWatermark(
        "event_time", watermark_delay
    )
    return on_time_df.unionByName(
        arrival_watermark_df.where(F.col("event_time") != arrival_time)
    )
