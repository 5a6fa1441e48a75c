"""Registry of named streaming jobs, each writing to a single output directory."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.streaming import alerts, live_positions, live_statistics
from orbitrail.streaming.batches import Progress
from orbitrail.streaming.windows import WindowedQuery


class LiveJob(StrEnum):
    """A streaming job that reads the position feed and writes to a keyed table or an append-only sink."""

    SPEEDS = "speeds"
    DEDUPLICATION = "deduplication"
    LATEST_POSITIONS = "latest-positions"
    WINDOW_STATS = "window-stats"
    DAILY_STATS = "daily-stats"
    ORBIT_ALERTS = "orbit-alerts"
    SILENCE_ALERTS = "silence-alerts"
    PROXIMITY_ALERTS = "proximity-alerts"

    def start(
        self,
        feed_df: DataFrame,
        folder: str,
        config: Progress,
        stats_table: ServingTable | None = None,
    ) -> StreamingQuery | WindowedQuery:
        """Start the job. ``stats_table`` holds daily statistics and is required only for orbit alerts."""
        spark = feed_df.sparkSession
        sink = (
            ParquetTable(spark, folder, _TABLE_DEFINITIONS[self])
            if self in _TABLE_DEFINITIONS
            else CommitFolder(spark, folder)
        )
        match self:
            case LiveJob.SPEEDS:
                return live_positions.start_continuous_speed(feed_df, sink, config)
            case LiveJob.DEDUPLICATION:
                rejected_sink = CommitFolder(spark, f"{folder}/set_aside")
                return live_positions.start_deduplication(
                    feed_df, sink, rejected_sink, config
                )
            case LiveJob.LATEST_POSITIONS:
                return live_positions.start_latest_positions(feed_df, sink, config)
            case LiveJob.WINDOW_STATS:
                late_counts_sink = CommitFolder(spark, f"{folder}/late_counts")
                return live_statistics.start_window_stats(
                    feed_df, sink, late_counts_sink, config
                )
            case LiveJob.DAILY_STATS:
                return live_statistics.start_daily_stats(feed_df, sink, config)
            case LiveJob.ORBIT_ALERTS:
                return alerts.start_orbit_alerts(feed_df, stats_table, sink, config)
            case LiveJob.SILENCE_ALERTS:
                return alerts.start_silence_alerts(feed_df, sink, config)
            case LiveJob.PROXIMITY_ALERTS:
                return alerts.start_proximity_alerts(feed_df, sink, config)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the job's current output."""
        if self in _TABLE_DEFINITIONS:
            return ParquetTable(spark, folder, _TABLE_DEFINITIONS[self]).read()
        return CommitFolder(spark, folder).read(_APPEND_SCHEMAS[self])


_TABLE_DEFINITIONS = {
    LiveJob.LATEST_POSITIONS: live_positions.LATEST_POSITIONS,
    LiveJob.WINDOW_STATS: live_statistics.WINDOW_STATS,
    LiveJob.DAILY_STATS: live_statistics.LIVE_DAILY_STATS,
    LiveJob.ORBIT_ALERTS: alerts.ORBIT_ALERTS,
    LiveJob.SILENCE_ALERTS: alerts.SILENCE_ALERTS,
}
_APPEND_SCHEMAS = {
    LiveJob.SPEEDS: live_positions.SPEEDS,
    LiveJob.DEDUPLICATION: live_positions.DEDUPLICATED_POSITIONS,
    LiveJob.PROXIMITY_ALERTS: alerts.PROXIMITY_ALERTS,
}
