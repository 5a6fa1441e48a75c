"""Streaming jobs that update statistics incrementally, without waiting for the batch job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitrail.functions.utc import utc_date, utc_datetime
from orbitrail.operators.envelopes import (
    ARRIVAL_ORDER,
    messages_to_feed,
    with_position_index,
)
from orbitrail.operators.figures import (
    is_servable,
    rollup_aggregates,
    position_aggregates,
)
from orbitrail.operators.speed import with_batch_speed
from orbitrail.schemas import (
    BIGINT,
    DATE,
    DATETIME,
    DOUBLE,
    STATS_FIELDS,
    STRING,
    TableDefinition,
    struct_of,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.workspace import cached
from orbitrail.streaming.batches import Progress, upsert_totals, start_foreach_batch
from orbitrail.streaming.lateness import is_late, drop_late_rows
from orbitrail.streaming.replay import Replay
from orbitrail.streaming.windows import WindowedQuery

log = logging.getLogger(__name__)

LIVE_DAILY_STATS = TableDefinition(
    struct_of(satid=BIGINT, day=DATE, **STATS_FIELDS), key=("satid", "day")
)
WINDOW_STATS = TableDefinition(
    struct_of(
        satid=BIGINT,
        window_start=DATETIME,
        fixes=BIGINT,
        avg_altitude=DOUBLE,
        min_altitude=DOUBLE,
        max_altitude=DOUBLE,
        eclipsed_fixes=BIGINT,
    ),
    key=("satid", "window_start"),
)
LATE_COUNTS = struct_of(load_id=STRING, late_rows=BIGINT)


def start_window_stats(
    feed_df: DataFrame,
    table: ParquetTable,
    late_counts_sink: CommitFolder,
    config: Progress,
) -> StreamingQuery:
    """Aggregate altitude and eclipse statistics per satellite over 10-minute windows that slide every 5 minutes.

    Open windows are upserted as they change and evicted from state once only late rows could update them. Each
    batch that drops late rows logs the count and appends it to ``late_counts_sink``.
    """
    stats_df = (
        drop_late_rows(feed_df)
        .where(F.col("satid").isNotNull() & (F.col("sataltitude") > 0))
        .groupBy("satid", F.window("event_time", "10 minutes", "5 minutes"))
        .agg(
            F.count("*").alias("fixes"),
            F.avg("sataltitude").alias("avg_altitude"),
            F.min("sataltitude").alias("min_altitude"),
            F.max("sataltitude").alias("max_altitude"),
            F.count_if("eclipsed").alias("eclipsed_fixes"),
        )
        .withColumn("window_start", utc_datetime(F.unix_seconds("window.start")))
    )
    late_df = feed_df.where(is_late()).select(F.lit(True).alias("is_late"))

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            table.upsert(batch_df.where(F.col("is_late").isNull()), load_id)
            if late_count := batch_df.where("is_late").count():
                log.info(
                    "load %s: %d rows came too late for their windows",
                    load_id,
                    late_count,
                )
                cols = {"load_id": F.lit(load_id), "late_rows": F.lit(late_count)}
                late_counts_sink.append_once(
                    late_counts_sink.spark.range(1).withColumns(cols).to(LATE_COUNTS),
                    load_id,
                )

    return start_foreach_batch(
        stats_df.unionByName(late_df, allowMissingColumns=True),
        write_batch,
        config,
        mode="update",
    )


def count_late_rows(late_counts_sink: CommitFolder) -> int:
    """Return the total number of late rows dropped across all runs of :func:`start_window_stats`."""
    return (
        late_counts_sink.read(LATE_COUNTS)
        .agg(F.zeroifnull(F.sum("late_rows")))
        .first()[0]
    )


def start_daily_stats(
    feed_df: DataFrame, table: ParquetTable, config: Progress
) -> WindowedQuery:
    """Update daily statistics incrementally, computing speeds as ingest does. Late rows update their event date."""

    def upsert_daily_totals(
        positions_df: DataFrame, load_id: str, may_be_retry: bool
    ) -> None:
        servable_df = with_batch_speed(positions_df, ARRIVAL_ORDER[1:]).where(
            is_servable()
        )
        daily_groups = servable_df.groupBy("satid", utc_date("timestamp").alias("day"))
        upsert_totals(
            table,
            daily_groups.agg(*position_aggregates()),
            rollup_aggregates(),
            load_id,
        )

    return WindowedQuery(
        with_position_index(feed_df).drop("satname", "eclipsed"),
        upsert_daily_totals,
        config,
    )


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return per-satellite statistics over 10-minute event-time windows."""
    feed_df = read_table(spark, data_dir, "position_feed")
    replay = Replay.by_arrival(
        feed_df.select("arrived_at", "satid", "timestamp", "sataltitude", "eclipsed")
    )
    table = ParquetTable(spark, f"{replay.workspace}/window_stats", WINDOW_STATS)
    late_counts_sink = CommitFolder(spark, f"{replay.workspace}/late_counts")
    replay.play(
        start_window_stats(replay.stream(), table, late_counts_sink, replay.progress)
    )
    log.info(
        "%d rows came too late for their windows", count_late_rows(late_counts_sink)
    )
    return table.read()


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the incrementally computed daily statistics."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "topic_messages"))
    table = ParquetTable(spark, f"{replay.workspace}/daily_stats", LIVE_DAILY_STATS)
    replay.play(
        start_daily_stats(messages_to_feed(replay.stream()), table, replay.progress)
    )
    return table.read()
