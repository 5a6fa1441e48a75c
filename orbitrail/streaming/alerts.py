"""Streaming alerts for satellite altitude breaches, data gaps and close approaches."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitrail.functions.geometry import km_to_rounded_metres
from orbitrail.functions.utc import (
    HOUR_S,
    epoch_seconds,
    period_number,
    period_start,
    add_seconds,
)
from orbitrail.operators.envelopes import ARRIVAL_ORDER, with_position_index
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.operators.points import MAX_GAP_S, has_position_key, has_valid_position
from orbitrail.operators.proximity import find_close_pairs
from orbitrail.schemas import (
    BIGINT,
    BOOLEAN,
    DAILY_STATS,
    DATETIME,
    DOUBLE,
    INT,
    COORDINATE_COLUMNS,
    COORDINATE_FIELDS,
    STRING,
    TableDefinition,
    struct_of,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable, ServingTable
from orbitrail.sources.workspace import cached
from orbitrail.streaming.batches import (
    BatchStateStore,
    Progress,
    upsert_totals,
    start_foreach_batch,
)
from orbitrail.streaming.lateness import is_late
from orbitrail.streaming.replay import Replay

RANGE_DAYS = 7
ALTITUDE_MARGIN_M = 2000

ORBIT_ALERTS = TableDefinition(
    struct_of(
        satid=BIGINT,
        hour_start=DATETIME,
        direction=STRING,
        breaches=BIGINT,
        first_ts=INT,
        max_excess_m=BIGINT,
    ),
    key=("satid", "hour_start", "direction"),
)
SILENCE_ALERTS = TableDefinition(
    struct_of(
        satid=BIGINT, last_heard_at=DATETIME, alert_at=DATETIME, resumed_at=DATETIME
    ),
    key=("satid", "last_heard_at"),
)
PROXIMITY_ALERTS = struct_of(
    satid_a=BIGINT,
    satid_b=BIGINT,
    timestamp=INT,
    distance_km=DOUBLE,
    detected_at=DATETIME,
)

LAST_HEARD = struct_of(satid=BIGINT, last_heard_at=DATETIME, alerted=BOOLEAN)
RECENT_POINTS = struct_of(
    satid=BIGINT,
    timestamp=INT,
    arrived_at=DATETIME,
    fix_id=BIGINT,
    position_index=INT,
    **COORDINATE_FIELDS,
)


def recent_altitude_ranges(daily_stats_df: DataFrame) -> DataFrame:
    """Return each satellite's ``floor_km`` and ``ceiling_km`` over its last ``RANGE_DAYS`` days with a valid range."""
    recency_rank = F.row_number().over(
        Window.partitionBy("satid").orderBy(F.desc("day"))
    )
    return (
        daily_stats_df.where(
            (F.col("min_altitude") > 0) & F.col("max_altitude").isNotNull()
        )
        .withColumn("age", recency_rank)
        .where(F.col("age") <= RANGE_DAYS)
        .groupBy("satid")
        .agg(
            F.min("min_altitude").alias("floor_km"),
            F.max("max_altitude").alias("ceiling_km"),
        )
    )


def find_breaches(positions_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return an ``ORBIT_ALERTS`` row for each position more than 2 km outside its satellite's altitude range."""
    altitude = F.col("sataltitude")
    excess_km = F.create_map(
        F.lit("above"),
        altitude - F.col("ceiling_km"),
        F.lit("below"),
        F.col("floor_km") - altitude,
    )
    return (
        positions_df.where(has_position_key() & (altitude > 0))
        .join(ranges_df, "satid")
        .where(~altitude.between(F.col("floor_km"), F.col("ceiling_km")))
        .select(
            "satid", "timestamp", F.explode(excess_km).alias("direction", "excess_km")
        )
        .select(
            "satid",
            period_start("timestamp", HOUR_S).alias("hour_start"),
            "direction",
            F.lit(1).alias("breaches"),
            F.col("timestamp").alias("first_ts"),
            km_to_rounded_metres(F.col("excess_km")).alias("max_excess_m"),
        )
        .where(F.col("max_excess_m") > ALTITUDE_MARGIN_M)
    )


def start_orbit_alerts(
    feed_df: DataFrame,
    stats_table: ServingTable,
    alerts: ParquetTable,
    checkpoint: Progress,
) -> StreamingQuery:
    """Count positions more than 2 km outside the recent altitude range, per satellite, hour and direction.

    Ranges are reloaded whenever ``stats_table`` changes, so normal orbital decay does not trigger alerts.
    """
    agg_exprs = [
        F.sum("breaches").alias("breaches"),
        F.min("first_ts").alias("first_ts"),
        F.max("max_excess_m").alias("max_excess_m"),
    ]

    @lru_cache(maxsize=1)
    def load_ranges(revision: int) -> DataFrame:
        return broadcast_if_small(recent_altitude_ranges(stats_table.read()))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        breaches_df = find_breaches(batch_df, load_ranges(stats_table.revision()))
        upsert_totals(
            alerts,
            breaches_df.groupBy(*ORBIT_ALERTS.key).agg(*agg_exprs),
            agg_exprs,
            load_id,
        )

    return start_foreach_batch(
        feed_df.select("satid", "timestamp", "sataltitude"), process_batch, checkpoint
    )


def start_silence_alerts(
    feed_df: DataFrame, alerts: ParquetTable, checkpoint: Progress
) -> StreamingQuery:
    """Open an alert when a satellite has no data for three poll intervals, and close it when data resumes.

    The current time is the latest arrival time of any row, not the wall clock, so replays are deterministic.
    """
    state = BatchStateStore(feed_df.sparkSession, checkpoint, "last_heard", LAST_HEARD)
    arrival_window = Window.partitionBy("satid").orderBy(
        F.col("heard_from").asc_nulls_first()
    )
    resumed_at = F.col("resumed_at")
    alert_at = add_seconds("last_heard_at", MAX_GAP_S)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        # A gap long enough to alert cannot fit within one period, so only each period's first and last arrival matter.
        grouped = batch_df.groupBy(
            "satid",
            period_number(epoch_seconds("arrived_at"), MAX_GAP_S).alias("period"),
        )
        spans_df = (
            grouped.agg(
                F.min("arrived_at").alias("heard_from"),
                F.max("arrived_at").alias("last_heard_at"),
            )
            .withColumn("alerted", F.lit(False))
            .unionByName(state.before(load_id), allowMissingColumns=True)
            .withColumn("resumed_at", F.lead("heard_from").over(arrival_window))
            .withColumn("last_heard_at", F.max("last_heard_at").over(arrival_window))
        )
        with cached(spans_df):
            latest_arrival = F.lit(
                spans_df.agg(F.max("last_heard_at").cast("string")).first()[0]
            ).cast(DATETIME)
            is_gap = F.coalesce(resumed_at, latest_arrival) > alert_at
            needs_upsert = (
                F.col("satid").isNotNull()
                & is_gap
                & (resumed_at.isNotNull() | ~F.col("alerted"))
            )
            alerts.upsert(
                spans_df.where(needs_upsert).withColumn("alert_at", alert_at), load_id
            )
            state.save(
                spans_df.where(resumed_at.isNull()).withColumn("alerted", is_gap),
                load_id,
            )

    return start_foreach_batch(
        feed_df.select("satid", "arrived_at"), process_batch, checkpoint
    )


def start_proximity_alerts(
    feed_df: DataFrame, alerts: CommitFolder, checkpoint: Progress
) -> StreamingQuery:
    """Write one alert per second for each pair of satellites within 50 km, as soon as both positions arrive.

    The first row per satellite and timestamp is kept in state until any matching row would count as late data.
    """
    state = BatchStateStore(
        feed_df.sparkSession, checkpoint, "recent_points", RECENT_POINTS
    )
    valid_df = with_position_index(feed_df).where(
        F.col("satid").isNotNull() & has_valid_position() & ~is_late()
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        state_df = state.before(load_id).withColumn("is_new", F.lit(False))
        points_df = (
            batch_df.withColumn("is_new", F.lit(True))
            .unionByName(state_df)
            .groupBy("timestamp", "satid")
            .agg(
                F.min(F.struct("is_new", *ARRIVAL_ORDER, *COORDINATE_COLUMNS)).alias(
                    "first"
                )
            )
            .select("timestamp", "satid", "first.*")
        )
        with cached(points_df):
            new_times_df = broadcast_if_small(
                points_df.where("is_new").select("timestamp").distinct()
            )
            new_alerts_df = (
                find_close_pairs(
                    points_df.join(new_times_df, "timestamp", "left_semi"),
                    carry=["is_new", "arrived_at"],
                )
                .where(F.col("is_new_a") | F.col("is_new_b"))
                .withColumn("detected_at", F.greatest("arrived_at_a", "arrived_at_b"))
            )
            alerts.append_once(new_alerts_df.select(PROXIMITY_ALERTS.names), load_id)
            latest_arrival = points_df.agg(F.max("arrived_at")).scalar()
            state.save(points_df.where(~is_late(latest_arrival)), load_id)

    return start_foreach_batch(
        valid_df.select(RECENT_POINTS.names), process_batch, checkpoint
    )


def stream_orbit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed against the stored altitude ranges and return the resulting alerts."""
    feed_df = read_table(spark, data_dir, "position_feed")
    replay = Replay.by_arrival(
        feed_df.select("arrived_at", "satid", "timestamp", "sataltitude")
    )
    daily_stats_df = read_table(spark, data_dir, "served_daily_stats")
    stats_table = ParquetTable.holding(
        daily_stats_df, f"{replay.workspace}/daily_stats", DAILY_STATS
    )
    alerts = ParquetTable(spark, f"{replay.workspace}/orbit_alerts", ORBIT_ALERTS)
    replay.play(
        start_orbit_alerts(replay.stream(), stats_table, alerts, replay.progress)
    )
    return alerts.read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with a mid-stream restart and return all silence alerts, both open and closed."""
    replay = Replay.by_arrival(
        read_table(spark, data_dir, "position_feed").select("arrived_at", "satid")
    )
    alerts = ParquetTable(spark, f"{replay.workspace}/silence_alerts", SILENCE_ALERTS)
    replay.play_with_restart(
        lambda: start_silence_alerts(replay.stream(), alerts, replay.progress)
    )
    return alerts.read()


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return an alert for each second in which two satellites were within 50 km."""
    replay = Replay.by_arrival(
        read_table(spark, data_dir, "position_feed").drop("satname", "eclipsed")
    )
    alerts = CommitFolder(spark, f"{replay.workspace}/proximity_alerts")
    replay.play(start_proximity_alerts(replay.stream(), alerts, replay.progress))
    return alerts.read(PROXIMITY_ALERTS)
