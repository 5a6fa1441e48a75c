"""Streaming position jobs: stateful speed calculation, deduplication and latest position per satellite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orbitrail.operators.envelopes import ARRIVAL_ORDER, with_position_index
from orbitrail.operators.slices import slice_hot_keys, with_preceding_aggregate
from orbitrail.operators.speed import speed_since_previous
from orbitrail.schemas import (
    BIGINT,
    BOOLEAN,
    DATETIME,
    DOUBLE,
    INT,
    COORDINATE_FIELDS,
    STRING,
    TableDefinition,
    struct_of,
)
from orbitrail.sources.capture import read_table
from orbitrail.sources.commits import CommitFolder
from orbitrail.sources.keyed_table import ParquetTable
from orbitrail.sources.workspace import cached
from orbitrail.streaming.batches import BatchStateStore, Progress, start_foreach_batch
from orbitrail.streaming.lateness import is_late, drop_late_rows
from orbitrail.streaming.replay import Replay

_LOCATION_COLUMNS = ["satid", "timestamp", "satlatitude", "satlongitude"]
_DETAIL_FIELDS = {"satname": STRING, **COORDINATE_FIELDS, "eclipsed": BOOLEAN}
_FIX_ID_FIELDS = {"fix_id": BIGINT, "position_index": INT}
_SPEED_STATE_SCHEMA = struct_of(
    timestamp=INT,
    arrived_at=DATETIME,
    **_FIX_ID_FIELDS,
    satlatitude=DOUBLE,
    satlongitude=DOUBLE,
    satid=BIGINT,
)

SPEEDS = struct_of(**_FIX_ID_FIELDS, satid=BIGINT, timestamp=INT, speed_km_s=DOUBLE)
DEDUPLICATED_POSITIONS = struct_of(
    satid=BIGINT, timestamp=INT, **_FIX_ID_FIELDS, arrived_at=DATETIME, **_DETAIL_FIELDS
)
LATEST_POSITIONS = TableDefinition(
    struct_of(
        satid=BIGINT,
        **_FIX_ID_FIELDS,
        timestamp=INT,
        **_DETAIL_FIELDS,
        fixes_seen=BIGINT,
    ),
    key=("satid",),
)


def start_continuous_speed(
    feed_df: DataFrame, sink: CommitFolder, config: Progress
) -> StreamingQuery:
    """Write each feed row exactly once, with its speed computed from the latest position that arrived before it.

    The latest position per satellite persists across batches and restarts. It is a running maximum by timestamp,
    so an out-of-order row gets a null speed and never overwrites newer state.
    """
    state_store = BatchStateStore(
        feed_df.sparkSession, config, "newest_positions", _SPEED_STATE_SCHEMA
    )
    position = F.struct(*_SPEED_STATE_SCHEMA.names)
    has_location = F.expr(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in _LOCATION_COLUMNS)
    )

    def compute_speeds(batch_df: DataFrame, load_id: str) -> None:
        new_df = batch_df.withColumn("is_new", F.lit(True))
        with cached(
            new_df.unionByName(state_store.before(load_id), allowMissingColumns=True)
        ) as combined_df:
            order_cols = ["is_new", *ARRIVAL_ORDER]
            sliced_df = slice_hot_keys(combined_df, ["satid"], order_cols)
            with_previous_df = with_preceding_aggregate(
                sliced_df,
                ["satid"],
                order_cols,
                "previous",
                F.when(has_location, position),
            )
            speeds_df = with_previous_df.withColumn(
                "speed_km_s", speed_since_previous()
            )
            sink.append_once(speeds_df.where("is_new").select(SPEEDS.names), load_id)
            latest_df = (
                combined_df.where(has_location)
                .groupBy("satid")
                .agg(F.max(position).alias("newest"))
            )
            state_store.save(latest_df.select("newest.*"), load_id)

    return start_foreach_batch(with_position_index(feed_df), compute_speeds, config)


def start_deduplication(
    feed_df: DataFrame,
    deduped_sink: CommitFolder,
    rejected_sink: CommitFolder,
    config: Progress,
) -> StreamingQuery:
    """Emit the first row per ``(satid, timestamp)`` immediately; route late and null-key rows to ``rejected_sink``.

    Uses an aggregation instead of ``dropDuplicates``, which keeps an arbitrary row within a batch and does not
    partially aggregate before the shuffle. In streaming, ``current_timestamp`` is constant per batch, even across
    retries, so a key is new if it has only one distinct batch timestamp. This holds even if the clock moves backwards.
    """
    feed_df = with_position_index(feed_df)
    has_key = F.col("satid").isNotNull() & F.col("timestamp").isNotNull()
    deduped_df = (
        drop_late_rows(feed_df.where(has_key))
        .withColumn("batch", F.current_timestamp())
        .groupBy("event_time", "satid")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER, "timestamp", *_DETAIL_FIELDS)).alias(
                "first"
            ),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .where("is_new")
        .select("satid", "first.*")
        .select(*DEDUPLICATED_POSITIONS.names, F.lit(True).alias("passes"))
    )
    rejected_df = feed_df.where(~has_key | is_late()).select(
        *DEDUPLICATED_POSITIONS.names, F.lit(False).alias("passes")
    )

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            # Spark commits state only if the batch is consumed, so force evaluation even if both sinks already have it.
            batch_df.count()
            deduped_sink.append_once(
                batch_df.where("passes").select(DEDUPLICATED_POSITIONS.names), load_id
            )
            rejected_sink.append_once(
                batch_df.where("NOT passes").select(DEDUPLICATED_POSITIONS.names),
                load_id,
            )

    return start_foreach_batch(
        deduped_df.unionByName(rejected_df), write_batch, config, mode="update"
    )


def start_latest_positions(
    feed_df: DataFrame, table: ParquetTable, config: Progress
) -> StreamingQuery:
    """Upsert each satellite's latest non-null position. Late rows are counted but never overwrite a newer position."""
    latest_df = (
        with_position_index(feed_df)
        .dropna(subset=_LOCATION_COLUMNS)
        .groupBy("satid")
        .agg(
            F.max(F.struct("timestamp", *ARRIVAL_ORDER, *_DETAIL_FIELDS)).alias(
                "newest"
            ),
            F.count("*").alias("fixes_seen"),
        )
        .select("satid", "newest.*", "fixes_seen")
    )
    return start_foreach_batch(latest_df, table.upsert, config, mode="update")


def stream_stateful_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with a mid-stream restart and return speeds computed across batch boundaries."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "position_feed"))
    sink = CommitFolder(spark, f"{replay.workspace}/speeds")
    replay.play_with_restart(
        lambda: start_continuous_speed(replay.stream(), sink, replay.progress)
    )
    return sink.read(SPEEDS).drop("position_index")


def stream_deduplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed with a mid-stream restart and return positions deduplicated by satellite and timestamp."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "position_feed"))
    deduped_sink = CommitFolder(spark, f"{replay.workspace}/passed")
    rejected_sink = CommitFolder(spark, f"{replay.workspace}/set_aside")
    replay.play_with_restart(
        lambda: start_deduplication(
            replay.stream(), deduped_sink, rejected_sink, replay.progress
        )
    )
    return deduped_sink.read(DEDUPLICATED_POSITIONS).drop("position_index")


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return the latest position for each satellite."""
    replay = Replay.by_arrival(read_table(spark, data_dir, "position_feed"))
    table = ParquetTable(
        spark, f"{replay.workspace}/latest_positions", LATEST_POSITIONS
    )
    replay.play(start_latest_positions(replay.stream(), table, replay.progress))
    return table.read().drop("position_index")
