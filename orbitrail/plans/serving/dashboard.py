"""Views of the serving tables for a live dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.utc import epoch_seconds, utc_date
from orbitrail.operators.figures import position_aggregates
from orbitrail.operators.points import (
    MAX_GAP_S,
    has_position_key,
    has_valid_coordinates,
    current_fix,
    unbroken,
)
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import (
    slice_hot_keys,
    slice_by_day,
    with_preceding_aggregate,
    with_row_number,
)
from orbitrail.schemas import STATS_FIELDS, COORDINATE_COLUMNS
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed


def _drop_null_coordinates(served: DataFrame) -> DataFrame:
    return served.where(
        F.col("satlatitude").isNotNull() & F.col("satlongitude").isNotNull()
    )


def get_latest_positions(served: DataFrame) -> DataFrame:
    """Return each satellite's latest row with coordinates, and its age relative to the fleet's latest such row."""
    positions = _drop_null_coordinates(served)
    latest_position = F.max(
        F.struct("timestamp", "satname", *COORDINATE_COLUMNS, "eclipsed", "speed_km_s")
    )
    max_timestamp = positions.agg(F.max("timestamp").cast("long")).scalar()
    return (
        positions.groupBy("satid")
        .agg(latest_position.alias("newest"))
        .select("satid", "newest.*")
        .withColumn("age_s", max_timestamp - F.col("timestamp"))
        .withColumn("stale", F.col("age_s") > MAX_GAP_S)
    )


def merge_batch_and_live_stats(batch_stats: DataFrame, served: DataFrame) -> DataFrame:
    """Union daily batch statistics with those computed from served positions after each satellite's last batch day."""
    last_batch_days = batch_stats.groupBy("satid").agg(
        F.max("day").alias("stored_until")
    )
    live_stats = (
        served.where(F.col("speed_km_s").isNotNull())
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(*position_aggregates())
        .join(last_batch_days, "satid", "left")
        .where(F.col("stored_until").isNull() | (F.col("day") > F.col("stored_until")))
    )
    columns = ["satid", "day", *STATS_FIELDS]
    return batch_stats.select(*columns, F.lit("batch").alias("layer")).unionByName(
        live_stats.select(*columns, F.lit("live").alias("layer"))
    )


def _concat_in_time_order(parts: Column) -> Column:
    """Aggregate (``timestamp``, ``text``) structs into the earliest timestamp and the texts joined in time order."""
    texts = F.sort_array(F.collect_list(parts))["text"]
    return F.struct(
        F.min(parts["timestamp"]).alias("timestamp"),
        F.array_join(texts, ",").alias("text"),
    )


def build_map_segments(served: DataFrame) -> DataFrame:
    """Build ground track polylines for a map, split at gaps and at the antimeridian.

    ``line`` is a JSON array of [longitude, latitude] pairs. It is pre-aggregated per day, so a long
    segment is merged from serialized strings rather than from individual points.
    """

    def is_same_segment(previous: Column, current: Column) -> Column:
        return unbroken(previous, current) & (
            F.abs(current["satlongitude"] - previous["satlongitude"]) <= 180
        )

    latitude = F.col("satlatitude")
    longitude = F.col("satlongitude")
    pair_json = F.concat(
        F.lit("["),
        longitude.cast("string"),
        F.lit(","),
        latitude.cast("string"),
        F.lit("]"),
    )
    bounds = {
        "min_latitude": Measure(F.min, latitude),
        "max_latitude": Measure(F.max, latitude),
        "min_longitude": Measure(F.min, longitude),
        "max_longitude": Measure(F.max, longitude),
    }
    pairs = Measure(
        _concat_in_time_order, F.struct("timestamp", pair_json.alias("text"))
    )
    segment_spec = RunSpec(
        continues=is_same_segment,
        fields=["satlongitude"],
        measures={**bounds, "pairs": pairs},
    )
    segments = segment_spec.find(
        slice_by_day(served.where(has_position_key() & has_valid_coordinates()))
    ).select(
        "satid",
        F.col("first.timestamp").alias("start_ts"),
        F.col("last.timestamp").alias("end_ts"),
        F.col("size").alias("points"),
        *bounds,
        F.concat(F.lit("["), "pairs.text", F.lit("]")).alias("line"),
    )
    segments_by_day = slice_by_day(checkpointed(segments), "start_ts")
    numbered = with_row_number(segments_by_day, ["satid"], ["start_ts"], "segment_no")
    return numbered.select("satid", "segment_no", *segments.drop("satid").columns)


def join_positions_as_of(polls: DataFrame, served: DataFrame) -> DataFrame:
    """Join each poll to its satellite's latest position with coordinates at or before the poll, regardless of age.

    Polls and positions are unioned into one timeline per satellite to avoid a range join.
    """
    positions = _drop_null_coordinates(served).select(
        "satid",
        F.col("timestamp").cast("long").alias("second"),
        current_fix().alias("fix"),
    )
    poll_times = polls.select(
        "satid", epoch_seconds("polled_at").alias("second"), "poll_id"
    )

    # Positions have a null poll_id, so they sort before polls in the same second.
    keys, order_by = ["satid"], ["second", "poll_id"]
    timeline = slice_hot_keys(
        positions.unionByName(poll_times, allowMissingColumns=True), keys, order_by
    )
    return (
        with_preceding_aggregate(timeline, keys, order_by, "fix", F.col("fix"))
        .where(F.col("poll_id").isNotNull())
        .select(
            "poll_id",
            "satid",
            F.col("fix.timestamp").alias("known_ts"),
            (F.col("second") - F.col("fix.timestamp")).alias("age_s"),
            *(f"fix.{name}" for name in COORDINATE_COLUMNS),
        )
    )


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's latest served position and its staleness."""
    return get_latest_positions(read_table(spark, data_dir, "served_positions"))


def combined_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics from the batch layer, using live positions for days it has not yet processed."""
    batch_stats = read_table(spark, data_dir, "served_daily_stats")
    return merge_batch_and_live_stats(
        batch_stats, read_table(spark, data_dir, "served_positions")
    )


def map_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served ground tracks as polylines for a map."""
    return build_map_segments(read_table(spark, data_dir, "served_positions"))


def last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position at the time of each poll, as a fallback for failed polls."""
    polls = read_table(spark, data_dir, "poll_log")
    return join_positions_as_of(polls, read_table(spark, data_dir, "served_positions"))
