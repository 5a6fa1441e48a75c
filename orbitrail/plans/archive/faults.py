"""Data quality audits for archived positions and speeds. Duplicate rows do not affect what is flagged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orbitrail.functions.geometry import (
    ESCAPE_SPEED_KM_S,
    great_circle_km,
    elapsed_s,
    orbit_radius,
)
from orbitrail.functions.utc import period_number
from orbitrail.operators.points import (
    has_position_key,
    speed_readings,
    current_fix,
    track_points,
    with_neighbours,
)
from orbitrail.operators.projections import with_computed_once
from orbitrail.operators.runs import RunSpec
from orbitrail.operators.slices import slice_by_day
from orbitrail.schemas import COORDINATE_COLUMNS
from orbitrail.sources.capture import read_table

MIN_FROZEN_POINTS = 3

BASELINE_S = 600
MIN_BASELINE_READINGS = 5
ANOMALY_DEVIATIONS = 3
ANOMALY_FLOOR_KM_S = 0.05


def find_conflicts(archive: DataFrame) -> DataFrame:
    """Find ``(satid, timestamp)`` keys with conflicting positions and report the spread of each coordinate."""
    spreads = dict(
        zip(
            ["latitude_spread", "longitude_spread", "altitude_spread"],
            COORDINATE_COLUMNS,
        )
    )
    return (
        archive.where(has_position_key())
        .dropna(subset=COORDINATE_COLUMNS)
        .groupBy("satid", "timestamp", *COORDINATE_COLUMNS)
        .count()
        .groupBy("satid", "timestamp")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            *(
                (F.max(column) - F.min(column)).alias(name)
                for name, column in spreads.items()
            ),
        )
        .where(F.col("versions") > 1)
    )


def find_spikes(archive: DataFrame) -> DataFrame:
    """Find points whose inbound and outbound speeds exceed escape speed while the speed between neighbours does not."""
    prev_fix = F.col("previous")
    curr_fix = current_fix()
    next_fix = F.col("next")

    def compute_speed(start: Column, end: Column) -> Column:
        return great_circle_km(start, end, orbit_radius()) / elapsed_s(start, end)

    def filter_above_escape_speed(
        points: DataFrame, name: str, start: Column, end: Column
    ) -> DataFrame:
        return with_computed_once(points, {name: compute_speed(start, end)}).where(
            F.col(name) > ESCAPE_SPEED_KM_S
        )

    inbound_outliers = filter_above_escape_speed(
        with_neighbours(track_points(archive)), "speed_in", prev_fix, curr_fix
    )
    candidates = filter_above_escape_speed(
        inbound_outliers, "speed_out", curr_fix, next_fix
    )
    return (
        with_computed_once(
            candidates, {"speed_across": compute_speed(prev_fix, next_fix)}
        )
        .where(F.col("speed_across") <= ESCAPE_SPEED_KM_S)
        .select("satid", "timestamp", "speed_in", "speed_out", "speed_across")
    )


def find_frozen_runs(archive: DataFrame) -> DataFrame:
    """Find runs of consecutive track points with identical coordinates.

    Only the few points with the same coordinates as a neighbour are grouped into runs.
    """

    def is_same_position(fix: str) -> Column:
        return F.struct(
            *(F.col(f"{fix}.{name}") for name in COORDINATE_COLUMNS)
        ) == F.struct(*COORDINATE_COLUMNS)

    stationary_points = (
        with_neighbours(track_points(archive))
        .where(is_same_position("previous") | is_same_position("next"))
        .select(
            "satid",
            "timestamp",
            *COORDINATE_COLUMNS,
            is_same_position("previous").alias("stayed"),
        )
    )
    run_spec = RunSpec(
        alike=COORDINATE_COLUMNS,
        continues=lambda prev, curr: curr["stayed"],
        fields=["stayed"],
    )
    runs = run_spec.find(slice_by_day(stationary_points)).where(
        F.col("size") >= MIN_FROZEN_POINTS
    )
    return runs.select(
        "satid",
        F.col("first.timestamp").alias("start_ts"),
        F.col("last.timestamp").alias("end_ts"),
        F.col("size").alias("points"),
        *(f"first.{name}" for name in COORDINATE_COLUMNS),
    )


def with_baseline(readings: DataFrame) -> DataFrame:
    """Add the count, mean and sample standard deviation of each satellite's speed over the preceding ten minutes.

    A sliding frame would re-aggregate up to 600 readings for every row. Instead, time is bucketed into
    ten-minute blocks, and each baseline combines two running aggregates: the head of the current block
    and the tail of the previous one. Readings are never subtracted from an aggregate, so an outlier
    causes no floating-point error in later baselines.
    """
    speed = F.col("speed_km_s")
    current_block = period_number("timestamp", BASELINE_S)
    is_current = F.col("block") == current_block
    block_window = Window.partitionBy("satid", "block")
    head = block_window.orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    tail = block_window.orderBy(F.desc("second")).rangeBetween(
        Window.unboundedPreceding, BASELINE_S
    )

    def moments(prefix: str, values: Column, frame: WindowSpec) -> dict[str, Column]:
        return {
            f"{prefix}_count": F.count(values).over(frame),
            f"{prefix}_mean": F.zeroifnull(F.avg(values).over(frame)),
            f"{prefix}_variance": F.zeroifnull(F.var_pop(values).over(frame)),
        }

    partial_aggs = moments("head", F.when(is_current, speed), head) | moments(
        "tail", F.when(~is_current, speed), tail
    )
    head_count, head_mean, head_variance, tail_count, tail_mean, tail_variance = map(
        F.col, partial_aggs
    )
    count = head_count + tail_count
    between_sum_squares = F.try_divide(
        head_count * tail_count * F.pow(head_mean - tail_mean, 2), count
    )
    total_sum_squares = (
        head_count * head_variance + tail_count * tail_variance + between_sum_squares
    )
    return (
        readings.withColumn("second", F.col("timestamp").cast("long"))
        .withColumn("block", F.explode(F.array(current_block, current_block + 1)))
        .withColumns(partial_aggs)
        .where(is_current)
        .select(
            *readings.columns,
            F.try_divide(head_count * head_mean + tail_count * tail_mean, count).alias(
                "baseline_speed"
            ),
            count.alias("baseline_count"),
            F.sqrt(F.try_divide(total_sum_squares, count - 1)).alias(
                "baseline_deviation"
            ),
        )
    )


def find_speed_anomalies(archive: DataFrame) -> DataFrame:
    """Find speeds that are outliers relative to the satellite's trailing ten-minute baseline."""
    abs_deviation = F.abs(F.col("speed_km_s") - F.col("baseline_speed"))
    threshold = F.greatest(
        ANOMALY_DEVIATIONS * F.col("baseline_deviation"), F.lit(ANOMALY_FLOOR_KM_S)
    )
    return (
        with_baseline(speed_readings(archive))
        .where(
            (F.col("baseline_count") >= MIN_BASELINE_READINGS)
            & (abs_deviation > threshold)
        )
        .drop("baseline_deviation")
    )


def conflicting_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``(satid, timestamp)`` keys with conflicting positions, where an upsert would silently keep one."""
    return find_conflicts(read_table(spark, data_dir, "position_archive"))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report single-point position outliers, which cause impossible speeds."""
    return find_spikes(read_table(spark, data_dir, "position_archive"))


def frozen_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs in which the source repeated the same position, which bias mean speeds downward."""
    return find_frozen_runs(read_table(spark, data_dir, "position_archive"))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived speeds that deviate from the satellite's trailing ten-minute baseline."""
    return find_speed_anomalies(read_table(spark, data_dir, "position_archive"))
