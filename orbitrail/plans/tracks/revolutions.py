"""Equator crossings and the orbital periods derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import elapsed_s, interpolate
from orbitrail.operators.points import (
    current_fix,
    track_legs,
    track_points,
    with_neighbours,
)
from orbitrail.operators.slices import slice_by_day, with_previous_row
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

# Lower bound on an orbital period; shorter intervals between crossings come from noise around the equator.
MIN_PERIOD_S = 4800


def _crossing_direction(start: Column, end: Column) -> Column:
    """Return ``north`` or ``south`` for an equator crossing between two fixes, else null. Latitude 0 counts as north."""
    was_south = start["satlatitude"] < 0
    is_south = end["satlatitude"] < 0
    return F.when(was_south & ~is_south, "north").when(~was_south & is_south, "south")


def _fraction_to_equator(start: Column, end: Column) -> Column:
    return F.try_divide(start["satlatitude"], start["satlatitude"] - end["satlatitude"])


def find_crossings(archive: DataFrame) -> DataFrame:
    """Find the time and position of each equator crossing by interpolating between the adjacent points."""
    start, end = F.col("start"), F.col("end")
    fraction = _fraction_to_equator(start, end)
    position = interpolate(start, end, fraction)
    return (
        track_legs(track_points(archive))
        .where(_crossing_direction(start, end).isNotNull())
        .select(
            "satid",
            start["timestamp"].alias("before_ts"),
            _crossing_direction(start, end).alias("direction"),
            (fraction * elapsed_s(start, end)).alias("offset_s"),
            position["satlongitude"].alias("longitude"),
            position["sataltitude"].alias("altitude"),
        )
    )


def measure_periods(archive: DataFrame) -> DataFrame:
    """Measure each satellite's period between consecutive same-direction crossings on a continuous track.

    Tracks are reduced to crossing events. Each track start emits a sentinel event with a null crossing
    time for both directions, which prevents crossings from being paired across a gap.
    """
    start, end = F.col("previous"), current_fix()
    seconds_since_crossing = (1 - _fraction_to_equator(start, end)) * elapsed_s(
        start, end
    )
    headings = F.when(start.isNull(), F.lit(["north", "south"])).otherwise(
        F.array(_crossing_direction(start, end))
    )
    events = checkpointed(
        with_neighbours(track_points(archive))
        .where(start.isNull() | _crossing_direction(start, end).isNotNull())
        .select(
            "satid",
            "timestamp",
            seconds_since_crossing.alias("early_s"),
            F.explode(headings).alias("heading"),
        )
    )

    current = F.struct("timestamp", "early_s")
    previous = F.col("previous")
    period_s = F.col("seconds")
    return (
        with_previous_row(
            slice_by_day(events),
            ["satid", "heading"],
            ["timestamp"],
            fields=["early_s"],
        )
        .withColumn(
            "seconds",
            elapsed_s(previous, current) + (previous["early_s"] - current["early_s"]),
        )
        .where(period_s >= MIN_PERIOD_S)
        .groupBy("satid")
        .agg(
            F.count("*").alias("revolutions"),
            F.avg(period_s).alias("period_s"),
            F.min(period_s).alias("min_period_s"),
            F.max(period_s).alias("max_period_s"),
        )
    )


def equator_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and position of each satellite's equator crossings."""
    return find_crossings(read_table(spark, data_dir, "position_archive"))


def orbital_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's orbital period, measured on its continuous tracks."""
    return measure_periods(read_table(spark, data_dir, "position_archive"))
