"""Continuous tracks: tracking sessions, daily path lengths and eclipse intervals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import elapsed_s, ground_km, orbit_km
from orbitrail.operators.blocks import labelled_spans
from orbitrail.operators.points import MAX_GAP_S, track_legs, track_points, unbroken
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import slice_by_day
from orbitrail.schemas import COORDINATE_COLUMNS
from orbitrail.sources.capture import read_table


def sessionize_tracks(archive: DataFrame) -> DataFrame:
    """Group each satellite's points into continuous sessions, with their path length and altitude range."""
    altitude = F.col("sataltitude")
    sessions = RunSpec(
        continues=unbroken,
        fields=COORDINATE_COLUMNS,
        measures={
            "min_altitude": Measure(F.min, altitude),
            "max_altitude": Measure(F.max, altitude),
        },
        step_sums={"path_km": orbit_km},
    ).find(slice_by_day(track_points(archive)))
    return sessions.select(
        "satid",
        F.col("first.timestamp").alias("start_ts"),
        F.col("last.timestamp").alias("end_ts"),
        F.col("size").alias("points"),
        "min_altitude",
        "max_altitude",
        "path_km",
    )


def measure_daily_paths(archive: DataFrame) -> DataFrame:
    """Compute the tracked distance per satellite and day, with a running total.

    A leg that spans midnight is assigned to the day on which it ends.
    """
    start, end = F.col("start"), F.col("end")
    return (
        track_legs(track_points(archive))
        .groupBy("satid", "day_no")
        .agg(
            F.sum(elapsed_s(start, end)).alias("tracked_s"),
            F.sum(ground_km(start, end)).alias("ground_km"),
            F.sum(orbit_km(start, end)).alias("orbit_km"),
        )
        .select(
            "satid",
            F.date_from_unix_date("day_no").alias("day"),
            "tracked_s",
            "ground_km",
            "orbit_km",
            (F.col("orbit_km") / F.col("tracked_s")).alias("mean_speed"),
            F.sum("orbit_km")
            .over(Window.partitionBy("satid").orderBy("day_no"))
            .alias("cumulative_orbit_km"),
        )
    )


def find_eclipses(archive: DataFrame) -> DataFrame:
    """Find each satellite's eclipse intervals and flag whether the entry and exit were observed.

    A timestamp counts as eclipsed if any of its rows has ``eclipsed`` set to true.
    """
    spans = labelled_spans(
        archive.where(F.col("eclipsed").isNotNull()), "eclipsed", F.bool_or("eclipsed")
    )

    def is_within_max_gap(earlier: Column, later: Column) -> Column:
        return (later["first_ts"] - earlier["last_ts"] <= MAX_GAP_S).eqNullSafe(True)

    intervals = RunSpec(
        order=["first_ts"],
        alike=["eclipsed"],
        continues=is_within_max_gap,
        fields=["last_ts"],
        measures={"readings": Measure(F.sum, F.col("seconds"))},
    ).find(spans)
    first, last = F.col("first"), F.col("last")
    return intervals.where(first["eclipsed"]).select(
        "satid",
        first["first_ts"].alias("start_ts"),
        last["last_ts"].alias("end_ts"),
        (last["last_ts"] - first["first_ts"]).cast("long").alias("duration_s"),
        "readings",
        is_within_max_gap(F.col("before"), first).alias("entry_seen"),
        is_within_max_gap(last, F.col("after")).alias("exit_seen"),
    )


def tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each satellite's history into continuous tracking sessions."""
    return sessionize_tracks(read_table(spark, data_dir, "position_archive"))


def daily_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orbital and ground track distance each satellite travelled per day."""
    return measure_daily_paths(read_table(spark, data_dir, "position_archive"))


def eclipse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each satellite spent in the Earth's shadow."""
    return find_eclipses(read_table(spark, data_dir, "position_archive"))
