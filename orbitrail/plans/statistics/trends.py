"""Long-term trends: speed, drag and maneuvers.

All windows here operate on one row per satellite and day, so a satellite's window partition is
bounded by the number of days in its history, not by its raw record count.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from orbitrail.functions.geometry import LOW_ORBIT_KM, km_to_rounded_metres
from orbitrail.functions.utc import utc_date
from orbitrail.operators.points import track_points
from orbitrail.operators.quantiles import lower_median
from orbitrail.sources.capture import read_table

MANEUVER_FLOOR_M = 2000
MANEUVER_FACTOR = 3


def satellite_day_window() -> WindowSpec:
    """Return a window partitioned by satellite and ordered by day, with range frames measured in days."""
    return Window.partitionBy("satid").orderBy(F.unix_date("day"))


def compute_daily_altitudes(archive: DataFrame) -> DataFrame:
    """Compute each satellite's daily median altitude, ``level_km``, and ``change_km`` since ``previous_day``."""
    altitude = F.col("level_km")
    return (
        track_points(archive)
        .groupBy("satid", utc_date("timestamp").alias("day"))
        .agg(lower_median(F.collect_list("sataltitude")).alias("level_km"))
        .withColumns(
            {
                "previous_day": F.lag("day").over(satellite_day_window()),
                "change_km": altitude - F.lag(altitude).over(satellite_day_window()),
            }
        )
    )


def select_low_orbit_days(stats: DataFrame) -> DataFrame:
    """Keep days spent entirely in low orbit and add ``altitude_km``, the midpoint of their altitude range.

    ``previous_km`` is the midpoint on the satellite's previous low-orbit day, ``days_since`` days earlier.
    """
    min_altitude = F.col("min_altitude")
    max_altitude = F.col("max_altitude")
    return (
        stats.where((min_altitude > 0) & (max_altitude < LOW_ORBIT_KM))
        .withColumn("altitude_km", (min_altitude + max_altitude) / 2)
        .withColumns(
            {
                "previous_km": F.lag("altitude_km").over(satellite_day_window()),
                "days_since": F.datediff(
                    "day", F.lag("day").over(satellite_day_window())
                ),
            }
        )
    )


def compute_weekly_moving_averages(stats: DataFrame) -> DataFrame:
    """Compute the record-weighted mean speed over each day's trailing seven days and the seven before them."""
    record_count = F.col("total_records")
    window_7d = satellite_day_window().rangeBetween(-6, 0)
    previous_window_7d = satellite_day_window().rangeBetween(-13, -7)

    def weighted_mean_speed(window: WindowSpec) -> Column:
        return F.sum(F.col("avg_speed") * record_count).over(window) / F.sum(
            record_count.cast("double")
        ).over(window)

    return stats.where(F.col("avg_speed").isNotNull() & (record_count > 0)).select(
        "satid",
        "day",
        "avg_speed",
        weighted_mean_speed(window_7d).alias("speed_7d"),
        F.count("*").over(window_7d).cast("int").alias("days_7d"),
        weighted_mean_speed(previous_window_7d).alias("previous_speed_7d"),
    )


def rank_altitude_losses(stats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` low-orbit satellites by day-over-day altitude loss."""
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("loss_m"), "satid")
    )
    return (
        select_low_orbit_days(stats)
        .withColumn(
            "loss_m", km_to_rounded_metres(F.col("previous_km") - F.col("altitude_km"))
        )
        .where((F.col("days_since") == 1) & (F.col("loss_m") > 0))
        .select("day", rank.alias("loss_rank"), "satid", "satname", "loss_m")
        .where(F.col("loss_rank") <= top_n)
    )


def measure_decay(archive: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each satellite's rate of altitude change, in km per day.

    The least-squares trend includes burns; the median daily change is robust to them and reflects drag.
    """
    daily_change = F.col("change_km") / F.datediff("day", "previous_day")
    return (
        compute_daily_altitudes(archive)
        .groupBy("satid")
        .agg(
            F.count("*").cast("int").alias("days_seen"),
            F.max_by("level_km", "day").alias("last_level_km"),
            F.regr_slope("level_km", F.unix_date("day")).alias("trend_km_per_day"),
            lower_median(F.collect_list(daily_change)).alias("typical_km_per_day"),
        )
        .where(F.col("days_seen") >= min_days)
    )


def detect_maneuvers(archive: DataFrame) -> DataFrame:
    """Find days on which a satellite's altitude change far exceeds its median absolute change."""
    change_m = F.col("step_m")
    median_abs_change = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY abs(step_m))"
    )
    return (
        compute_daily_altitudes(archive)
        .select(
            "satid",
            "day",
            "previous_day",
            km_to_rounded_metres(F.col("change_km")).alias("step_m"),
        )
        .withColumn("usual_m", median_abs_change.over(Window.partitionBy("satid")))
        .where(
            (F.abs(change_m) > MANEUVER_FLOOR_M)
            & (F.abs(change_m) > MANEUVER_FACTOR * F.col("usual_m"))
        )
        .withColumn("usual_m", F.col("usual_m").cast("long"))
        .withColumn("direction", F.when(change_m > 0, "raise").otherwise("lower"))
    )


def speed_trend_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's seven-day moving average speed, along with the previous week's."""
    return compute_weekly_moving_averages(
        read_table(spark, data_dir, "served_daily_stats")
    )


def top_altitude_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten low-orbit satellites with the largest altitude loss on each day."""
    return rank_altitude_losses(read_table(spark, data_dir, "served_daily_stats"))


def altitude_decay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's orbital decay rate under atmospheric drag, with and without the effect of burns."""
    return measure_decay(read_table(spark, data_dir, "position_archive"))


def maneuver_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect maneuvers from step changes in daily altitude."""
    return detect_maneuvers(read_table(spark, data_dir, "position_archive"))
