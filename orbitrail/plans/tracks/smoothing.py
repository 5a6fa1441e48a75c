"""Exponential smoothing of altitude over unevenly spaced points.

Each smoothed value is ``w * previous + (1 - w) * altitude`` with ``w = 0.5 ** (elapsed / half-life)``.
The recurrence unrolls into a sum in which every point contributes ``(1 - w)`` times its altitude,
decayed by its age. Decaying all of a day's contributions to the end of that day turns the sum into a
running total, so each satellite day is computed separately and only one value carries over between days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitrail.functions.utc import DAY_S, day_number
from orbitrail.operators.points import track_points
from orbitrail.sources.capture import read_table

HALF_LIFE_S = 1800

# After 1075 half-lives a weight underflows to 0 in double precision, so older days cannot affect the result.
_LOOKBACK_DAYS = 1075 * HALF_LIFE_S // DAY_S + 1


def _decay_weight(age_s: Column) -> Column:
    return F.pow(0.5, age_s / HALF_LIFE_S)


def _decay_weight_at_midnight(timestamp_column: str) -> Column:
    return _decay_weight(DAY_S - F.col(timestamp_column) % DAY_S)


def smooth_altitudes(archive: DataFrame) -> DataFrame:
    """Exponentially smooth each point's altitude over the satellite's full history, with a 30-minute half-life."""
    altitude = F.col("sataltitude")
    timestamp = F.col("timestamp")
    day_window = Window.partitionBy("satid", "day_no").orderBy(timestamp)
    alpha = 1 - _decay_weight(timestamp - F.lag(timestamp).over(day_window))
    # With a nullable day_no, the join below would filter its two sides differently and prevent shuffle reuse.
    points = (
        track_points(archive)
        .withColumn("day_no", F.zeroifnull(day_number(timestamp)))
        .withColumn(
            "contribution",
            F.zeroifnull(alpha * altitude * _decay_weight_at_midnight("timestamp")),
        )
    )

    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    smoothed = (
        F.col("opening") + F.sum("contribution").over(running_window)
    ) / _decay_weight_at_midnight("timestamp")
    running_min = F.least("lowest_before", F.min(altitude).over(running_window))
    running_max = F.greatest("highest_before", F.max(altitude).over(running_window))
    clamped = F.least(F.greatest(smoothed, running_min), running_max)
    points_with_state = points.join(
        _compute_daily_initial_state(points).hint("merge"), ["satid", "day_no"]
    )
    return points_with_state.select(
        "satid", "timestamp", "sataltitude", clamped.alias("smoothed_km")
    )


def _compute_daily_initial_state(points: DataFrame) -> DataFrame:
    """Compute the initial smoothing state for each satellite and day.

    The state holds the contribution of the day's first point and all prior days, and the prior altitude range.
    """
    daily_summary = points.groupBy("satid", "day_no").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.min_by("sataltitude", "timestamp").alias("first_altitude"),
        F.min("sataltitude").alias("lowest"),
        F.max("sataltitude").alias("highest"),
        F.sum("contribution").alias("from_rest"),
    )
    satellite_window = Window.partitionBy("satid").orderBy("day_no")
    prior_days_window = satellite_window.rowsBetween(Window.unboundedPreceding, -1)
    first_alpha = 1 - F.zeroifnull(
        _decay_weight(F.col("first_ts") - F.lag("last_ts").over(satellite_window))
    )
    day_total = F.struct(
        "day_no", (F.col("from_first") + F.col("from_rest")).alias("total")
    )
    prior_contribution = F.aggregate(
        F.collect_list(day_total).over(
            satellite_window.rowsBetween(-_LOOKBACK_DAYS, -1)
        ),
        F.lit(0.0),
        lambda acc, day: acc
        + day["total"] * _decay_weight((F.col("day_no") - day["day_no"]) * DAY_S),
    )
    return daily_summary.withColumn(
        "from_first",
        first_alpha * F.col("first_altitude") * _decay_weight_at_midnight("first_ts"),
    ).select(
        "satid",
        "day_no",
        (F.col("from_first") + prior_contribution).alias("opening"),
        F.min("lowest").over(prior_days_window).alias("lowest_before"),
        F.max("highest").over(prior_days_window).alias("highest_before"),
    )


def altitude_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a smoothed altitude curve per satellite, for trend charts."""
    return smooth_altitudes(read_table(spark, data_dir, "position_archive"))
