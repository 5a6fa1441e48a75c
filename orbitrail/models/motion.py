"""Satellite motion features used for orbit fitting and maneuver detection."""

import logging
import math
import time
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import (
    EARTH_RADIUS_KM,
    central_angle,
    elapsed_s,
    orbit_radius,
)
from orbitrail.functions.utc import DAY_S, period_number
from orbitrail.operators.points import track_legs, track_points
from orbitrail.operators.projections import with_computed_once
from orbitrail.operators.slices import slice_by_day, with_previous_row
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# The Earth's gravitational parameter in km^3/s^2, and its sidereal rotation rate in rad/s.
EARTH_MU = 398_600.4418
EARTH_ROTATION_RAD_S = 7.292_115e-5

# Jumps and stale positions last only seconds, so the median leg of a window this long is reliable.
PERIOD_S = 300

# Rejects timestamps from unset clocks, which count from 1970. No position service predates this cutoff.
EARLIEST_TIME = datetime(2000, 1, 1, tzinfo=UTC)

# Tolerances for apparent changes in orbit size without a burn: noise, drag over time, and a fraction
# of the difference between radius and size, since precession perturbs the estimate on eccentric orbits.
_NOISE_KM = 0.5
_DRAG_KM_PER_DAY = 0.5
_ECCENTRICITY_FACTOR = 0.001


def get_valid_track_points(archive: DataFrame) -> DataFrame:
    """Return track points dated between ``EARLIEST_TIME`` and one day from now, logging how many are dropped."""
    points = checkpointed(track_points(archive))
    is_valid = F.col("timestamp").between(
        EARLIEST_TIME.timestamp(), time.time() + DAY_S
    )
    if invalid_count := points.where(~is_valid).count():
        log.warning(
            "%d points are dated before %d or in the future, and fit no orbit",
            invalid_count,
            EARLIEST_TIME.year,
        )
    return points.where(is_valid)


def size_tolerance_km(duration_s: Column, radial_deviation_km: Column) -> Column:
    """Return the maximum apparent change in orbit size expected over ``duration_s`` without a burn."""
    return (
        _NOISE_KM
        + _DRAG_KM_PER_DAY * duration_s / DAY_S
        + _ECCENTRICITY_FACTOR * radial_deviation_km
    )


def with_orbit_size(legs: DataFrame) -> DataFrame:
    """Add ``size_km``, the orbit's semi-latus rectum, and drop legs that imply a physically impossible orbit.

    The size is derived from angular momentum. Unlike altitude, it is constant along an orbit, so a burn
    that changes it by a few km is detectable.
    """
    start, end = F.col("start"), F.col("end")
    duration_s = elapsed_s(start, end)
    inertial_longitude = end["satlongitude"] + duration_s * math.degrees(
        EARTH_ROTATION_RAD_S
    )
    swept_angle = central_angle(
        start["satlatitude"],
        start["satlongitude"],
        end["satlatitude"],
        inertial_longitude,
    )
    radius = orbit_radius(end["sataltitude"])
    angular_momentum = (
        swept_angle / duration_s * orbit_radius(start["sataltitude"]) * radius
    )
    legs_with_size = with_computed_once(
        legs, {"size_km": F.pow(angular_momentum, 2) / EARTH_MU}
    )
    return legs_with_size.where(F.col("size_km").between(EARTH_RADIUS_KM, 2 * radius))


def compute_leg_orbit_sizes(points: DataFrame) -> DataFrame:
    """Return physically valid legs with ``size_km``, ``off_circle_km`` and their five-minute window's ``median_km``.

    ``is_median`` flags exactly one leg per window.
    """
    window = Window.partitionBy(
        "satid", "day_no", period_number("end.timestamp", PERIOD_S)
    )
    rank = F.row_number().over(window.orderBy("size_km", "end.timestamp"))
    return (
        with_orbit_size(track_legs(points))
        .withColumn(
            "off_circle_km", F.abs(orbit_radius("end.sataltitude") - F.col("size_km"))
        )
        .withColumn("is_median", rank == F.ceil(F.count("*").over(window) / 2))
        .withColumn(
            "median_km",
            F.max(F.when(F.col("is_median"), F.col("size_km"))).over(window),
        )
    )


def compute_size_changes(legs: DataFrame) -> DataFrame:
    """Compare consecutive median legs from :func:`compute_leg_orbit_sizes` to detect burns.

    ``step_km`` is the size change since the leg that started at ``previous_ts``. A ``step_ratio`` above 1 exceeds
    the tolerance and indicates a burn. ``timestamp`` is the leg's end time.
    """
    time_columns = {
        "timestamp": F.col("end.timestamp"),
        "since": F.col("start.timestamp"),
    }
    medians = checkpointed(
        legs.where("is_median").drop("is_median", "median_km").withColumns(time_columns)
    )
    lagged = with_previous_row(
        slice_by_day(medians),
        ["satid"],
        ["timestamp"],
        ["since", "size_km", "off_circle_km"],
    )
    step_km = F.col("size_km") - F.col("previous.size_km")
    prev_ts = F.col("previous.since")
    tolerance = size_tolerance_km(
        F.col("timestamp") - prev_ts,
        F.greatest("off_circle_km", "previous.off_circle_km"),
    )
    step_columns = {
        "previous_ts": prev_ts,
        "step_km": step_km,
        "step_ratio": F.abs(step_km) / tolerance,
    }
    return lagged.withColumns(step_columns).drop("previous", "since")
