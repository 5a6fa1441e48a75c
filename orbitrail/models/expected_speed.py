"""Predict a satellite's speed from its position, as a baseline for detecting anomalies.

Stored speeds are horizontal and relative to the rotating Earth. On a Kepler orbit, at radius ``r``::

    speed^2 = mu * size / r^2 + (omega * r * cos(latitude))^2 + tilt

``mu`` and ``omega`` are Earth's gravitational parameter and rotation rate. ``size`` is the orbit's semi-latus
rectum and ``tilt`` is a constant that depends on its inclination. The formula is linear in ``size`` and ``tilt``,
so a single aggregation fits both for every satellite.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import orbit_radius
from orbitrail.models.motion import EARTH_MU, EARTH_ROTATION_RAD_S
from orbitrail.models.training import COEFFICIENT_DIGITS, TRAIN_BEFORE
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.operators.points import track_points
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

# Orbits with an observed altitude range up to this threshold are treated as circular (semi-latus rectum = radius).
ECCENTRIC_RANGE_KM = 500


def predict_speeds(training: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``expected_speed`` to ``points``. Unseen satellites default to a circular orbit with the fleet's mean tilt.

    Non-positive speeds and speeds at or above escape velocity are excluded from training. If the training set is
    empty, the expected speed is null.
    """
    speed = F.col("speed_km_s")
    radius = orbit_radius()
    rotation_speed = EARTH_ROTATION_RAD_S * radius * F.cos(F.radians("satlatitude"))
    gravity = EARTH_MU / F.pow(radius, 2)
    target = F.pow(speed, 2) - F.pow(rotation_speed, 2)
    is_eccentric = F.max(radius) - F.min(radius) > ECCENTRIC_RANGE_KM
    tilt = F.when(is_eccentric, F.regr_intercept(target, gravity)).otherwise(
        F.avg(target - gravity * radius)
    )
    orbit_params = broadcast_if_small(
        training.where(
            (speed > 0) & (speed < F.sqrt(2 * gravity * radius) + rotation_speed)
        )
        .groupBy("satid")
        .agg(
            F.round(F.when(is_eccentric, F.regr_slope(target, gravity)), 3).alias(
                "size_km"
            ),
            F.round(tilt, COEFFICIENT_DIGITS).alias("tilt"),
        )
    )
    fleet_tilt = orbit_params.agg(F.round(F.avg("tilt"), 3)).first()[0]
    if fleet_tilt is None and training.isEmpty():
        return points.withColumn("expected_speed", F.lit(None).cast("double"))

    speed_sq = (
        gravity * F.coalesce("size_km", radius)
        + F.pow(rotation_speed, 2)
        + F.coalesce("tilt", F.lit(fleet_tilt or 0.0))
    )
    expected_speed = F.sqrt(F.greatest(speed_sq, F.lit(0.0)))
    return points.join(orbit_params, "satid", "left").select(
        *points.columns, expected_speed.alias("expected_speed")
    )


def expected_speed_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return the observed and expected speed for every point after the training period."""
    archive = read_table(spark, data_dir, "position_archive")
    speed = F.col("speed_km_s")
    points = checkpointed(
        track_points(archive, speed_km_s=F.min(speed)).where(speed.isNotNull())
    )
    in_training = F.col("timestamp") < int(train_before.timestamp())
    predictions = predict_speeds(points.where(in_training), points.where(~in_training))

    baseline = points.where(in_training).agg(F.percentile_approx(speed, 0.5)).first()[0]
    errors = (
        F.percentile_approx(F.abs(speed - pred), 0.5)
        for pred in (F.col("expected_speed"), F.lit(baseline))
    )
    log.info(
        "median error in km/s: %s for the model, %s for a constant",
        *predictions.agg(*errors).first()
    )
    return predictions.select("satid", "timestamp", "speed_km_s", "expected_speed")
