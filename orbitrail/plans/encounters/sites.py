"""Reconciliation of the manually maintained ground site register with the coordinates used in poll requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import EARTH_RADIUS_KM, central_angle
from orbitrail.plans.encounters.ground import audit_look_angles
from orbitrail.sources.capture import read_table

# Entries within these horizontal (km) and altitude (m) tolerances of the actual site are considered correct.
TOLERANCE_KM = 0.1
TOLERANCE_M = 1.0

METRES_PER_FOOT = 0.3048

_COORDINATES = ["latitude", "longitude", "altitude_m"]


def audit_register(
    register: DataFrame, observers: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return one row per site in ``register`` or ``observers``, with a ``finding`` classifying its register entry.

    ``offset_km`` is the distance between the registered site and the site in use. ``mismatches`` counts the response
    ``samples`` whose elevation is inconsistent with the entry, which measures the error's downstream impact.
    """
    lat, lon, altitude = (F.col(f"entry.{name}") for name in _COORDINATES)
    actual_lat, actual_lon, actual_altitude = (
        F.col(f"used.{name}") for name in _COORDINATES
    )

    def distance_km(*coordinates: Column) -> Column:
        return EARTH_RADIUS_KM * central_angle(*coordinates)

    def matches_site(candidate_lat: Column, candidate_lon: Column) -> Column:
        return (
            distance_km(candidate_lat, candidate_lon, actual_lat, actual_lon)
            <= TOLERANCE_KM
        )

    altitude_finding = (
        F.when(F.abs(altitude - actual_altitude) <= TOLERANCE_M, "right")
        .when(
            F.abs(altitude * METRES_PER_FOOT - actual_altitude) <= TOLERANCE_M,
            "altitude_in_feet",
        )
        .otherwise("wrong_altitude")
    )
    has_wrong_sign = (
        matches_site(-lat, lon) | matches_site(lat, -lon) | matches_site(-lat, -lon)
    )
    is_rounded = (
        distance_km(lat, lon, F.round(actual_lat), F.round(actual_lon)) <= TOLERANCE_KM
    )
    finding = (
        F.when(F.col("entry").isNull(), "not_registered")
        .when(F.col("used").isNull(), "not_in_use")
        .when(lat.isNull() | lon.isNull() | altitude.isNull(), "incomplete")
        .when(matches_site(lat, lon), altitude_finding)
        .when(has_wrong_sign, "wrong_sign")
        .when(matches_site(lon, lat), "swapped")
        .when(is_rounded, "rounded")
        .otherwise("moved")
    )
    mismatch_counts = (
        audit_look_angles(polls, register.dropna())
        .groupBy("observer_id")
        .sum("samples", "mismatches")
    )
    return (
        register.select("observer_id", F.struct(*_COORDINATES).alias("entry"))
        .join(
            observers.select("observer_id", F.struct(*_COORDINATES).alias("used")),
            "observer_id",
            "full",
        )
        .join(mismatch_counts, "observer_id", "left")
        .select(
            "observer_id",
            finding.alias("finding"),
            distance_km(lat, lon, actual_lat, actual_lon).alias("offset_km"),
            *(
                F.zeroifnull(f"sum({name})").alias(name)
                for name in ("samples", "mismatches")
            ),
        )
    )


def site_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify errors in the ground site register and count the look angles affected by each."""
    return audit_register(
        *(
            read_table(spark, data_dir, name)
            for name in ("site_register", "observers", "poll_log")
        )
    )
