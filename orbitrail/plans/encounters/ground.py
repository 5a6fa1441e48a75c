"""Satellite passes, visibility and look angles from ground sites."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import (
    Vector,
    cartesian_km,
    central_angle,
    clamp,
    direction,
    grid_cell,
    orbit_radius,
)
from orbitrail.functions.utc import utc_date
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.operators.points import has_valid_position, track_points, unbroken
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import slice_by_day
from orbitrail.plans.intake.publish import HTTP_OK
from orbitrail.sources.capture import read_table

# Elevation mask in degrees. Below this angle, terrain and haze obscure a satellite.
MIN_ELEVATION = 10.0

# The visibility index is keyed by grid cell and altitude shell. Shells are identified by maximum altitude in km.
SKY_CELL_DEGREES = 10
SHELL_MAX_ALTITUDES_KM = (600.0, 1500.0, 6000.0, math.inf)


def find_passes(polls: DataFrame, observers: DataFrame) -> DataFrame:
    """Find satellite passes above each observer's horizon, using the look angles in poll responses.

    Samples from overlapping polls are deduplicated, keeping the most recently sent.
    """
    elevation = F.col("elevation")
    keys = ["observer_id", "satid"]
    samples = (
        polls.where(F.col("http_status") == HTTP_OK)
        .select(*keys, "poll_id", F.posexplode("positions").alias("index", "position"))
        .select(*keys, "poll_id", "index", "position.*")
        .where((F.col("timestamp") > 0) & elevation.isNotNull())
        .groupBy("timestamp", *keys)
        .agg(
            F.max(
                F.struct("poll_id", "index", "elevation", "azimuth", "eclipsed")
            ).alias("sample")
        )
        .select(*keys, "timestamp", "sample.*")
        .withColumn("risen", elevation > 0)
    )
    run_spec = RunSpec(
        keys,
        alike=["risen"],
        continues=unbroken,
        measures={
            "peak": Measure(
                F.min,
                F.struct(
                    (-elevation).alias("depth"), "timestamp", "elevation", "azimuth"
                ),
            ),
            "sunlit_samples": Measure(
                F.sum, F.col("eclipsed").eqNullSafe(False).cast("int")
            ),
        },
    )
    passes = run_spec.find(slice_by_day(samples)).where("first.risen")
    return passes.join(observers, "observer_id", "left").select(
        *keys,
        F.col("first.timestamp").alias("start_ts"),
        F.col("last.timestamp").alias("end_ts"),
        F.col("size").alias("samples"),
        F.col("peak.elevation").alias("peak_elevation"),
        F.col("peak.timestamp").alias("peak_ts"),
        F.col("peak.azimuth").alias("peak_azimuth"),
        "sunlit_samples",
        "site_name",
    )


def site_geometry() -> dict[str, Column]:
    """Return columns for a site's geocentric radius and zenith direction vector."""
    zenith = direction("latitude", "longitude").packed()
    return {"site_radius": orbit_radius(F.col("altitude_m") / 1000), "zenith": zenith}


def _elevation_sine(position: Vector) -> Column:
    """Return the sine of the elevation angle of ``position`` as seen from the row's site."""
    zenith = Vector.of("zenith")
    line_of_sight = position.minus(zenith.scaled(F.col("site_radius")))
    return F.try_divide(line_of_sight.dot(zenith), line_of_sight.length())


def elevation_degrees(sine: Column) -> Column:
    """Convert the sine of an elevation to degrees, clamping it to [-1, 1] to absorb rounding error."""
    return F.degrees(F.asin(clamp(sine, -1.0, 1.0)))


def build_visibility_index(
    observers: DataFrame, min_elevation: float, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a spatial index of the grid cells and altitude shells potentially visible from each site.

    Visibility range grows with altitude, so a shell's maximum altitude bounds the central angle between
    site and satellite. The bound is padded by half the cell diagonal, the maximum distance from a cell's
    centre to any point in it.
    """
    size = SKY_CELL_DEGREES
    mask = math.radians(min_elevation)
    max_angle = (
        F.acos(
            clamp(
                F.col("site_radius") / orbit_radius("ceiling_km") * math.cos(mask),
                -1.0,
                1.0,
            )
        )
        - mask
    )
    angle_to_cell_centre = central_angle(
        F.col("latitude"),
        F.col("longitude"),
        F.col("cell_lat") + size / 2,
        F.col("cell_lon") + size / 2,
    )
    return (
        observers.withColumns(site_geometry())
        .withColumn("ceiling_km", F.explode(F.lit(list(SHELL_MAX_ALTITUDES_KM))))
        .withColumn(
            "cell_lat", F.explode(F.sequence(F.lit(-90), F.lit(90 - size), F.lit(size)))
        )
        .withColumn(
            "cell_lon",
            F.explode(F.sequence(F.lit(-180), F.lit(180 - size), F.lit(size))),
        )
        .where(angle_to_cell_centre <= max_angle + math.radians(size / math.sqrt(2)))
        .select(
            "ceiling_km",
            "cell_lat",
            "cell_lon",
            "observer_id",
            "site_radius",
            "zenith",
            *carry,
        )
    )


def find_sightings(
    points: DataFrame,
    observers: DataFrame,
    min_elevation: float = MIN_ELEVATION,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each point to every observer that sees it at or above ``min_elevation`` degrees.

    Each point is compared only with the candidate sites that :func:`build_visibility_index` lists for its
    grid cell and altitude shell. Adds ``observer_id``, the elevation's ``sine`` and any additional
    observer columns listed in ``carry``.
    """
    shell_max_km = F.coalesce(
        *(F.when(F.col("sataltitude") <= km, km) for km in SHELL_MAX_ALTITUDES_KM)
    )
    indexed_points = points.select(
        "*",
        cartesian_km().packed().alias("_at"),
        shell_max_km.alias("ceiling_km"),
        *grid_cell(SKY_CELL_DEGREES),
    )
    visibility_index = broadcast_if_small(
        build_visibility_index(observers, min_elevation, carry)
    )
    return (
        indexed_points.join(visibility_index, ["ceiling_km", "cell_lat", "cell_lon"])
        .select(
            *points.columns,
            "observer_id",
            *carry,
            _elevation_sine(Vector.of("_at")).alias("sine"),
        )
        .where(F.col("sine") >= math.sin(math.radians(min_elevation)))
    )


def find_visible_satellites(
    archive: DataFrame, observers: DataFrame, min_elevation: float = MIN_ELEVATION
) -> DataFrame:
    """Aggregate the points at or above ``min_elevation`` degrees by site, satellite and day."""
    return (
        find_sightings(track_points(archive), observers, min_elevation)
        .groupBy("observer_id", "satid", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("visible_points"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
            elevation_degrees(F.max("sine")).alias("max_elevation"),
        )
    )


def audit_look_angles(
    polls: DataFrame, observers: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Compare reported elevations with those computed from the reported positions, per site and poll date.

    A few ``mismatches`` beyond ``tolerance`` degrees indicate faulty positions. If most samples
    mismatch, the pollers' request coordinates differ from the site's recorded coordinates.
    """
    sites = broadcast_if_small(
        observers.withColumns(site_geometry()).select(
            "observer_id", "site_radius", "zenith"
        )
    )
    error = F.col("error")
    return (
        polls.where(F.col("http_status") == HTTP_OK)
        .select(
            "observer_id",
            F.col("polled_at").cast("date").alias("day"),
            F.inline("positions"),
        )
        .where(has_valid_position() & F.col("elevation").isNotNull())
        .withColumn("at", cartesian_km().packed())
        .join(sites, "observer_id")
        .withColumn(
            "error",
            F.abs(
                F.col("elevation") - elevation_degrees(_elevation_sine(Vector.of("at")))
            ),
        )
        .groupBy("observer_id", "day")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(error > tolerance).alias("mismatches"),
            F.avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )


def observer_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passes of satellites above the horizon of the observers that polled them."""
    return find_passes(
        read_table(spark, data_dir, "poll_log"),
        read_table(spark, data_dir, "observers"),
    )


def site_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archived satellites at or above the elevation mask for each ground site and day."""
    archive = read_table(spark, data_dir, "position_archive")
    return find_visible_satellites(archive, read_table(spark, data_dir, "observers"))


def look_angle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the elevations in poll responses against the satellite positions and recorded site coordinates."""
    return audit_look_angles(
        read_table(spark, data_dir, "poll_log"),
        read_table(spark, data_dir, "observers"),
    )
