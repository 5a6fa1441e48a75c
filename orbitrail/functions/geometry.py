"""Distance and direction calculations on a spherical Earth model.

A *fix* is a struct column with ``satlatitude`` and ``satlongitude`` fields. Some functions also
require ``sataltitude`` and ``timestamp``.
"""

import math
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitrail.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# Upper altitude limit of low Earth orbit (LEO); atmospheric drag only matters below it.
LOW_ORBIT_KM = 2000

# Escape velocity, an upper bound on the speed of any object in Earth orbit.
ESCAPE_SPEED_KM_S = 11.2


class Vector(NamedTuple):
    """A 3D Cartesian vector with one Column per component."""

    x: Column
    y: Column
    z: Column

    @classmethod
    def of(cls, struct: ColumnOrName) -> "Vector":
        """Unpack a struct column created by :meth:`packed`."""
        return cls(*(as_column(struct)[axis] for axis in cls._fields))

    def packed(self) -> Column:
        return F.struct(
            *(component.alias(axis) for axis, component in zip(self._fields, self))
        )

    def scaled(self, factor: Column | float) -> "Vector":
        return Vector(*(component * factor for component in self))

    def minus(self, other: "Vector") -> "Vector":
        return Vector(*(left - right for left, right in zip(self, other)))

    def dot(self, other: "Vector") -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def cross(self, other: "Vector") -> "Vector":
        return Vector(
            self.y * other.z - self.z * other.y,
            self.z * other.x - self.x * other.z,
            self.x * other.y - self.y * other.x,
        )

    def length(self) -> Column:
        return F.sqrt(self.dot(self))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Nulls become ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def km_to_rounded_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return F.round(km * 1000).try_cast("long")


def orbit_radius(altitude: ColumnOrName = "sataltitude") -> Column:
    """Return the distance from the Earth's centre in km."""
    return as_column(altitude) + EARTH_RADIUS_KM


def direction(
    latitude: ColumnOrName = "satlatitude", longitude: ColumnOrName = "satlongitude"
) -> Vector:
    """Return the unit vector from the Earth's centre towards a latitude and longitude."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return Vector(
        F.cos(lat_rad) * F.cos(lon_rad), F.cos(lat_rad) * F.sin(lon_rad), F.sin(lat_rad)
    )


@cache
def cartesian_km() -> Vector:
    """Return the row's position in ECEF coordinates, which are continuous at the poles and the antimeridian."""
    return direction().scaled(orbit_radius())


def ecef_to_position(ecef: Vector) -> dict[str, Column]:
    """Convert ECEF coordinates to ``satlatitude``, ``satlongitude`` and ``sataltitude``."""
    return {
        "satlatitude": F.degrees(F.atan2(ecef.z, F.hypot(ecef.x, ecef.y))),
        "satlongitude": F.degrees(F.atan2(ecef.y, ecef.x)),
        "sataltitude": ecef.length() - EARTH_RADIUS_KM,
    }


def central_angle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the central angle in radians between two points using the haversine formula.

    Returns null if any coordinate is null. For antipodal points, rounding can push the haversine above
    1, outside the domain of arcsine. The result then falls back to pi, so it is never NaN.
    """

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(degrees * (math.pi / 360)), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return F.nanvl(2 * F.asin(F.sqrt(F.abs(hav_angle))), F.pi())


def great_circle_km(start: Column, end: Column, radius: Column | float) -> Column:
    """Return the great-circle distance between two fixes on a sphere of the given radius."""
    return radius * central_angle(
        start["satlatitude"],
        start["satlongitude"],
        end["satlatitude"],
        end["satlongitude"],
    )


def ground_km(start: Column, end: Column) -> Column:
    """Return the surface distance between the subsatellite points of two fixes."""
    return great_circle_km(start, end, EARTH_RADIUS_KM)


def orbit_km(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two fixes at the altitude of ``end``, which is not validated."""
    return great_circle_km(start, end, orbit_radius(end["sataltitude"]))


def elapsed_s(start: Column, end: Column) -> Column:
    """Return the seconds elapsed between two fixes, as a long to avoid integer overflow."""
    return end["timestamp"].cast("long") - start["timestamp"]


def orbital_speed(start: Column, end: Column) -> Column:
    """Return the speed between two fixes in km/s, or null if an input is null or elapsed time is not positive."""
    seconds = elapsed_s(start, end)
    return F.when(seconds > 0, orbit_km(start, end) / seconds)


def wrap_longitude(degrees: Column) -> Column:
    """Normalize a longitude to [-180, 180). The input must be at most 360 degrees out of range."""
    return (
        F.when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def interpolate(start: Column, end: Column, fraction: Column) -> dict[str, Column]:
    """Linearly interpolate each coordinate between two fixes at the given ``fraction``.

    Longitude follows the shorter arc, going westward on a tie.
    """
    delta_lon = wrap_longitude(end["satlongitude"] - start["satlongitude"])
    return {
        "satlatitude": start["satlatitude"]
        + fraction * (end["satlatitude"] - start["satlatitude"]),
        "satlongitude": wrap_longitude(start["satlongitude"] + fraction * delta_lon),
        "sataltitude": start["sataltitude"]
        + fraction * (end["sataltitude"] - start["sataltitude"]),
    }


def grid_cell(size_deg: int) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon``, the south-west corner of the row's ``size_deg``-degree grid cell.

    The north pole maps to the northernmost row of cells, and longitude 180 wraps to -180.
    """
    latitude = F.least(
        F.floor(F.col("satlatitude") / size_deg) * size_deg, F.lit(90 - size_deg)
    )
    longitude = F.floor(wrap_longitude(F.col("satlongitude")) / size_deg) * size_deg
    return [
        latitude.cast("int").alias("cell_lat"),
        longitude.cast("int").alias("cell_lon"),
    ]
