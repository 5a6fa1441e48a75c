"""Solar position from the Astronomical Almanac's low-precision formulas, accurate to a few hundredths of a degree."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitrail.functions import ColumnOrName, as_column
from orbitrail.functions.utc import DAY_S

# J2000 reference epoch used by the formulas (2000-01-01 12:00 UTC), in Unix seconds.
_J2000_S = 946_728_000
_AXIAL_TILT = math.radians(23.439)


def subsolar_point(epoch_s: ColumnOrName) -> tuple[Column, Column]:
    """Return the latitude and unwrapped longitude, in degrees, at which the Sun is directly overhead."""
    days = (as_column(epoch_s).cast("long") - _J2000_S) / DAY_S
    mean_anomaly = F.radians(357.528 + 0.9856003 * days)
    ecliptic_lon = F.radians(280.460 + 0.9856474 * days + 1.915 * F.sin(mean_anomaly))
    declination = F.asin(math.sin(_AXIAL_TILT) * F.sin(ecliptic_lon))
    right_ascension = F.atan2(
        math.cos(_AXIAL_TILT) * F.sin(ecliptic_lon), F.cos(ecliptic_lon)
    )
    sidereal_time = (280.46061837 + 360.98564736629 * days) % 360
    return F.degrees(declination), F.degrees(right_ascension) - sidereal_time
