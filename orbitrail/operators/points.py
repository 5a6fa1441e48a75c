"""Clean tracks built from raw archive rows: one point per satellite and second, with its neighbours.

Rows are first deduplicated to one per second, before the shuffle, however many duplicates were
archived. A satellite then has at most 86,400 rows per UTC day, which makes a satellite day a safe
unit of work for windows and arrays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrail.functions.geometry import elapsed_s
from orbitrail.functions.utc import day_number
from orbitrail.schemas import COORDINATE_COLUMNS

POLL_INTERVAL_S = 100

# A gap of more than three poll intervals starts a new track.
MAX_GAP_S = 3 * POLL_INTERVAL_S


def has_position_key() -> Column:
    """Check that a row has a non-null ``satid`` and a positive ``timestamp``."""
    return F.col("satid").isNotNull() & (F.col("timestamp") > 0)


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return F.col("satlatitude").between(-90, 90) & F.col("satlongitude").between(
        -180, 180
    )


def has_valid_position() -> Column:
    """Check that a row has valid coordinates and a positive altitude."""
    return has_valid_coordinates() & (F.col("sataltitude") > 0)


def current_fix() -> Column:
    """Return the current row's timestamp and coordinates as a struct."""
    return F.struct("timestamp", *COORDINATE_COLUMNS)


def unbroken(earlier: Column, later: Column) -> Column:
    """Check that two consecutive fixes are close enough in time to belong to the same track."""
    return elapsed_s(earlier, later) <= MAX_GAP_S


def track_points(archive: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Deduplicate to one point per satellite and second, keeping the valid position that sorts first.

    ``extra_aggs`` are additional named aggregates over all rows of that second, including invalid positions.
    """
    df = archive.where(has_position_key())
    position = F.struct(*COORDINATE_COLUMNS)
    if extra_aggs:
        position = F.when(has_valid_position(), position)
    else:
        df = df.where(has_valid_position())
    return (
        df.groupBy("timestamp", "satid")
        .agg(
            F.min(position).alias("place"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items())
        )
        .where(F.col("place").isNotNull())
        .select("satid", "timestamp", "place.*", *extra_aggs)
    )


def speed_readings(archive: DataFrame) -> DataFrame:
    """Return the minimum archived speed per satellite and second."""
    return (
        archive.where(has_position_key() & F.col("speed_km_s").isNotNull())
        .groupBy("satid", "timestamp")
        .agg(F.min("speed_km_s").alias("speed_km_s"))
    )


def with_neighbours(points: DataFrame) -> DataFrame:
    """Add ``day_no`` and the ``previous`` and ``next`` fixes, which are null at track boundaries.

    Each satellite day is one window partition, and points near midnight are replicated to the adjacent day.
    The result is partitioned by ``satid`` and ``day_no``, so grouping by both needs no shuffle.
    """
    timestamp = F.col("timestamp").cast("long")
    days_in_range = F.sequence(
        day_number(timestamp - MAX_GAP_S), day_number(timestamp + MAX_GAP_S)
    )
    window = Window.partitionBy("satid", "day_no").orderBy("timestamp")
    fix = current_fix()
    previous_fix = F.col("previous")
    next_fix = F.col("next")

    def fix_at(offset: int) -> Column:
        return F.struct(
            *(
                F.lead(name, offset).over(window).alias(name)
                for name in ("timestamp", *COORDINATE_COLUMNS)
            )
        )

    return (
        points.withColumn("day_no", F.explode(days_in_range))
        .withColumns({"previous": fix_at(-1), "next": fix_at(1)})
        .where(F.col("day_no") == day_number("timestamp"))
        .withColumns(
            {
                "previous": F.when(unbroken(previous_fix, fix), previous_fix),
                "next": F.when(unbroken(fix, next_fix), next_fix),
            }
        )
    )


def track_legs(points: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive points on a track, with the fixes ``start`` and ``end``.

    ``day_no`` is the day of the ``end`` fix.
    """
    return (
        with_neighbours(points)
        .where(F.col("previous").isNotNull())
        .select(
            "satid",
            "day_no",
            F.col("previous").alias("start"),
            current_fix().alias("end"),
        )
    )
