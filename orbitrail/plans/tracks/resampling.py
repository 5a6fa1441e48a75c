"""Track resampling to a regular time grid, and track simplification within an error tolerance."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import Vector, cartesian_km, elapsed_s, interpolate
from orbitrail.operators.arrays import Columns, map_satellite_days
from orbitrail.operators.points import (
    MAX_GAP_S,
    current_fix,
    track_points,
    with_neighbours,
)
from orbitrail.schemas import (
    BIGINT,
    INT,
    COORDINATE_COLUMNS,
    COORDINATE_FIELDS,
    struct_of,
)
from orbitrail.sources.capture import read_table

SIMPLIFIED_POINTS = struct_of(
    satid=BIGINT, timestamp=INT, track_start_ts=INT, **COORDINATE_FIELDS
)


def resample_tracks(archive: DataFrame, step_s: int = 60) -> DataFrame:
    """Interpolate each track at every multiple of ``step_s``, without extrapolating or filling gaps between tracks."""
    start, end = F.col("previous"), current_fix()
    first_index = F.ceil(F.coalesce(start["timestamp"] + 1, end["timestamp"]) / step_s)
    last_index = F.floor(end["timestamp"] / step_s)
    grid_ts = F.col("grid_ts")
    is_interpolated = F.col("grid_ts") != F.col("timestamp")
    interpolated = interpolate(
        start, end, (grid_ts - start["timestamp"]) / elapsed_s(start, end)
    )
    return (
        with_neighbours(track_points(archive))
        .where(first_index <= last_index)
        .withColumn(
            "grid_ts",
            F.explode(
                F.sequence(first_index * step_s, last_index * step_s, F.lit(step_s))
            ),
        )
        .select(
            "satid",
            grid_ts.cast("int"),
            *(
                F.when(is_interpolated, interpolated[name])
                .otherwise(F.col(name))
                .alias(name)
                for name in COORDINATE_COLUMNS
            ),
            is_interpolated.alias("interpolated"),
        )
    )


def thin_tracks(archive: DataFrame, tolerance_km: float = 25.0) -> DataFrame:
    """Simplify each day's tracks so that linear interpolation reconstructs them within ``tolerance_km``.

    Uses Douglas-Peucker with synchronized Euclidean distance: the error is measured between positions
    at the same timestamp, which preserves the track's timing as well as its shape.
    """
    points = track_points(archive).withColumns(cartesian_km()._asdict())
    return map_satellite_days(
        points,
        partial(_simplify_daily_tracks, tolerance_km=tolerance_km),
        SIMPLIFIED_POINTS,
    )


def _simplify_daily_tracks(
    points: Columns, opens_day: np.ndarray, tolerance_km: float
) -> Columns:
    """Run vectorized Douglas-Peucker, splitting segments until every point is within ``tolerance_km``."""
    timestamps = points["timestamp"].astype(np.int64)
    positions = np.column_stack([points[axis] for axis in Vector._fields])
    is_track_start = opens_day | (
        np.diff(timestamps, prepend=timestamps[0]) > MAX_GAP_S
    )
    keep_mask = is_track_start | np.roll(is_track_start, -1)

    endpoints = np.flatnonzero(keep_mask)
    candidates = np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, candidates)
    left = endpoints[next_endpoint - 1]
    right = endpoints[next_endpoint]
    while candidates.size:
        fraction = (timestamps[candidates] - timestamps[left]) / (
            timestamps[right] - timestamps[left]
        )
        interpolated = positions[left] + fraction[:, None] * (
            positions[right] - positions[left]
        )
        error = np.linalg.norm(positions[candidates] - interpolated, axis=1)

        is_segment_start = np.diff(left, prepend=-1) != 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_error = np.maximum.reduceat(error, segment_starts)[segment_ids]
        split_index = np.minimum.reduceat(
            np.where(error == max_error, candidates, len(timestamps)), segment_starts
        )[segment_ids]
        needs_split = max_error > tolerance_km
        keep_mask[split_index[needs_split]] = True

        is_pending = needs_split & (candidates != split_index)
        left = np.where(candidates > split_index, split_index, left)[is_pending]
        right = np.where(candidates < split_index, split_index, right)[is_pending]
        candidates = candidates[is_pending]

    columns = {
        **points,
        "track_start_ts": points["timestamp"][is_track_start][
            np.cumsum(is_track_start) - 1
        ],
    }
    return {name: values[keep_mask] for name, values in columns.items()}


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every trajectory to a common one-minute grid, interpolating between polls."""
    return resample_tracks(read_table(spark, data_dir, "position_archive"))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify trajectories to the points needed to reconstruct them within 25 km."""
    return thin_tracks(read_table(spark, data_dir, "position_archive"))
