"""Forecast ground station passes and satellite conjunctions from fitted orbits."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitrail.functions.geometry import (
    ESCAPE_SPEED_KM_S,
    Vector,
    clamp,
    ecef_to_position,
)
from orbitrail.functions.utc import DAY_S, HOUR_S
from orbitrail.models import kepler
from orbitrail.models.motion import EARTH_ROTATION_RAD_S, get_valid_track_points
from orbitrail.models.orbits import fit_orbits, predicted_position, repartition_orbits
from orbitrail.operators.projections import with_computed_once
from orbitrail.operators.proximity import CLOSE_KM, find_close_pairs
from orbitrail.operators.runs import Measure, RunSpec
from orbitrail.operators.slices import slice_by_day
from orbitrail.plans.encounters.ground import (
    MIN_ELEVATION,
    elevation_degrees,
    find_sightings,
    site_geometry,
)
from orbitrail.schemas import BIGINT, DOUBLE, COORDINATE_COLUMNS, struct_of
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

# Slightly longer than the orbital period of most satellites in low Earth orbit.
HORIZON_S = 2 * HOUR_S

# Screening step sizes. These control how the work is split and do not affect the results.
PASS_STEP_S = 60
CONJUNCTION_STEP_S = 15

# Columns that indicate forecast reliability.
_QUALITY_COLUMNS = ["orbit_age_s", "underdetermined"]

_VISIBLE_INTERVAL_SCHEMA = struct_of(
    start_ts=BIGINT, end_ts=BIGINT, peak_ts=BIGINT, sine=DOUBLE
)

# Limits the per-second positions and elevations held in worker memory to about 10 MB.
_SECONDS_PER_BATCH = 60_000


def get_archive_end(points: DataFrame) -> int:
    """Return the latest observation timestamp, guarding against a single misdated satellite.

    If the most recently observed satellite is over an hour ahead of the next, use the latter's last timestamp.
    This prevents one satellite's bad timestamps from shifting the forecast window for the whole fleet.
    """
    last_seen = points.groupBy("satid").agg(F.max("timestamp").alias("last_ts"))
    latest = [row.last_ts for row in last_seen.orderBy(F.desc("last_ts")).take(2)] or [
        0
    ]
    return latest[0] if latest[0] - latest[-1] <= HOUR_S else latest[-1]


def _propagate_orbits(orbits: DataFrame, timestamps: Column) -> DataFrame:
    """Propagate each orbit to an array of timestamps, adding ``timestamp``, ``place_km`` and coordinate columns."""
    return (
        orbits.withColumn("timestamp", F.explode(timestamps))
        .withColumn("place_km", predicted_position(F.col("timestamp")))
        .transform(with_computed_once, ecef_to_position(Vector.of("place_km")))
    )


def predict_tracks(orbits: DataFrame, time_range: range) -> DataFrame:
    """Propagate every orbit, regardless of age, to the midpoint of each step in ``time_range``.

    ``step_start`` is the start of the step. ``orbit_age_s`` is the time from the last observation to the range start.
    """
    first, last = (
        F.lit(start + time_range.step // 2).cast("long")
        for start in (time_range[0], time_range[-1])
    )
    tracks = _propagate_orbits(
        _with_orbit_age(orbits, time_range),
        F.sequence(first, last, F.lit(time_range.step)),
    )
    return tracks.withColumn("step_start", F.col("timestamp") - time_range.step // 2)


def _with_orbit_age(orbits: DataFrame, time_range: range) -> DataFrame:
    return repartition_orbits(orbits).withColumn(
        "orbit_age_s", time_range.start - F.col("last_ts").cast("long")
    )


def _compute_step_visibility(
    steps: pd.DataFrame, sites: pd.DataFrame, time_range: range
) -> pd.DataFrame:
    """Compute the :func:`_visible_interval` fields for each row-aligned pair of orbit step and site."""
    timestamps = steps["step_start"].to_numpy()[:, None] + np.arange(time_range.step)
    days = (timestamps - steps["epoch_ts"].to_numpy()[:, None]) / DAY_S

    # Propagate once for consecutive rows that differ only by site.
    is_new_track = np.diff(steps.to_numpy(), axis=0, prepend=np.nan).any(axis=1)
    orbit = steps[list(kepler.PARAMETERS)].to_numpy().T
    positions = kepler.propagate(orbit[:, is_new_track, None], days[is_new_track])[
        :, np.cumsum(is_new_track) - 1
    ]

    zenith = sites[list(Vector._fields)].to_numpy().T
    range_vec = positions - (zenith * sites["site_radius"].to_numpy())[:, :, None]
    sin_elev = np.einsum("ars,ar->rs", range_vec, zenith) / np.sqrt(
        np.einsum("ars,ars->rs", range_vec, range_vec)
    )
    is_visible = (sin_elev >= math.sin(math.radians(MIN_ELEVATION))) & (
        timestamps < time_range.stop
    )
    sin_elev[~is_visible] = -1
    return pd.DataFrame(
        {
            "start_ts": timestamps[:, 0] + is_visible.argmax(axis=1),
            "end_ts": timestamps[:, -1] - is_visible[:, ::-1].argmax(axis=1),
            "peak_ts": timestamps[:, -1] - sin_elev[:, ::-1].argmax(axis=1),
            "sine": np.where(is_visible.any(axis=1), sin_elev.max(axis=1), np.nan),
        }
    )


def _visible_interval(time_range: range) -> Column:
    """Return the start, end and peak timestamps of the satellite's visibility from ``site`` within the row's step.

    ``sine`` is the sine of the peak elevation, or null if the satellite stays below ``MIN_ELEVATION``.
    """
    batch_size = max(1, _SECONDS_PER_BATCH // time_range.step)

    @F.pandas_udf(_VISIBLE_INTERVAL_SCHEMA)
    def visibility_udf(steps: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        batches = (
            slice(offset, offset + batch_size)
            for offset in range(0, len(steps), batch_size)
        )
        return pd.concat(
            [
                _compute_step_visibility(steps[batch], sites[batch], time_range)
                for batch in batches
            ],
            ignore_index=True,
        )

    site = F.struct(
        "site.site_radius", *(f"site.zenith.{axis}" for axis in Vector._fields)
    )
    return visibility_udf(F.struct(*kepler.PARAMETERS, "epoch_ts", "step_start"), site)


def forecast_passes(
    orbits: DataFrame, observers: DataFrame, time_range: range
) -> DataFrame:
    """Return the intervals in ``time_range`` during which a satellite is at or above ``MIN_ELEVATION`` from a site.

    Steps are screened at their midpoints. To avoid missing short passes, the site altitude and elevation threshold
    are lowered to allow for the maximum satellite motion and Earth rotation in half a step. Candidate steps are then
    evaluated at one-second resolution in the same task. Two passes within the same step are merged.
    """
    half_step = time_range.step / 2
    altitude_margin_m = (
        1000 * ESCAPE_SPEED_KM_S * half_step / math.cos(math.radians(MIN_ELEVATION))
    )
    site = F.struct(*(value.alias(name) for name, value in site_geometry().items()))
    tracks = predict_tracks(orbits, time_range)
    candidates = find_sightings(
        tracks.select(
            "satid",
            *_QUALITY_COLUMNS,
            *kepler.PARAMETERS,
            "epoch_ts",
            "step_start",
            *COORDINATE_COLUMNS,
        ),
        observers.withColumn("site", site).withColumn(
            "altitude_m", F.col("altitude_m") - altitude_margin_m
        ),
        MIN_ELEVATION - math.degrees(EARTH_ROTATION_RAD_S * half_step),
        carry=["site"],
    )

    # Each site-satellite pair has only one interval per step, so it can stay in one partition from here on.
    keys = ["observer_id", "satid", *_QUALITY_COLUMNS]
    intervals = (
        with_computed_once(candidates, {"piece": _visible_interval(time_range)})
        .select(*keys, "step_start", "piece.*")
        .where(F.col("sine").isNotNull())
        .repartition("observer_id", "satid")
        .groupBy(*keys, "step_start")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.struct(
                F.max("sine").alias("sine"),
                F.max_by("peak_ts", "sine").alias("timestamp"),
            ).alias("highest"),
        )
    )
    passes = RunSpec(
        keys,
        order=["start_ts"],
        fields=["end_ts"],
        continues=lambda previous, current: current["start_ts"]
        == previous["end_ts"] + 1,
        measures={"peak": Measure(F.max, F.col("highest"))},
    ).find(slice_by_day(intervals, "start_ts"))
    return passes.select(
        "observer_id",
        "satid",
        "first.start_ts",
        "last.end_ts",
        F.col("peak.timestamp").alias("peak_ts"),
        elevation_degrees(F.col("peak.sine")).alias("peak_elevation"),
        *_QUALITY_COLUMNS,
    )


def forecast_conjunctions(
    orbits: DataFrame, time_range: range, within_km: float = CLOSE_KM
) -> DataFrame:
    """Return the time of closest approach, miss distance and relative speed of pairs passing within ``within_km``.

    A conjunction can fall entirely between two samples, so the screening radius is padded by the maximum
    distance two satellites can close in half a step. Candidate pairs are then refined by extrapolating
    their relative motion, which is effectively linear over such a short interval.
    """
    half_step = time_range.step / 2
    velocity = Vector.of("next_km").minus(Vector.of("place_km"))
    points = checkpointed(
        predict_tracks(orbits, time_range)
        .withColumn("next_km", predicted_position(F.col("timestamp") + 1))
        .select(
            "satid",
            "timestamp",
            *COORDINATE_COLUMNS,
            *_QUALITY_COLUMNS,
            "place_km",
            velocity.packed().alias("velocity"),
        )
    )
    screening_radius_km = within_km + 2 * ESCAPE_SPEED_KM_S * half_step
    candidates = find_close_pairs(
        points, screening_radius_km, carry=["place_km", "velocity", *_QUALITY_COLUMNS]
    )

    separation = Vector.of("place_km_a").minus(Vector.of("place_km_b"))
    rel_velocity = Vector.of("velocity_b").minus(Vector.of("velocity_a"))
    offset_s = F.col("wait_s")
    encounter = F.struct(
        separation.minus(rel_velocity.scaled(offset_s)).length().alias("miss_km"),
        (F.col("timestamp") + F.round(offset_s).cast("long")).alias("closest_ts"),
        rel_velocity.length().alias("relative_speed_km_s"),
    )
    time_to_closest = F.zeroifnull(
        F.try_divide(separation.dot(rel_velocity), rel_velocity.dot(rel_velocity))
    )
    return (
        candidates.withColumn("wait_s", clamp(time_to_closest, -half_step, half_step))
        .transform(with_computed_once, {"encounter": encounter})
        .where(F.col("encounter.miss_km") <= within_km)
        .groupBy(
            "satid_a",
            "satid_b",
            F.greatest("orbit_age_s_a", "orbit_age_s_b").alias("orbit_age_s"),
            (F.col("underdetermined_a") | F.col("underdetermined_b")).alias(
                "underdetermined"
            ),
        )
        .agg(F.min("encounter").alias("closest"))
        .select("satid_a", "satid_b", "closest.*", *_QUALITY_COLUMNS)
    )


def get_current_orbits(
    archive: DataFrame, start: datetime | None = None
) -> tuple[DataFrame, int]:
    """Return each satellite's orbit as of ``start`` (default: :func:`get_archive_end`), and that Unix timestamp."""
    points = get_valid_track_points(archive)
    start_ts = get_archive_end(points) if start is None else int(start.timestamp())
    return checkpointed(fit_orbits(points, as_of=start_ts)), start_ts


def pass_forecast(
    spark: SparkSession, data_dir: str, start: datetime | None = None
) -> DataFrame:
    """Forecast passes over all ground sites for two hours from ``start`` or the archive end, for poll scheduling."""
    orbits, start_ts = get_current_orbits(
        read_table(spark, data_dir, "position_archive"), start
    )
    observers = read_table(spark, data_dir, "observers")
    return forecast_passes(
        orbits, observers, range(start_ts, start_ts + HORIZON_S, PASS_STEP_S)
    )


def conjunction_forecast(
    spark: SparkSession, data_dir: str, start: datetime | None = None
) -> DataFrame:
    """Forecast conjunctions within 50 km for two hours from ``start`` or the archive end."""
    orbits, start_ts = get_current_orbits(
        read_table(spark, data_dir, "position_archive"), start
    )
    return forecast_conjunctions(
        orbits, range(start_ts, start_ts + HORIZON_S, CONJUNCTION_STEP_S)
    )
