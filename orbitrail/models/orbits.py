"""Fit orbits to archived tracks and use them to predict positions.

Burns change an orbit and drag varies over time, so each satellite's history is split into *arcs* at burns
and at weekly boundaries counted back from its last day. Each arc is fitted separately.
Raw points are held in memory one satellite-day at a time; tasks that span a full history see only daily summaries.
"""

import logging
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orbitrail.functions.geometry import (
    EARTH_RADIUS_KM,
    LOW_ORBIT_KM,
    Vector,
    cartesian_km,
    direction,
    elapsed_s,
    orbit_radius,
    ecef_to_position,
)
from orbitrail.functions.utc import DAY_S, HOUR_S, day_number, period_number
from orbitrail.models import kepler
from orbitrail.models.motion import (
    EARTH_MU,
    get_valid_track_points,
    compute_size_changes,
    compute_leg_orbit_sizes,
)
from orbitrail.operators.arrays import Columns, map_groups
from orbitrail.operators.joins import broadcast_if_small
from orbitrail.operators.proximity import CLOSE_KM
from orbitrail.operators.slices import slice_by_day, with_previous_row
from orbitrail.schemas import BIGINT, DOUBLE, INT, struct_of
from orbitrail.session import setting, shuffle_partitions
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed

log = logging.getLogger(__name__)

ARC_DAYS = 7

# Number of passes over all points. Each iteration evaluates the current orbits and updates them for the next.
FIT_ITERATIONS = 3

# Rows hold entire tracks or matrices during fitting and would fill Spark's 64 MB Arrow batches, which workers copy often.
_BATCH_BYTES = "1m"

_ARC_KEYS = ["satid", "epoch_ts"]
_DOUBLE_ARRAY = ArrayType(DOUBLE)
_INITIAL_ORBITS_SCHEMA = struct_of(
    satid=BIGINT, epoch_ts=INT, usual_km=DOUBLE, orbit=_DOUBLE_ARRAY
)
_FIT_EVALUATION_SCHEMA = struct_of(
    points=BIGINT,
    outliers=BIGINT,
    usual_km=DOUBLE,
    fit_error_km=DOUBLE,
    uncertainty_km=DOUBLE,
    improved=_DOUBLE_ARRAY,
)


def fit_orbits(points: DataFrame, as_of: float | None = None) -> DataFrame:
    """Fit a least-squares orbit to all points of each arc. If ``as_of`` is set, fit only the arcs nearest that time.

    Each row has the :data:`~.kepler.PARAMETERS` at ``epoch_ts``, :class:`~.kepler.FitAssessment` metrics, and the
    ``first_ts`` and ``last_ts`` of its points. Its validity interval is (``since``, ``until``], with null bounds at
    either end of the history. ``underdetermined`` flags orbits whose uncertainty one day ahead exceeds the
    conjunction threshold. Satellites never observed twice within five minutes get no orbit; their count is logged.
    """
    size_changes = checkpointed(compute_size_changes(compute_leg_orbit_sizes(points)))
    arc_filter = (
        F.lit(True) if as_of is None else _arc_overlaps(F.lit(as_of), F.lit(as_of))
    )
    arcs = checkpointed(_split_into_arcs(size_changes).where(arc_filter))
    satellite_days = checkpointed(_distinct_satellite_days(points))
    if (
        unfitted_count := satellite_days.select("satid")
        .distinct()
        .join(arcs, "satid", "left_anti")
        .count()
    ):
        log.warning(
            "%d satellites have no two points that fit an orbit", unfitted_count
        )

    arcs_by_day = _arcs_by_day(
        satellite_days, arcs.select(*_ARC_KEYS, "since", "until", "usual_decay")
    )
    tracks = checkpointed(_daily_tracks(_assign_arcs(points, arcs_by_day)))
    candidates = _estimate_initial_orbits(_assign_arcs(size_changes, arcs_by_day))
    fits = []
    with setting(
        points.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES
    ):
        for _ in range(FIT_ITERATIONS):
            fits.append(checkpointed(_evaluate_fits(tracks, candidates)))
            candidates = fits[-1].select(
                *_ARC_KEYS, "usual_km", F.col("improved").alias("orbit")
            )

    # A Gauss-Newton step can overshoot on poorly constrained arcs, so keep the iteration with the lowest residual.
    fit_result = F.struct(
        "usual_km", "orbit", "points", "outliers", "fit_error_km", "uncertainty_km"
    )
    best = (
        reduce(DataFrame.union, fits)
        .groupBy(*_ARC_KEYS)
        .agg(F.min(fit_result).alias("best"))
        .select(*_ARC_KEYS, "best.*")
    )
    time_bounds = tracks.groupBy(*_ARC_KEYS).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    parameters = {
        name: F.col("orbit")[index] for index, name in enumerate(kepler.PARAMETERS)
    }
    orbits = best.withColumns(
        {**parameters, "underdetermined": F.col("uncertainty_km") > CLOSE_KM}
    )
    return (
        orbits.join(time_bounds, _ARC_KEYS)
        .join(arcs, _ARC_KEYS)
        .drop("orbit", "usual_km", "usual_decay")
    )


def _split_into_arcs(size_changes: DataFrame) -> DataFrame:
    """Return each arc with its validity interval and the satellite's ``usual_decay`` in km per day.

    An arc of a few hours is too short to estimate drag, so its fit starts from the average decay between burns over
    the full history. Adding one day to the denominator shrinks that estimate toward zero for short histories.
    """
    timestamp = F.col("timestamp")
    is_burn = F.col("step_ratio") > 1
    is_low_orbit = F.col("size_km") < EARTH_RADIUS_KM + LOW_ORBIT_KM
    segments = (
        size_changes.withColumn(
            "spell",
            F.count_if(is_burn).over(
                Window.partitionBy("satid", "day_no").orderBy(timestamp)
            ),
        )
        .groupBy("satid", "day_no", "spell")
        .agg(
            F.min(timestamp).alias("first_ts"),
            F.max(timestamp).alias("last_ts"),
            F.count_if(is_burn).alias("burns"),
            F.sum(F.when(is_low_orbit & ~is_burn, F.col("step_km"))).alias(
                "coasted_km"
            ),
            F.sum(F.when(~is_burn, timestamp - F.col("previous_ts"))).alias(
                "coasted_s"
            ),
        )
    )
    running_window = Window.partitionBy("satid").orderBy("first_ts")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decay = F.sum("coasted_km").over(full_window) / (
        F.sum("coasted_s").over(full_window) / DAY_S + 1
    )
    first_ts = F.col("first_ts").cast("long")
    epoch_ts = F.col("epoch_ts").cast("long")
    return (
        segments.withColumns(
            {
                "weeks_back": period_number(
                    F.max("day_no").over(full_window) - F.col("day_no"), ARC_DAYS
                ),
                "burns": F.sum("burns").over(running_window),
                "usual_decay": F.least(decay, F.lit(0.0)),
            }
        )
        .groupBy("satid", "weeks_back", "burns", "usual_decay")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("epoch_ts"))
        .select(
            *_ARC_KEYS,
            "usual_decay",
            ((F.lag(epoch_ts).over(running_window) + first_ts) / 2).alias("since"),
            ((F.lead(first_ts).over(running_window) + epoch_ts) / 2).alias("until"),
        )
    )


def _distinct_satellite_days(df: DataFrame) -> DataFrame:
    return df.select("satid", day_number("timestamp").alias("day_no")).distinct()


def _arc_overlaps(start: Column, end: Column) -> Column:
    return (F.col("since").isNull() | (F.col("since") < end)) & (
        F.col("until").isNull() | (start <= F.col("until"))
    )


def _arcs_by_day(satellite_days: DataFrame, arcs: DataFrame) -> DataFrame:
    """Join each satellite-day to the arcs whose validity intervals overlap it."""
    day_start = F.col("day_no").cast("long") * DAY_S
    return broadcast_if_small(
        satellite_days.join(arcs, "satid").where(
            _arc_overlaps(day_start, day_start + DAY_S - 1)
        )
    )


def _assign_arcs(df: DataFrame, arcs_by_day: DataFrame) -> DataFrame:
    """Join each row to the single arc that is valid at its ``timestamp``."""
    timestamp = F.col("timestamp")
    with_day = df.withColumn("day_no", day_number(timestamp))
    return with_day.join(arcs_by_day, ["satid", "day_no"]).where(
        _arc_overlaps(timestamp, timestamp)
    )


def _estimate_initial_orbits(median_legs: DataFrame) -> DataFrame:
    """Estimate an initial orbit for each arc using only its median legs (up to 2,016 per week)."""
    endpoint_columns = {
        f"{endpoint}_{axis}": component * orbit_radius(f"{endpoint}.sataltitude")
        for endpoint in ("start", "end")
        for axis, component in direction(
            f"{endpoint}.satlatitude", f"{endpoint}.satlongitude"
        )
        ._asdict()
        .items()
    }
    legs = median_legs.withColumns(
        {"seconds": elapsed_s(F.col("start"), F.col("end")), **endpoint_columns}
    )
    legs = legs.select(
        *_ARC_KEYS, "timestamp", "seconds", "size_km", "usual_decay", *endpoint_columns
    )
    return map_groups(legs, _ARC_KEYS, _estimate_arc_orbits, _INITIAL_ORBITS_SCHEMA)


def _estimate_arc_orbits(legs: Columns, opens_arc: np.ndarray) -> Columns:
    """Initialize each arc's orbit from its last leg, then refine it against the endpoints of all the given legs."""
    start, end = (
        np.stack([legs[f"{endpoint}_{axis}"] for axis in Vector._fields])
        for endpoint in ("start", "end")
    )
    end_ts = legs["timestamp"]
    duration_s = legs["seconds"]
    is_arc_end = np.roll(opens_arc, -1)
    last_legs = (
        values[..., is_arc_end]
        for values in (start, end, duration_s, legs["size_km"], legs["usual_decay"])
    )

    arc_ids = np.repeat(np.cumsum(opens_arc) - 1, 2)
    positions = np.stack((start, end), axis=-1).reshape(3, -1)
    days = (
        np.column_stack((end_ts - duration_s, end_ts)).ravel()
        - end_ts[is_arc_end][arc_ids]
    ) / DAY_S
    orbit = kepler.refine_orbits(
        kepler.estimate_initial_orbits(*last_legs), arc_ids, days, positions
    )
    residual_scale_km = kepler.geometric_mean_residual(
        positions - kepler.propagate(orbit[:, arc_ids], days), arc_ids
    )
    return {
        **{key: legs[key][opens_arc] for key in _ARC_KEYS},
        "usual_km": residual_scale_km,
        "orbit": orbit.T.tolist(),
    }


def _daily_tracks(points: DataFrame) -> DataFrame:
    """Collect the points of each arc and day (at most 86,400) into a flat ``track`` of (days since epoch, x, y, z)."""
    point = F.array((F.col("timestamp") - F.col("epoch_ts")) / DAY_S, *cartesian_km())
    return points.groupBy(*_ARC_KEYS, "day_no").agg(
        F.flatten(F.sort_array(F.collect_list(point))).alias("track"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def _evaluate_fits(tracks: DataFrame, orbits: DataFrame) -> DataFrame:
    """Compute each daily track's normal equations within its partition, then aggregate and solve them per arc."""

    @F.pandas_udf(_DOUBLE_ARRAY)
    def fit_sums_udf(
        orbit: pd.Series, residual_scale_km: pd.Series, track: pd.Series
    ) -> pd.Series:
        arrays = (values.reshape(-1, 4).T for values in track)
        return pd.Series(
            [
                kepler.compute_fit_sums(*fit, arr[0], arr[1:])
                for *fit, arr in zip(orbit, residual_scale_km, arrays)
            ]
        )

    @F.pandas_udf(_FIT_EVALUATION_SCHEMA)
    def assess_fit_udf(orbit: pd.Series, daily_sums: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                kepler.assess_fit(parameters, sum(sums))
                for parameters, sums in zip(orbit, daily_sums)
            ]
        )

    arc_days = tracks.join(broadcast_if_small(orbits), _ARC_KEYS).withColumn(
        "sums", fit_sums_udf("orbit", "usual_km", "track")
    )
    arcs = arc_days.groupBy(*_ARC_KEYS, "orbit").agg(
        F.sort_array(F.collect_list(F.struct("day_no", "sums"))).alias("days")
    )
    return arcs.withColumn("assessment", assess_fit_udf("orbit", "days.sums")).select(
        *_ARC_KEYS, "orbit", "assessment.*"
    )


def repartition_orbits(orbits: DataFrame) -> DataFrame:
    """Repartition orbits by satellite across all shuffle partitions.

    Each orbit is a small row that later explodes into hundreds, so Spark would otherwise use too few tasks.
    """
    return orbits.repartition(shuffle_partitions(orbits.sparkSession), "satid")


def predicted_position(timestamp: Column) -> Column:
    """Return the position predicted by the row's orbit at a Unix timestamp, as an ECEF vector struct."""

    @F.pandas_udf(struct_of(x=DOUBLE, y=DOUBLE, z=DOUBLE))
    def propagate_udf(orbit: pd.DataFrame, days: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            kepler.propagate(orbit.to_numpy().T, days.to_numpy()).T,
            columns=["x", "y", "z"],
        )

    return propagate_udf(
        F.struct(*kepler.PARAMETERS), (timestamp - F.col("epoch_ts")) / DAY_S
    )


def orbital_element_columns() -> list[Column]:
    """Return columns for semi-major axis, eccentricity, inclination, period and decay rate in conventional units."""
    mean_motion = F.sqrt(EARTH_MU / F.pow("axis_km", 3)) * (1 + F.col("motion_excess"))
    return [
        F.col("axis_km").alias("semi_major_axis_km"),
        F.hypot("eccentricity_to_node", "eccentricity_across").alias("eccentricity"),
        F.degrees(F.acos(F.cos("inclination"))).alias("inclination_deg"),
        (2 * F.pi() / mean_motion).alias("period_s"),
        F.col("axis_km_per_day"),
    ]


def _find_missing_steps(points: DataFrame, step_s: int, horizon_s: int) -> DataFrame:
    """Return the start of each unobserved step, from a satellite's first point to ``horizon_s`` after its last."""
    observed_steps = points.groupBy(
        "satid", period_number("timestamp", step_s).alias("step")
    ).agg(
        F.min("timestamp").alias("seen_next"),
        F.max("timestamp").cast("long").alias("seen_last"),
    )
    observed_steps = checkpointed(observed_steps)
    gaps = with_previous_row(
        slice_by_day(observed_steps, "seen_next"), ["satid"], ["step"], ["seen_last"]
    )
    gaps = gaps.select(
        "satid",
        "previous.seen_last",
        "seen_next",
        (F.col("step") - 1).alias("last_step"),
    )
    forecast_ranges = observed_steps.groupBy("satid").agg(
        F.max("seen_last").alias("seen_last")
    )
    forecast_ranges = forecast_ranges.withColumn(
        "last_step", period_number(F.col("seen_last") + horizon_s, step_s)
    )

    first_step = period_number("seen_last", step_s) + 1
    timestamp = F.col("step") * step_s
    return (
        gaps.unionByName(forecast_ranges, allowMissingColumns=True)
        .where(first_step <= F.col("last_step"))
        .withColumn("step", F.explode(F.sequence(first_step, "last_step")))
        .select(
            "satid",
            timestamp.alias("timestamp"),
            F.when(F.col("seen_next").isNull(), "ahead").otherwise("gap").alias("kind"),
            F.least(
                timestamp - F.col("seen_last"), F.col("seen_next") - timestamp
            ).alias("nearest_seen_s"),
        )
    )


def predict_positions(
    points: DataFrame, step_s: int = HOUR_S, horizon_s: int = DAY_S
) -> DataFrame:
    """Predict each satellite's position at the start of every unobserved step, using the nearest arc's orbit.

    ``kind`` is ``gap`` for gaps of any length within the history, and ``ahead`` for the ``horizon_s`` after it ends.
    Predictions become less reliable as ``nearest_seen_s`` grows, due to drag and unobserved burns.
    """
    steps = _find_missing_steps(points, step_s, horizon_s)
    steps = checkpointed(
        steps.repartition(
            shuffle_partitions(points.sparkSession), "satid", day_number("timestamp")
        )
    )
    return (
        _assign_arcs(
            steps, _arcs_by_day(_distinct_satellite_days(steps), fit_orbits(points))
        )
        .withColumn("at", predicted_position(F.col("timestamp")))
        .select(
            *steps.columns,
            *(
                value.alias(name)
                for name, value in ecef_to_position(Vector.of("at")).items()
            ),
            "epoch_ts",
            *orbital_element_columns(),
            "fit_error_km",
            "underdetermined",
        )
    )


def backtest_orbits(archive: DataFrame, holdout_s: int = 2 * DAY_S) -> DataFrame:
    """Hold out the end of each satellite's history, fit the rest, and measure prediction error on the holdout.

    Returns one row per satellite in the archive. Errors are null if no orbit can be fitted to its training data.
    """
    timestamp = F.col("timestamp")
    points = get_valid_track_points(archive)
    cutoffs = broadcast_if_small(
        points.groupBy("satid").agg((F.max(timestamp) - holdout_s).alias("known_until"))
    )
    flagged_points = points.join(cutoffs, "satid").withColumn(
        "hidden", timestamp > F.col("known_until")
    )
    orbits = fit_orbits(
        flagged_points.where("NOT hidden").select(points.columns), as_of=math.inf
    )
    errors = (
        flagged_points.where("hidden")
        .join(broadcast_if_small(orbits), "satid")
        .withColumn("at", predicted_position(timestamp))
        .withColumn("error_km", Vector.of("at").minus(cartesian_km()).length())
        .groupBy("satid", "epoch_ts", "underdetermined")
        .agg(
            F.count("*").alias("checked_points"),
            (F.avg(timestamp - F.col("epoch_ts")) / HOUR_S).alias("mean_hours_ahead"),
            F.median("error_km").alias("median_error_km"),
            F.max("error_km").alias("max_error_km"),
        )
    )
    return (
        archive.select("satid")
        .dropna()
        .distinct()
        .join(errors, "satid", "left")
        .fillna(0, ["checked_points"])
    )


def orbit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hourly positions across all gaps and one day ahead, including the fitted orbit used for each."""
    return predict_positions(
        get_valid_track_points(read_table(spark, data_dir, "position_archive"))
    )


def orbital_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's orbital element history, with a new fit after every burn and at least weekly."""
    orbits = fit_orbits(
        get_valid_track_points(read_table(spark, data_dir, "position_archive"))
    )
    quality_columns = "fit_error_km", "uncertainty_km", "underdetermined"
    return orbits.select(
        "satid",
        "first_ts",
        "last_ts",
        "epoch_ts",
        "points",
        "outliers",
        *orbital_element_columns(),
        *quality_columns,
    )


def orbit_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each satellite's prediction errors, using its last two days as the holdout set."""
    return backtest_orbits(read_table(spark, data_dir, "position_archive"))
