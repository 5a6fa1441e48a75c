"""Orbit propagation and fitting in NumPy, vectorized over orbits or times along the last axis.

An orbit is a Keplerian ellipse with constant drag decay and precession of the node and perigee, defined by
``PARAMETERS`` at an epoch. Times are in days since the epoch, angles in radians, and positions in ECEF km.
"""

from typing import NamedTuple

import numpy as np

from orbitrail.functions.geometry import EARTH_RADIUS_KM
from orbitrail.functions.utc import DAY_S
from orbitrail.models.motion import EARTH_MU, EARTH_ROTATION_RAD_S

# Maps each parameter to its prior scale: the expected deviation from the initial estimate.
PARAMETERS = {
    "axis_km": 1000.0,
    "eccentricity_to_node": 0.1,
    "eccentricity_across": 0.1,
    "inclination": 1.0,
    "node_longitude": 1.0,
    "mean_angle_from_node": 1.0,
    "axis_km_per_day": 0.2,
    "node_per_day": 0.001,
    "perigee_per_day": 0.05,
    "motion_excess": 0.0001,
}

# The Earth's oblateness J2 times its squared equatorial radius, in km^2.
_OBLATENESS = 1.082_63e-3 * 6378.137**2

_PARAMETER_SCALES = np.array(list(PARAMETERS.values()))[:, None]
_POSITION_ERROR_KM = 0.02
_OUTLIER_FACTOR = 10
_FINITE_DIFFERENCE_STEP = 1e-7
_DAMPING = 1e-12

# Widen the fit window around the epoch gradually to avoid converging on the wrong revolution count.
_HORIZONS_DAYS = (0.01, 0.04, 0.15, 0.6, 2.5, 10.0, np.inf, np.inf)

# Computing the Jacobian takes 1.6 KB per position, or 140 MB for a full day at one-second resolution.
_POSITIONS_PER_BATCH = 8192


def propagate(orbit: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Propagate the orbits to the given times and return ECEF positions."""
    (
        axis,
        ecc_x,
        ecc_y,
        inclination,
        node,
        mean_arg_lat,
        decay,
        node_rate,
        perigee_rate,
        motion_excess,
    ) = orbit
    eccentricity = np.minimum(np.hypot(ecc_x, ecc_y), 0.98)
    perigee = np.arctan2(ecc_y, ecc_x) + perigee_rate * days
    mean_motion = np.sqrt(EARTH_MU / axis**3) * DAY_S
    mean_anomaly = (
        mean_arg_lat
        + mean_motion * days * (1 + motion_excess - 0.75 * decay / axis * days)
        - perigee
    )

    # Solve Kepler's equation using Newton's method with Danby's starting value.
    anomaly = mean_anomaly + 0.85 * eccentricity * np.sign(np.sin(mean_anomaly))
    for _ in range(6):
        anomaly -= (anomaly - eccentricity * np.sin(anomaly) - mean_anomaly) / (
            1 - eccentricity * np.cos(anomaly)
        )

    # Represent planar coordinates as complex numbers so that each rotation is a multiplication.
    perifocal = (
        np.cos(anomaly)
        - eccentricity
        + 1j * np.sqrt(1 - eccentricity**2) * np.sin(anomaly)
    )
    nodal = (axis + decay * days) * perifocal * np.exp(1j * perigee)
    current_node = node + (node_rate - EARTH_ROTATION_RAD_S * DAY_S) * days
    equatorial = (nodal.real + 1j * nodal.imag * np.cos(inclination)) * np.exp(
        1j * current_node
    )
    return np.stack(
        (equatorial.real, equatorial.imag, nodal.imag * np.sin(inclination))
    )


def estimate_initial_orbits(
    start_pos: np.ndarray,
    end_pos: np.ndarray,
    seconds: np.ndarray,
    size_km: np.ndarray,
    decay: np.ndarray,
) -> np.ndarray:
    """Estimate orbits from pairs of positions a few ``seconds`` apart, with the epoch at ``end_pos``."""
    # Both positions lie in the orbital plane after correcting for the Earth's rotation between them.
    rotated_start = (start_pos[0] + 1j * start_pos[1]) * np.exp(
        -1j * EARTH_ROTATION_RAD_S * seconds
    )
    normal = np.cross(
        np.stack((rotated_start.real, rotated_start.imag, start_pos[2])),
        end_pos,
        axis=0,
    )
    inclination = np.arctan2(np.hypot(normal[0], normal[1]), normal[2])
    node = np.arctan2(normal[0], -normal[1])
    equatorial = (end_pos[0] + 1j * end_pos[1]) * np.exp(-1j * node)
    arg_lat = np.arctan2(
        equatorial.imag * np.cos(inclination) + end_pos[2] * np.sin(inclination),
        equatorial.real,
    )

    # Derive the eccentricity vector from the ratio of semi-latus rectum to radius and the radial velocity.
    radius = np.linalg.norm(end_pos, axis=0)
    radial_velocity = (radius - np.linalg.norm(start_pos, axis=0)) / seconds
    ecc_vector = (
        size_km / radius - 1 + 1j * radial_velocity * np.sqrt(size_km / EARTH_MU)
    )
    eccentricity = np.minimum(np.abs(ecc_vector), 0.95)
    perigee = arg_lat - np.angle(ecc_vector)
    anomaly = 2 * np.arctan(
        np.sqrt((1 - eccentricity) / (1 + eccentricity))
        * np.tan(np.angle(ecc_vector) / 2)
    )
    axis = size_km / (1 - eccentricity**2)
    node_rate = (
        -1.5
        * _OBLATENESS
        / size_km**2
        * np.sqrt(EARTH_MU / axis**3)
        * DAY_S
        * np.cos(inclination)
    )
    mean_arg_lat = perigee + anomaly - eccentricity * np.sin(anomaly)
    zeros = np.zeros_like(axis)
    ecc_x = eccentricity * np.cos(perigee)
    ecc_y = eccentricity * np.sin(perigee)
    return np.stack(
        (
            axis,
            ecc_x,
            ecc_y,
            inclination,
            node,
            mean_arg_lat,
            decay,
            node_rate,
            zeros,
            zeros,
        )
    )


def refine_orbits(
    initial_orbit: np.ndarray,
    arc_ids: np.ndarray,
    days: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Refine the orbits of all arcs at once using Gauss-Newton least squares.

    ``arc_ids`` holds each position's arc index and must be sorted in ascending order. Updates are scaled by
    ``PARAMETERS``, with a unit prior centered on ``initial_orbit``, so parameters that the observations do not
    constrain keep their initial values.
    """
    identity = np.eye(len(PARAMETERS))
    arc_starts = np.flatnonzero(np.diff(arc_ids, prepend=-1))
    orbit = initial_orbit.copy()
    for horizon in _HORIZONS_DAYS:
        predicted, jacobian = _position_and_jacobian(orbit[:, arc_ids], days)
        residuals = positions - predicted
        weighted_jacobian = (
            jacobian * _robust_weights(residuals, arc_ids, days, horizon)[:, None, None]
        )
        normal_matrix = np.add.reduceat(
            weighted_jacobian @ jacobian.transpose(0, 2, 1), arc_starts
        )
        data_term = np.add.reduceat(
            weighted_jacobian @ residuals.T[:, :, None], arc_starts
        )
        prior_term = ((initial_orbit - orbit) / _PARAMETER_SCALES).T[:, :, None]
        step = np.linalg.solve(
            normal_matrix * (1 + _DAMPING * identity) + identity, data_term + prior_term
        )
        orbit += _PARAMETER_SCALES * step[:, :, 0].T
        orbit[0] = np.maximum(orbit[0], EARTH_RADIUS_KM)
    return orbit


def geometric_mean_residual(residuals: np.ndarray, arc_ids: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each arc's residual norms, which is robust to a few outliers."""
    log_distance = np.log(np.linalg.norm(residuals, axis=0) + _POSITION_ERROR_KM)
    return np.exp(np.bincount(arc_ids, log_distance) / np.bincount(arc_ids))


def compute_fit_sums(
    orbit: np.ndarray, residual_scale_km: float, days: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute fit statistics for one orbit that can be summed across any partitioning of its arc.

    The result holds the point count, outlier count, sum of log residual norms and sum of weights, followed by
    the flattened weighted normal matrix, augmented with the residuals.
    """
    batches = (
        slice(offset, offset + _POSITIONS_PER_BATCH)
        for offset in range(0, len(days), _POSITIONS_PER_BATCH)
    )
    return sum(
        _compute_partial_sums(
            orbit, residual_scale_km, days[batch], positions[:, batch]
        )
        for batch in batches
    )


def _compute_partial_sums(
    orbit: np.ndarray, residual_scale_km: float, days: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    predicted, jacobian = _position_and_jacobian(orbit[:, None], days)
    residuals = positions - predicted
    distance = np.linalg.norm(residuals, axis=0) + _POSITION_ERROR_KM
    weights = _inverse_variance_weight(
        (distance / (_OUTLIER_FACTOR * residual_scale_km)) ** 2
    )
    augmented = np.concatenate((jacobian, residuals.T[:, None]), axis=1)
    equations = np.tensordot(
        augmented * weights[:, None, None], augmented, axes=([0, 2], [0, 2])
    )
    totals = (
        len(days),
        (distance > _OUTLIER_FACTOR * residual_scale_km).sum(),
        np.log(distance).sum(),
        weights.sum(),
    )
    return np.concatenate((totals, equations.ravel()))


class FitAssessment(NamedTuple):
    """Goodness-of-fit metrics for an orbit over its whole arc, and the updated orbit after one Gauss-Newton step.

    ``fit_error_km`` is the RMS residual with outliers downweighted. ``uncertainty_km`` is the position uncertainty
    one day after the epoch, accounting only for limited observations.
    """

    points: int
    outliers: int
    usual_km: float
    fit_error_km: float
    uncertainty_km: float
    improved: np.ndarray


def assess_fit(orbit: np.ndarray, sums: np.ndarray) -> FitAssessment:
    """Solve the normal equations and compute fit metrics from an arc's aggregated :func:`compute_fit_sums`."""
    (point_count, outlier_count, log_distance_sum, weight_sum), identity = sums[
        :4
    ], np.eye(len(PARAMETERS))
    equations = sums[4:].reshape(len(PARAMETERS) + 1, -1)
    normal_matrix = equations[:-1, :-1] * (1 + _DAMPING * identity) + identity
    updated_orbit = orbit + _PARAMETER_SCALES[:, 0] * np.linalg.solve(
        normal_matrix, equations[:-1, -1]
    )
    updated_orbit[0] = max(updated_orbit[0], EARTH_RADIUS_KM)
    (next_day_jacobian,) = _position_and_jacobian(orbit[:, None], np.ones(1))[1]
    uncertainty = np.sqrt(
        np.abs(
            np.trace(
                next_day_jacobian.T @ np.linalg.solve(normal_matrix, next_day_jacobian)
            )
        )
    )
    residual_scale_km = np.exp(log_distance_sum / point_count)
    rms_error = np.sqrt(equations[-1, -1] / weight_sum)
    return FitAssessment(
        int(point_count),
        int(outlier_count),
        residual_scale_km,
        rms_error,
        uncertainty,
        updated_orbit,
    )


def _position_and_jacobian(
    orbit: np.ndarray, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and their finite-difference Jacobian, indexed by position, parameter and axis."""
    perturbations = (
        _FINITE_DIFFERENCE_STEP
        * _PARAMETER_SCALES
        * np.eye(len(PARAMETERS), len(PARAMETERS) + 1, 1)
    )
    positions = propagate(orbit[:, None] + perturbations[:, :, None], days)
    return (
        positions[:, 0],
        ((positions[:, 1:] - positions[:, :1]) / _FINITE_DIFFERENCE_STEP).T,
    )


def _robust_weights(
    residuals: np.ndarray, arc_ids: np.ndarray, days: np.ndarray, horizon: float
) -> np.ndarray:
    """Downweight observations beyond the horizon, or each arc's outliers if the horizon is infinite."""
    if np.isfinite(horizon):
        return _inverse_variance_weight((days / horizon) ** 8)
    distance = np.linalg.norm(residuals, axis=0) + _POSITION_ERROR_KM
    return _inverse_variance_weight(
        (
            distance
            / (_OUTLIER_FACTOR * geometric_mean_residual(residuals, arc_ids)[arc_ids])
        )
        ** 2
    )


def _inverse_variance_weight(variance_inflation: np.ndarray) -> np.ndarray:
    return 1 / ((1 + variance_inflation) * _POSITION_ERROR_KM**2)
