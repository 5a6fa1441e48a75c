"""Tests for invariants that must hold regardless of the exact results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orbitrail.models import anomalies, kepler
from orbitrail.models.motion import (
    EARTH_MU,
    EARTH_ROTATION_RAD_S,
    get_valid_track_points,
    compute_size_changes,
    compute_leg_orbit_sizes,
)
from orbitrail.operators.speed import with_batch_speed
from orbitrail.plans.archive import faults, history
from orbitrail.plans.encounters import space
from orbitrail.plans.intake.feed import (
    with_full_history_speed,
    orbital_speed_global,
    quarantine_positions,
)
from orbitrail.plans.statistics import daily
from orbitrail.plans.tracks import resampling, sessions, smoothing
from orbitrail.sources.capture import read_table
from tests.comparison import assert_same_rows, run_named_sql
from tests.rows import DAY
from tests.together import run_selected_cases


def find_size_steps(archive):
    return compute_size_changes(
        compute_leg_orbit_sizes(get_valid_track_points(archive))
    )


DUPLICATE_INSENSITIVE_REPORTS = {
    report.__name__: report
    for report in (
        anomalies.rank_unusual_days,
        daily.clip_daily_speeds,
        faults.find_frozen_runs,
        faults.find_speed_anomalies,
        history.trace_names,
        find_size_steps,
        resampling.thin_tracks,
        sessions.find_eclipses,
        smoothing.smooth_altitudes,
        space.find_formations,
    )
}


@pytest.fixture(scope="module")
def archive(spark, awkward_capture):
    return read_table(spark, awkward_capture, "position_archive")


@pytest.fixture(scope="module")
def feed(spark, awkward_capture):
    return read_table(spark, awkward_capture, "position_feed")


@pytest.fixture(scope="module")
def once_and_twice(request, archive):
    duplicated_df = archive.union(archive).repartition(7)
    return run_selected_cases(
        request,
        lambda name: [
            DUPLICATE_INSENSITIVE_REPORTS[name](df).toArrow()
            for df in (archive, duplicated_df)
        ],
    )


@pytest.mark.parametrize("name", DUPLICATE_INSENSITIVE_REPORTS)
def test_report_is_invariant_to_duplicates_and_repartitioning(once_and_twice, name):
    expected, actual = once_and_twice[name].result()
    assert expected.num_rows
    assert_same_rows(actual, expected)


@pytest.mark.usefixtures("always_sliced")
@pytest.mark.parametrize(
    "query",
    [space.formation_groups, orbital_speed_global],
    ids=lambda query: query.__name__,
)
def test_result_survives_loss_of_shuffle_outputs_and_cached_blocks(
    spark, awkward_capture, query
):
    result_df = query(spark, awkward_capture)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(
        result_df.toArrow(), run_named_sql(query.__name__, awkward_capture)
    )


def test_every_point_is_in_exactly_one_session(archive, awkward_capture):
    session_point_count = (
        sessions.sessionize_tracks(archive).agg(F.sum("points")).first()[0]
    )
    assert (
        session_point_count == run_named_sql("track_points", awkward_capture).num_rows
    )


def test_single_batch_speeds_match_full_history_speeds(feed):
    single_batch_df = with_batch_speed(
        feed.withColumn("arrived_at", F.expr("TIMESTAMP_NTZ '2025-01-06'")), ["fix_id"]
    )
    speeds = (
        df.select("fix_id", "speed_km_s").toArrow()
        for df in (single_batch_df, with_full_history_speed(feed))
    )
    assert_same_rows(*speeds)


def test_each_position_is_routed_unchanged_to_either_clean_or_quarantine(
    spark, feed, tmp_path
):
    rejected_df = quarantine_positions(
        feed, f"{tmp_path}/clean", f"{tmp_path}/quarantine"
    )
    clean_df = spark.read.parquet(f"{tmp_path}/clean")
    assert_same_rows(
        clean_df.union(rejected_df.select(feed.columns)).toArrow(), feed.toArrow()
    )


@st.composite
def steady_orbits(draw):
    """Generate the parameters and semi-latus rectum of a circular to highly eccentric orbit without drag or drift."""
    perigee_km = draw(st.floats(6600, 42_000))
    eccentricity = draw(st.floats(0, 0.8))
    inclination, ascending_node, arg_perigee, angle = (
        draw(st.floats(0.05, 3.1)) for _ in range(4)
    )
    eccentricity_vector = (
        eccentricity * math.cos(arg_perigee),
        eccentricity * math.sin(arg_perigee),
    )
    parameters = [
        perigee_km / (1 - eccentricity),
        *eccentricity_vector,
        inclination,
        ascending_node,
        2 * angle,
        0,
        0,
        0,
        0,
    ]
    return np.array(parameters)[:, None], perigee_km * (1 + eccentricity)


@given(steady_orbits())
@settings(deadline=None, derandomize=True)
def test_orbit_sweeps_equal_areas_in_equal_times(orbit_case):
    orbit, semi_latus_rectum_km = orbit_case
    days = np.linspace(0, 3, 50)
    position, (x, y, z) = kepler.propagate(orbit, days), kepler.propagate(
        orbit, days + 1 / DAY
    )
    inertial_xy = (x + 1j * y) * np.exp(1j * EARTH_ROTATION_RAD_S)
    angular_momentum = np.linalg.norm(
        np.cross(position, [inertial_xy.real, inertial_xy.imag, z], axis=0), axis=0
    )
    assert angular_momentum == pytest.approx(
        math.sqrt(EARTH_MU * semi_latus_rectum_km), rel=1e-5
    )


@given(steady_orbits())
@settings(deadline=None, derandomize=True)
def test_initial_orbit_from_two_positions_predicts_ten_minutes_ahead(orbit_case):
    orbit, semi_latus_rectum_km = orbit_case
    previous_time, epoch, forecast_time = (
        np.array([seconds / DAY]) for seconds in (-1, 0, 600)
    )
    positions = (kepler.propagate(orbit, days) for days in (previous_time, epoch))
    estimated_orbit = kepler.estimate_initial_orbits(
        *positions,
        seconds=np.ones(1),
        size_km=np.array([semi_latus_rectum_km]),
        decay=np.zeros(1),
    )
    assert (
        np.linalg.norm(
            kepler.propagate(estimated_orbit, forecast_time)
            - kepler.propagate(orbit, forecast_time)
        )
        < 15
    )
