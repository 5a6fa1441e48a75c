"""Test orbit fitting and forecasting against synthetic satellites with known trajectories."""

import functools
import itertools
import math
import re
import statistics
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitrail.functions.geometry import Vector, cartesian_km
from orbitrail.models import forecasts, kepler, orbits
from orbitrail.models.motion import get_valid_track_points
from orbitrail.operators.points import track_points
from orbitrail.schemas import ARCHIVE, OBSERVERS
from orbitrail.session import setting
from orbitrail.sources.capture import read_table
from orbitrail.sources.workspace import checkpointed
from tests.comparison import assert_same_rows
from tests.rows import (
    DAY,
    NEW_YEAR,
    fix,
    make_df,
    to_ecef,
    make_orbit_position,
    collect_sorted_rows,
    write_capture,
)

HOUR = 3600
BURN_TIMESTAMP = NEW_YEAR - 2 * DAY

# Satellites 1 and 2 cross the same node at NEW_YEAR, 12 km apart. A burn raises satellite 3's orbit by 6 km.
TRAJECTORIES = {
    1: lambda ts: make_orbit_position(1, ts),
    2: lambda ts: make_orbit_position(2, ts, altitude=512.0, inclination=98.0),
    3: lambda ts: make_orbit_position(
        3, ts, altitude=806.0 if ts >= BURN_TIMESTAMP else 800.0, phase=90.0
    ),
}
POLL_TIMESTAMPS = range(NEW_YEAR - 4 * DAY + 100, NEW_YEAR - 2 * HOUR, 5 * HOUR + 700)
FORECAST_TIMESTAMPS = range(NEW_YEAR - HOUR + 13, NEW_YEAR + 2 * HOUR, 30)


@pytest.fixture(scope="module")
def points(spark):
    """Build track points from sparse polls with duplicates, a position spike, a stale position and unusable rows."""
    rows = [
        trajectory(poll_ts + step)
        for trajectory in TRAJECTORIES.values()
        for poll_ts in POLL_TIMESTAMPS
        for step in range(10)
    ]
    rows[14] = {**rows[14], "satlatitude": 0.0, "satlongitude": 0.0}
    rows[25] = {**rows[24], "timestamp": rows[25]["timestamp"]}
    rows += [
        *rows[:100],
        fix(1, None),
        fix(1, POLL_TIMESTAMPS[0] - 1, 99.99),
        fix(4, NEW_YEAR - 9),
        fix(4, NEW_YEAR - 8),
    ]
    return get_valid_track_points(make_df(spark, ARCHIVE, rows))


@pytest.fixture(scope="module")
def all_orbits(points):
    return checkpointed(orbits.fit_orbits(points))


@pytest.fixture(scope="module")
def current(points):
    return checkpointed(orbits.fit_orbits(points, as_of=NEW_YEAR))


def make_polled_positions(satid, poll_timestamps):
    return [
        {**TRAJECTORIES[1](poll_ts + step), "satid": satid}
        for poll_ts in poll_timestamps
        for step in range(10)
    ]


def make_observer(observer_id, site):
    coordinates = {"latitude": site["satlatitude"], "longitude": site["satlongitude"]}
    return {
        "observer_id": observer_id,
        **coordinates,
        "altitude_m": site["sataltitude"] * 1000,
    }


def test_fit_recovers_orbital_elements_and_starts_new_arc_after_burn(all_orbits):
    elements_df = all_orbits.select("satid", *orbits.orbital_element_columns())
    expected = [(1, 6871, 53, 0), (2, 6883, 98, 0), (3, 7171, 53, 0), (3, 7177, 53, 0)]
    actual = collect_sorted_rows(
        elements_df, "satid", "semi_major_axis_km", "inclination_deg", "eccentricity"
    )
    assert actual == [pytest.approx(elements, abs=0.01) for elements in expected]


def test_latest_orbits_match_last_arcs_of_full_history(all_orbits, current):
    last_arcs_df = all_orbits.where(f"epoch_ts >= {POLL_TIMESTAMPS[-1]}")
    columns = ["satid", "first_ts", "epoch_ts", "points", "axis_km"]
    assert_same_rows(
        current.select(columns).toArrow(), last_arcs_df.select(columns).toArrow()
    )


def test_fit_counts_all_points_and_is_robust_to_outliers(all_orbits):
    totals_df = all_orbits.groupBy("satid").sum("points", "outliers")
    assert collect_sorted_rows(totals_df, "*") == [
        (1, 10 * len(POLL_TIMESTAMPS), 2),
        (2, 10 * len(POLL_TIMESTAMPS), 0),
        (3, 10 * len(POLL_TIMESTAMPS), 0),
    ]
    assert all_orbits.where("underdetermined OR fit_error_km > 0.05").isEmpty()


def test_fit_sums_use_bounded_memory_for_full_day_of_points():
    orbit = np.array([6871, 0.001, 0.002, 0.9, 1, 2, -0.01, -0.08, 0, 0])
    days = np.arange(DAY) / DAY
    positions = kepler.propagate(orbit[:, None], days) + 0.01
    tracemalloc.start()
    try:
        sums = kepler.compute_fit_sums(orbit, 0.05, days, positions)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    hourly_chunks = zip(np.split(days, 24), np.split(positions, 24, axis=1))
    assert sums[0] == DAY
    assert sums == pytest.approx(
        sum(kepler.compute_fit_sums(orbit, 0.05, *chunk) for chunk in hourly_chunks)
    )
    assert peak_bytes < 20e6


def test_fit_limits_arrow_batch_size_regardless_of_session_config(
    spark, monkeypatch, tmp_path
):
    batch_sizes_path = tmp_path / "batch_bytes"
    pandas_udf = F.pandas_udf

    def record_batch_sizes(func):
        @functools.wraps(func)
        def wrapper(*columns):
            with batch_sizes_path.open("a") as file:
                print(
                    sum(
                        getattr(value, "nbytes", 0)
                        for column in columns
                        for value in column
                    ),
                    file=file,
                )
            return func(*columns)

        return wrapper

    monkeypatch.setattr(
        F,
        "pandas_udf",
        lambda return_type: lambda func: pandas_udf(return_type)(
            record_batch_sizes(func)
        ),
    )
    rows = [
        make_orbit_position(satid, NEW_YEAR + second)
        for satid in range(50)
        for second in range(2000)
    ]
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with setting(spark, batch_bytes_key, "64m"), setting(
        spark, "spark.sql.shuffle.partitions", "1"
    ):
        orbits_df = orbits.fit_orbits(
            get_valid_track_points(make_df(spark, ARCHIVE, rows))
        )
        assert collect_sorted_rows(orbits_df, "satid", "points") == [
            (satid, 2000) for satid in range(50)
        ]
        assert spark.conf.get(batch_bytes_key) == "64m"
    assert max(map(int, batch_sizes_path.read_text().split())) < 1.5e6


def test_single_poll_fit_is_underdetermined_and_invalid_timestamps_are_logged(
    spark, caplog
):
    rows = make_polled_positions(1, [NEW_YEAR]) + make_polled_positions(2, [100])
    orbits_df = orbits.fit_orbits(get_valid_track_points(make_df(spark, ARCHIVE, rows)))
    assert collect_sorted_rows(orbits_df, "satid", "points", "underdetermined") == [
        (1, 10, True)
    ]
    assert "10 points are dated before 2000" in caplog.text


def test_predictions_fill_entire_100_day_gap(spark):
    resume_ts = POLL_TIMESTAMPS[-1] + 100 * DAY
    points_df = get_valid_track_points(
        make_df(
            spark,
            ARCHIVE,
            make_polled_positions(
                1,
                [
                    *POLL_TIMESTAMPS,
                    *range(resume_ts, resume_ts + 3 * DAY, POLL_TIMESTAMPS.step),
                ],
            ),
        )
    )
    gap_df = orbits.predict_positions(points_df).where(
        F.col("timestamp").between(POLL_TIMESTAMPS[-1], resume_ts)
    )
    hours = range(
        (POLL_TIMESTAMPS[-1] // HOUR + 1) * HOUR, resume_ts // HOUR * HOUR, HOUR
    )
    assert collect_sorted_rows(gap_df, "timestamp", "kind", "nearest_seen_s") == [
        (hour, "gap", min(hour - POLL_TIMESTAMPS[-1] - 9, resume_ts - hour))
        for hour in hours
    ]


def test_backtest_returns_one_row_per_satellite_covering_all_held_out_points(spark):
    rows = (
        make_polled_positions(1, POLL_TIMESTAMPS)
        + make_polled_positions(2, POLL_TIMESTAMPS[-3:])
        + [fix(3, None)]
    )
    errors = collect_sorted_rows(
        orbits.backtest_orbits(make_df(spark, ARCHIVE, rows)),
        "satid",
        "checked_points",
        "max_error_km",
    )
    held_out_count = 10 * sum(
        poll_ts > POLL_TIMESTAMPS[-1] - 2 * DAY for poll_ts in POLL_TIMESTAMPS
    )
    assert errors == [
        (1, held_out_count, pytest.approx(0, abs=1)),
        (2, 0, None),
        (3, 0, None),
    ]


def test_forecasts_include_stale_orbits_and_ignore_future_dated_poll(spark, tmp_path):
    stale_polls = [poll_ts - 10 * DAY for poll_ts in POLL_TIMESTAMPS]
    rows = (
        make_polled_positions(1, POLL_TIMESTAMPS)
        + make_polled_positions(2, [*POLL_TIMESTAMPS, NEW_YEAR + 20 * DAY])
        + make_polled_positions(3, stale_polls)
    )
    subsatellite_point = {
        **TRAJECTORIES[1](POLL_TIMESTAMPS[-1] + HOUR),
        "sataltitude": 0.0,
    }
    capture = write_capture(
        tmp_path,
        position_archive=rows,
        observers=[make_observer(1, subsatellite_point)],
    )
    assert collect_sorted_rows(
        forecasts.pass_forecast(spark, capture), "satid", "peak_ts", "orbit_age_s"
    ) == [
        (satid, pytest.approx(POLL_TIMESTAMPS[-1] + HOUR, abs=2), age_s)
        for satid, age_s in ((1, 0), (2, 0), (3, 10 * DAY))
    ]
    pairs = collect_sorted_rows(
        forecasts.conjunction_forecast(spark, capture),
        "satid_a",
        "satid_b",
        "orbit_age_s",
    )
    assert pairs == [(1, 2, 0), (1, 3, 10 * DAY), (2, 3, 10 * DAY)]


def test_each_unobserved_hour_has_one_accurate_prediction(points):
    predictions = orbits.predict_positions(points).where("satid < 3").collect()
    observed_hours = {(poll_ts + 5) // HOUR for poll_ts in POLL_TIMESTAMPS}
    expected_timestamps = [
        hour * HOUR
        for hour in range(min(observed_hours), max(observed_hours) + 25)
        if hour not in observed_hours
    ]
    assert sorted((row.satid, row.timestamp) for row in predictions) == list(
        itertools.product((1, 2), expected_timestamps)
    )
    for row in predictions:
        assert row.kind == ("ahead" if row.timestamp > POLL_TIMESTAMPS[-1] else "gap")
        assert (
            math.dist(
                to_ecef(row.asDict()), to_ecef(TRAJECTORIES[row.satid](row.timestamp))
            )
            < 0.5
        )


def test_median_backtest_error_on_captured_tracks_is_within_tolerance(
    spark, medium_capture
):
    errors = (
        orbits.orbit_prediction_errors(spark, medium_capture)
        .where("checked_points > 0")
        .collect()
    )
    assert statistics.median(row.mean_hours_ahead for row in errors) > 24
    assert statistics.median(row.median_error_km for row in errors) < 30


def test_archive_orbits_predict_later_feed_for_non_maneuvering_satellites(
    spark, medium_capture
):
    orbits_df = orbits.fit_orbits(
        get_valid_track_points(read_table(spark, medium_capture, "position_archive")),
        as_of=math.inf,
    )
    feed_df = track_points(read_table(spark, medium_capture, "position_feed")).join(
        orbits_df, "satid"
    )
    predictions_df = feed_df.where("timestamp > epoch_ts").withColumn(
        "at", orbits.predicted_position(F.col("timestamp"))
    )
    predicted = Vector.of("at")
    actual = cartesian_km()
    errors_df = predictions_df.groupBy("satid").agg(
        F.median(predicted.minus(actual).length()).alias("error_km"),
        F.median(F.abs(predicted.length() - actual.length())).alias("height_error_km"),
    )
    # Exclude satellites with a burn after the archive ends, which no fit can predict. Burns change altitude by >= 2 km.
    coasting_rows = errors_df.where("height_error_km < 2").collect()
    assert len(coasting_rows) > errors_df.count() / 2
    assert statistics.median(row.error_km for row in coasting_rows) < 15


def test_forecast_detects_conjunction_between_time_steps(current):
    (pair,) = forecasts.forecast_conjunctions(current, FORECAST_TIMESTAMPS).collect()
    assert NEW_YEAR not in FORECAST_TIMESTAMPS
    assert (pair.satid_a, pair.satid_b, pair.closest_ts) == (1, 2, NEW_YEAR)
    assert pair.miss_km == pytest.approx(12, abs=0.3)
    assert pair.relative_speed_km_s == pytest.approx(
        2 * 7.61 * math.sin(math.radians(98 - 53) / 2), abs=0.05
    )


def test_forecast_passes_match_per_second_ground_truth(spark, current):
    sites = {1: fix(0, 0, 0.0, 0.0, 0.0), 2: fix(0, 0, 89.0, 180.0, 2.0)}
    # These sites are increasingly far from satellite 2's ground track at NEW_YEAR, so passes shorten and then disappear.
    sites |= {10 + step: fix(0, 0, 2.8, 13.9 + step / 40, 0.0) for step in range(8)}
    timestamps = range(
        FORECAST_TIMESTAMPS.start, FORECAST_TIMESTAMPS.stop, forecasts.PASS_STEP_S
    )
    tracks = {
        satid: [trajectory(ts) for ts in range(timestamps.start, timestamps.stop)]
        for satid, trajectory in TRAJECTORIES.items()
    }
    expected = []
    for (observer_id, site), (satid, track) in itertools.product(
        sites.items(), tracks.items()
    ):
        elevations = (
            (elevation(site, position), position["timestamp"]) for position in track
        )
        for is_visible, samples in itertools.groupby(
            elevations, lambda sample: sample[0] >= 10
        ):
            if is_visible and (samples := list(samples)):
                (_, start), (_, end), (peak, peak_ts) = (
                    samples[0],
                    samples[-1],
                    max(samples),
                )
                expected.append(
                    (
                        observer_id,
                        satid,
                        start,
                        end,
                        peak_ts,
                        pytest.approx(peak, abs=0.01),
                    )
                )

    observers_df = make_df(
        spark, OBSERVERS, [make_observer(*site) for site in sites.items()]
    )
    passes_df = forecasts.forecast_passes(current, observers_df, timestamps)
    assert min(end - start for _, _, start, end, _, _ in expected) < 30
    assert (
        collect_sorted_rows(
            passes_df,
            "observer_id",
            "satid",
            "start_ts",
            "end_ts",
            "peak_ts",
            "peak_elevation",
        )
        == expected
    )


def test_pass_forecast_repartitions_before_each_prediction_udf(spark, current, capsys):
    observers_df = make_df(
        spark, OBSERVERS, [make_observer(1, fix(0, 0, 0.0, 0.0, 0.0))]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        passes_df = forecasts.forecast_passes(
            current, observers_df, FORECAST_TIMESTAMPS
        )
        assert passes_df.collect()
    passes_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # Without an explicit partition count, AQE coalesces shuffle partitions by size, and even a fleet's orbits are tiny.
    shuffles = re.findall(r"ArrowEvalPython.*?(Exchange [^\n]*)", final_plan, re.DOTALL)
    assert shuffles
    assert [
        shuffle for shuffle in shuffles if "REPARTITION_BY_NUM" not in shuffle
    ] == []


def test_passes_are_clipped_to_forecast_window_and_unique_for_duplicate_or_null_observers(
    spark, current
):
    subsatellite_point = fix(0, 0, 0.0, 0.0, 0.0)
    observers_df = make_df(
        spark,
        OBSERVERS,
        [
            make_observer(observer_id, subsatellite_point)
            for observer_id in (1, 1, None)
        ],
    )
    passes_df = forecasts.forecast_passes(
        current,
        observers_df,
        range(NEW_YEAR - 100, NEW_YEAR - 9, forecasts.PASS_STEP_S),
    )
    assert collect_sorted_rows(
        passes_df, "observer_id", "satid", "start_ts", "end_ts", "peak_ts"
    ) == [
        (observer_id, satid, NEW_YEAR - 100, NEW_YEAR - 10, NEW_YEAR - 10)
        for observer_id in (None, 1)
        for satid in (1, 2)
    ]


def elevation(site, position):
    """Return the elevation angle in degrees, using the law of cosines on the Earth's centre, site and satellite."""
    site_radius, sat_radius = (math.hypot(*to_ecef(row)) for row in (site, position))
    slant_range = math.dist(to_ecef(site), to_ecef(position))
    return math.degrees(
        math.asin(
            (sat_radius**2 - site_radius**2 - slant_range**2)
            / (2 * site_radius * slant_range)
        )
    )
