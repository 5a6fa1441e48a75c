"""Tests for the geometry, UTC time and solar position column expressions."""

import math
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from orbitrail.functions import geometry, utc
from orbitrail.functions.sun import subsolar_point
from orbitrail.schemas import BIGINT, DATETIME, FIX, INT, COORDINATE_COLUMNS, struct_of
from tests.rows import NEW_YEAR, fix, make_df, to_ecef, moment


def between(spark, column_fn, pairs):
    legs_df = make_df(
        spark,
        struct_of(start=FIX, end=FIX),
        [{"start": start, "end": end} for start, end in pairs],
    )
    return [
        row[0]
        for row in legs_df.select(column_fn(F.col("start"), F.col("end"))).collect()
    ]


def test_distance_and_speed_over_one_second_of_low_earth_orbit(spark):
    leg = (
        fix(1, 1771186481, 51.75853274, 178.21328368, 419.54),
        fix(1, 1771186482, 51.76079888, 178.31328837, 419.53),
    )
    assert between(spark, geometry.ground_km, [leg]) == [
        pytest.approx(6.887470676052046, abs=1e-9)
    ]
    assert between(spark, geometry.orbital_speed, [leg]) == [
        pytest.approx(7.341010241697017, abs=1e-9)
    ]


def test_ground_distance_matches_chord_formula(spark):
    rng = Random(3)
    positions = [
        fix(1, 1, rng.uniform(-90, 90), rng.uniform(-180, 360), 0.0) for _ in range(400)
    ]
    pairs = [
        *zip(positions, positions[1:]),
        (fix(1, 1, 0.0, 179.95, 0.0), fix(1, 1, 0.0, -179.95, 0.0)),
    ]
    expected = [
        2 * 6371 * math.asin(math.dist(to_ecef(start), to_ecef(end)) / 2 / 6371)
        for start, end in pairs
    ]
    assert between(spark, geometry.ground_km, pairs) == pytest.approx(
        expected, rel=1e-9
    )


def test_ground_distance_for_antipodal_and_identical_points(spark):
    rng = Random(4)
    coordinates = [(rng.uniform(-90, 90), rng.uniform(-180, 0)) for _ in range(2000)]
    antipodes = [
        (fix(1, 1, lat, lon), fix(1, 2, -lat, lon + 180)) for lat, lon in coordinates
    ]
    assert between(spark, geometry.ground_km, antipodes) == pytest.approx(
        [math.pi * 6371] * len(coordinates), rel=1e-7
    )
    assert set(
        between(spark, geometry.ground_km, [(start, start) for start, _ in antipodes])
    ) == {0.0}


def test_speed_is_null_without_positive_elapsed_time_or_required_inputs(spark):
    start, end = fix(1, 10), fix(1, 11, 0.0, 0.06)
    invalid_pairs = [(start, start), (end, start), (None, end)]
    invalid_pairs += [
        (start, {**end, name: None}) for name in ("timestamp", *COORDINATE_COLUMNS)
    ]
    invalid_pairs += [
        ({**start, name: None}, end)
        for name in ("timestamp", "satlatitude", "satlongitude")
    ]
    valid_pairs = [
        ({**start, "sataltitude": None}, end),
        (fix(1, -(2**31)), {**end, "timestamp": 2**31 - 1}),
    ]
    assert set(between(spark, geometry.orbital_speed, invalid_pairs)) == {None}
    assert all(
        speed > 0 for speed in between(spark, geometry.orbital_speed, valid_pairs)
    )


def test_speed_does_not_reject_negative_orbital_radius(spark):
    (speed,) = between(
        spark, geometry.orbital_speed, [(fix(1, 1), fix(1, 2, 0.0, 90.0, -6373.0))]
    )
    assert speed == pytest.approx(-math.pi)


def test_interpolation_uses_shortest_arc_and_breaks_ties_westward(spark):
    def interpolate_longitude(start, end):
        return geometry.interpolate(start, end, F.lit(0.25))["satlongitude"]

    pairs = [
        (fix(1, 1, 0.0, start_lon), fix(1, 2, 0.0, end_lon))
        for start_lon, end_lon in ((179.0, -177.0), (-90.0, 90.0))
    ]
    assert between(spark, interpolate_longitude, pairs) == [-180.0, -135.0]


def test_coordinates_round_trip_through_ecef(spark):
    positions = [(-89.0, -179.0, 200.0), (0.0, 0.0, 36_000.0), (45.0, 179.5, 400.0)]
    df = make_df(spark, FIX, [fix(1, 1, *position) for position in positions])
    actual = (
        df.withColumns(geometry.ecef_to_position(geometry.cartesian_km()))
        .select(COORDINATE_COLUMNS)
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(position) for position in positions
    ]


def test_calendar_columns_use_utc_regardless_of_session_time_zone(spark):
    dst_end = int(datetime(2024, 11, 3, 4, 30, tzinfo=UTC).timestamp())
    timestamps = [
        -(2**31),
        -1,
        0,
        NEW_YEAR - 1,
        NEW_YEAR,
        dst_end - 1,
        dst_end,
        2**31 - 1,
    ]
    df = make_df(
        spark,
        struct_of(timestamp=INT),
        [{"timestamp": timestamp} for timestamp in [*timestamps, None]],
    )
    expected = [
        (dt, dt.year, dt.month, dt.day, dt.hour) for dt in map(moment, timestamps)
    ]
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert [tuple(row) for row in df.select(*utc.calendar_columns()).collect()] == [
        *expected,
        (None,) * 5,
    ]


@pytest.mark.parametrize(
    ("micros", "second", "batch"),
    [(29_999_999, 29, 0), (30_000_000, 30, 30), (-1, -1, -30)],
    ids=str,
)
def test_arrival_times_are_floored_not_rounded(spark, micros, second, batch):
    arrived_at = moment(micros / 1e6)
    df = make_df(
        spark,
        struct_of(arrived_at=DATETIME, micros=BIGINT),
        [{"arrived_at": arrived_at, "micros": micros}],
    )
    converted_df = df.select(
        utc.epoch_micros("arrived_at"),
        utc.from_epoch_micros("micros"),
        utc.epoch_seconds("arrived_at"),
    )
    assert tuple(converted_df.first()) == (micros, arrived_at, second)
    assert df.select(utc.batch_start()).first()[0] == moment(batch)


@pytest.mark.parametrize(
    ("time", "latitude", "longitude"),
    [
        (datetime(2024, 12, 21, 12, tzinfo=UTC), -23.44, -0.4),
        (datetime(2025, 3, 20, 9, tzinfo=UTC), 0.0, 46.8),
    ],
    ids=["solstice", "equinox"],
)
def test_subsolar_point_at_solstice_and_equinox(spark, time, latitude, longitude):
    actual_lat, actual_lon = (
        spark.range(1).select(*subsolar_point(F.lit(int(time.timestamp())))).first()
    )
    assert (actual_lat, math.remainder(actual_lon, 360)) == pytest.approx(
        (latitude, longitude), abs=0.1
    )
