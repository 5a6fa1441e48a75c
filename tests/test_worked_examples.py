"""Tests that compare queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from orbitrail.catalog import get_named_queries
from tests.rows import (
    DAY,
    NEW_YEAR,
    envelope,
    fix,
    make_message,
    moment,
    collect_sorted_rows,
    write_capture,
)

FIRST, SECOND = date(2025, 1, 1), date(2025, 1, 2)
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects its sorted rows."""
    return lambda name, **tables: collect_sorted_rows(
        get_named_queries()[name](spark, write_capture(tmp_path, **tables)), "*"
    )


def approx(value):
    return pytest.approx(value, abs=1e-5)


def poll(poll_id, offset_s=0, positions=None, **overrides):
    request = {
        "poller_id": 1,
        "observer_id": 1,
        "satid": 7,
        "seconds_asked": 10,
        "polled_at": moment(NEW_YEAR + offset_s),
    }
    return {
        "poll_id": poll_id,
        **request,
        "http_status": 200,
        "positions": positions,
        **overrides,
    }


def site(observer_id, latitude, longitude, altitude_m=0.0):
    return {
        "observer_id": observer_id,
        "latitude": latitude,
        "longitude": longitude,
        "altitude_m": altitude_m,
    }


def test_ground_speed_pairs(result_of):
    west = fix(0, 10, 0.0, 179.5)
    east = fix(0, 14, 0.0, -179.5)
    polls = [
        poll(
            1,
            positions=[west, east, west],
            info={"satid": 99, "transactionscount": 1003},
        ),
        poll(2, positions=[east, west], info={"transactionscount": 1}),
        poll(3, positions=[west, {**west, "satlatitude": None}]),
        poll(4, positions=[west, {**east, "timestamp": None}]),
        poll(5, positions=[None, east]),
        poll(6, positions=[west]),
        poll(7, positions=[west, east], http_status=500),
    ]
    assert result_of("ground_speed_pairs", poll_log=polls) == [
        (1, 7, approx(KM_PER_DEGREE), 4, approx(KM_PER_DEGREE / 4), -3),
        (2, 7, approx(KM_PER_DEGREE), -4, 0.0, 999),
        (3, 7, None, 0, 0.0, None),
        (4, 7, approx(KM_PER_DEGREE), None, None, None),
        (5, 7, None, None, None, None),
    ]


def test_poller_overlap(result_of):
    def make_positions(*timestamps):
        return [{"timestamp": timestamp} for timestamp in timestamps]

    polls = [
        poll(9, 0, make_positions(1, 2, 2, 3)),
        poll(1, 5, make_positions(2, 3), poller_id=2),
        poll(2, 6, make_positions(3, 4, 0, None), poller_id=2),
        poll(3, 7, make_positions(1), poller_id=2, satid=8),
        poll(4, 8, make_positions(5), http_status=429),
        poll(5, DAY, make_positions(4)),
    ]
    assert result_of("poller_overlap", poll_log=polls) == [
        (1, FIRST, 1, 3, 3, 0),
        (1, SECOND, 1, 1, 0, 1),
        (2, FIRST, 3, 5, 2, 1),
    ]


def test_poll_outages(result_of):
    polls = [
        poll(5, 0, http_status=429),
        poll(4, 1, http_status=None),
        poll(1, 2, []),
        poll(2, 2, [None]),
        poll(3, DAY, [fix(0, 1)], http_status=500),
        poll(6, 1, [fix(0, 1)], poller_id=2),
    ]
    start, end, next_day = (moment(NEW_YEAR + offset_s) for offset_s in (0, 2, DAY))
    assert result_of("poll_outages", poll_log=polls) == [
        (3, 1, next_day, next_day, 1, 0, 0, None),
        (5, 1, start, end, 3, 1, 1, end),
    ]


def test_look_angle_audit(result_of):
    # A satellite two Earth radii from the geocenter and 60 degrees from the observer is exactly on the horizon.
    overhead = fix(0, 1, elevation=89.5)
    on_horizon = fix(0, 2, 0.0, 60.0, 6371.0, elevation=2.5)
    invalid_fixes = [fix(0, 3), fix(0, 4, 99.99, elevation=1.0)]
    polls = [
        poll(1, 0, [overhead, on_horizon, *invalid_fixes]),
        poll(2, 0, [overhead], observer_id=2),
    ]
    audit = result_of("look_angle_audit", poll_log=polls, observers=[site(1, 0.0, 0.0)])
    assert audit == [(1, FIRST, 2, 1, approx(1.5), approx(2.5))]


def test_site_register_audit(result_of):
    entries = {
        "right": (10.4, 339.3, 304.8),
        "wrong_sign": (10.4, 20.7, 304.8),
        "swapped": (-20.7, 10.4, 304.8),
        "rounded": (10.0, -21.0, 304.8),
        "moved": (11.4, -20.7, 304.8),
        "altitude_in_feet": (10.4, -20.7, 1000.0),
        "wrong_altitude": (10.4, -20.7, 0.0),
        "incomplete": (None, -20.7, 304.8),
        "not_in_use": (0.0, 0.0, 0.0),
    }
    register = [site(site_id, *entry) for site_id, entry in enumerate(entries.values())]
    observers = [site(site_id, 10.4, -20.7, 304.8) for site_id in (*range(8), 9)]
    polls = [
        poll(site_id, 0, [fix(0, 1, 10.4, -20.7, elevation=90.0)], observer_id=site_id)
        for site_id in (0, 4)
    ]
    audit = result_of(
        "site_register_audit",
        site_register=register,
        observers=observers,
        poll_log=polls,
    )
    assert [finding for _, finding, *_ in audit] == [*entries, "not_registered"]
    assert (audit[0], audit[4]) == (
        (0, "right", approx(0), 1, 0),
        (4, "moved", approx(KM_PER_DEGREE), 1, 1),
    )


def test_batch_throughput(result_of):
    payload_a = envelope([fix(1, 5), fix(1, 5)])
    payload_b = envelope([fix(None, 5)])
    arrivals = [
        (9, 0, payload_a),
        (1, 29.9, payload_b),
        (2, 29.9, payload_b),
        (3, 30, payload_a),
        (4, 90, None),
        (5, 91, None),
    ]
    messages = [
        make_message(message_id, NEW_YEAR + offset_s, payload)
        for message_id, offset_s, payload in arrivals
    ]
    payload_a_bytes, payload_b_bytes = (len(record["value"]) for record in messages[:2])
    assert result_of("batch_throughput", topic_messages=messages) == [
        (moment(NEW_YEAR), 3, payload_a_bytes + 2 * payload_b_bytes, 1, 4, 1),
        (moment(NEW_YEAR + 30), 1, payload_a_bytes, 1, 2, 1),
        (moment(NEW_YEAR + 90), 2, 0, 0, 0, 0),
    ]


def test_last_known_position(result_of):
    serving_rows = [
        fix(7, NEW_YEAR - DAY, 1.0, 2.0, None),
        fix(7, NEW_YEAR + 5, None),
        fix(7, NEW_YEAR + 10, 3.0, 4.0),
    ]
    polls = [
        poll(1, -DAY - 0.5),
        poll(2, 9.9, http_status=None),
        poll(3, 10),
        poll(4, 10, satid=8),
    ]
    assert result_of(
        "last_known_position", poll_log=polls, served_positions=serving_rows
    ) == [
        (1, 7, None, None, None, None, None),
        (2, 7, NEW_YEAR - DAY, DAY + 9, 1.0, 2.0, None),
        (3, 7, NEW_YEAR + 10, 0, 3.0, 4.0, 400.0),
        (4, 8, None, None, None, None, None),
    ]


def test_serving_archive_reconcile(result_of):
    def make_row(offset_s, speed=7.5, **overrides):
        return fix(1, NEW_YEAR + offset_s, speed_km_s=speed, **overrides)

    archive = [
        make_row(0),
        make_row(0, 7.6),
        make_row(1, satname="other"),
        make_row(2, None),
        make_row(3),
        make_row(3),
        make_row(DAY),
    ]
    serving_rows = [make_row(0), make_row(1), make_row(2, None), make_row(4)]
    assert result_of(
        "serving_archive_reconcile",
        position_archive=archive,
        served_positions=serving_rows,
    ) == [
        (1, FIRST, 1, 2, 1, 1),
        (1, SECOND, 1, 0, 0, 0),
    ]


def test_track_resample(result_of):
    coords_by_offset = {
        -30: (0.0, 178.0, 400.0),
        90: (4.0, -174.0, 440.0),
        120: (5.0, 180.0, 450.0),
        421: (6.0, 0.0, 460.0),
    }
    archive = [
        fix(1, NEW_YEAR + offset_s, *coords)
        for offset_s, coords in coords_by_offset.items()
    ]
    assert result_of("track_resample", position_archive=archive) == [
        (1, NEW_YEAR, approx(1), approx(-180), approx(410), True),
        (1, NEW_YEAR + 60, approx(3), approx(-176), approx(430), True),
        (1, NEW_YEAR + 120, 5.0, 180.0, 450.0, False),
    ]


def test_orbital_period(result_of):
    # Ascending nodes at 150, 5550, 11550 and 12150 s, descending at 2850, 8550 and 11850 s. Satellite 2 lacks a point.
    latitudes = (
        [-1.0] + [1.0] * 9 + [-1.0] * 9 + [1.0] * 10 + [-1.0] * 10 + [1.0, -1.0, 1.0]
    )
    track = [
        fix(1, NEW_YEAR + 300 * step, latitude)
        for step, latitude in enumerate(latitudes)
    ]
    track_with_gap = [{**row, "satid": 2} for row in track[:15] + track[16:]]
    assert result_of("orbital_period", position_archive=track + track_with_gap) == [
        (1, 3, approx(5700), approx(5400), approx(6000)),
        (2, 1, approx(6000), approx(6000), approx(6000)),
    ]


def test_maneuver_detection(result_of):
    # The altitude changes are -100, -200, 5000, -300, -2000 and -2001 m; the lower median of their magnitudes is 300.
    altitudes_by_day = {
        0: [500.0],
        1: [499.9, 600.0],
        2: [499.7],
        5: [1.0, 504.7, 505.0],
        6: [504.4],
        7: [502.4],
        8: [500.399],
    }
    archive = [
        fix(1, NEW_YEAR + day * DAY + step, altitude=altitude)
        for day, altitudes in altitudes_by_day.items()
        for step, altitude in enumerate(altitudes)
    ]
    assert result_of(
        "maneuver_detection", position_archive=archive + archive[2:3] * 5
    ) == [
        (1, date(2025, 1, 6), date(2025, 1, 3), 5000, 300, "raise"),
        (1, date(2025, 1, 9), date(2025, 1, 8), -2001, 300, "lower"),
    ]
