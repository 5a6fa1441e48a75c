"""Synthetic capture covering edge cases: midnight, the poles, the antimeridian, gaps, ties and nulls."""

import itertools
import math
from random import Random

from orbitrail.schemas import COORDINATE_COLUMNS
from tests.rows import (
    DAY,
    NEW_YEAR,
    archived,
    envelope,
    fix,
    make_message,
    moment,
    make_orbit_position,
)

# Nearly all polls, messages and feed rows arrive within two hours of this timestamp.
LIVE_MIDNIGHT = NEW_YEAR + 5 * DAY

NAMES = [
    "ALPHA",
    "ALPHA",
    "ALPHA",
    " alpha ",
    "Élan",
    "星",
    "\U0001f6f0",
    "Ａ",
    "",
    None,
]
GAPS_S = [1] * 12 + [2, 30, 91, 91, 299, 300]
DELAYS_S = [-400, -5, -5, -5, 0, 0, 29.999, 30, 600, 600.000001, 5000]

# Message payloads that are deliberately malformed or do not match the schema.
BAD_VALUES = [
    None,
    "",
    " \n",
    "<html>",
    '{"info": {"satid": 1}, "posi',
    "[]",
    '{"error": "busy"}',
    '{"positions": []}',
]


def _generate_tracks(rng: Random, midnight: int) -> list[dict]:
    """Generate satellite tracks that span the given midnight."""
    rows = []
    for satid, inclination in ((1, 53.0), (2, 98.0)):
        timestamps = itertools.accumulate(
            rng.choices(GAPS_S, k=330), initial=midnight - 7000
        )
        rows += [
            make_orbit_position(satid, ts, inclination=inclination) for ts in timestamps
        ]
    sparse_timestamps = itertools.accumulate(
        rng.choices([1, 1, 60, 300, 301], k=60), initial=midnight - 4000
    )
    rows += [make_orbit_position(3, ts, altitude=20_000.0) for ts in sparse_timestamps]

    for step in range(-8, 9):
        ts = midnight + step
        rows += [
            fix(10 + n, ts, 0.0, math.remainder(179.3 + 0.35 * n, 360) + step / 1000)
            for n in (0, 1, 3, 4)
        ]
        rows += [
            fix(12, ts, 0.0, 180.0),
            fix(20, ts, 90.0, 10.0 * step),
            fix(21, ts, 89.8, -170.0),
        ]
        rows += [
            fix(22, ts, 89.8, 10.0 + step / 100),
            fix(23, ts, -90.0, -180.0, 400.0 + 50 * step),
        ]
        rows.append(
            make_orbit_position(30, ts, phase=25.0 if step in (-1, 4, 5) else 0.0)
        )
    half_orbits = [(-100, -1.0, 90.0), (100, 1.0, -90.0), (220, 0.0, 90.0)]
    stationary = [
        (-500, 1.0),
        (-499, 1.0),
        (-498, 1.0),
        (-497, 2.0),
        (-496, 1.0),
        (-200, 1.0),
        (100, 1.0),
        (401, 1.0),
    ]
    rows += [
        fix(31, midnight + offset, *coordinates) for offset, *coordinates in half_orbits
    ]
    return rows + [
        fix(32, midnight + offset, latitude) for offset, latitude in stationary
    ]


def _inject_dirty_data(rng: Random, rows: list[dict]) -> list[dict]:
    """Add names, eclipse flags and speeds, then inject duplicates, near-duplicates, nulls and out-of-range values."""
    faults = [
        {name: None}
        for name in (
            "satid",
            "timestamp",
            "eclipsed",
            "speed_km_s",
            *COORDINATE_COLUMNS,
        )
    ]
    faults += [
        {"satlatitude": 99.99},
        {"satlongitude": 200.0},
        {"sataltitude": -1.0},
        {"timestamp": 0},
    ]
    faults += [
        {"sataltitude": 30_000.0},
        {"eclipsed": True},
        {"satname": "OTHER"},
        {},
        {},
        {},
    ]
    dirty_rows = []
    for row in rows:
        speed = rng.choice(
            [None, 0.0, 900.0, *(rng.gauss(7.5, 0.01) for _ in range(17))]
        )
        details = {
            "satname": NAMES[row["timestamp"] // 700 % len(NAMES)],
            "eclipsed": row["timestamp"] % 1700 < 900,
        }
        dirty_rows.append({**row, **details, "speed_km_s": speed})
        dirty_rows += [
            {**dirty_rows[-1], **fault}
            for fault in rng.choices(faults, k=rng.choice([0, 0, 0, 1, 2]))
        ]
    return dirty_rows + [dirty_rows[100]] * (len(dirty_rows) // 2)


def _deduplicate_by_key(rows: list[dict]) -> list[dict]:
    by_key = {(row["satid"], row["timestamp"]): archived(row) for row in rows}
    return [row for key, row in by_key.items() if None not in key]


def _group_into_responses(
    rng: Random, rows: list[dict], base_ts: int
) -> list[tuple[float, list[dict]]]:
    """Group rows into small per-satellite responses and return shuffled (arrival time, positions) pairs."""
    responses = []
    for _, group in itertools.groupby(
        enumerate(rows), lambda item: (item[0] // 5, item[1]["satid"])
    ):
        positions = [row for _, row in group]
        event_ts = positions[0]["timestamp"] or base_ts
        responses.append(
            (
                (event_ts if abs(event_ts - base_ts) < DAY else base_ts)
                + rng.choice(DELAYS_S),
                positions,
            )
        )
    rng.shuffle(responses)
    return responses


def _make_poll(
    rng: Random, poll_id: int, arrival_ts: float, positions: list[dict]
) -> dict:
    response = envelope(positions)
    for position in response["positions"]:
        elevation = round(20 * math.sin((position["timestamp"] or 0) / 500))
        position.update(
            elevation=rng.choice([elevation] * 9 + [None]),
            azimuth=rng.choice([None, 10.0, 20.0]),
        )
    response["info"]["transactionscount"] = rng.choice([None, 5, 999, 1000, 1003])
    request = {
        "poller_id": poll_id % 2,
        "observer_id": poll_id % 4,
        "satid": positions[0]["satid"] or 99,
        "seconds_asked": 5,
    }
    failures = [{"http_status": status} for status in (None, 429, 500)]
    failures += [
        {"positions": []},
        {"positions": [None, None]},
        {"info": None, "positions": None},
    ]
    failures += [{"info": None, "positions": None, "error_text": 'busy "now"\n'}]
    poll = {
        "poll_id": poll_id,
        "polled_at": moment(arrival_ts),
        "http_status": 200,
        **request,
        **response,
    }
    return {**poll, **rng.choice(failures + [{}] * 10)}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table. A third of the positions duplicate one row, and IDs are not in time order."""
    rng = Random(seed)
    extremes = [
        fix(40, ts, longitude=float(n))
        for n, ts in enumerate([-(2**31), -1, 2**31 - 2, 2**31 - 1])
    ]
    altitude_by_day = {
        -9: 500.0,
        -8: 499.9,
        -6: 499.7,
        -5: 505.0,
        -1: 504.5,
        0: 498.0,
        1: 497.9,
    }
    multi_day_track = [
        make_orbit_position(41, NEW_YEAR + day * DAY + n, km)
        for day, km in altitude_by_day.items()
        for n in range(4)
    ]
    history = _inject_dirty_data(
        rng, _generate_tracks(rng, NEW_YEAR) + extremes + multi_day_track
    )
    bad_partition_rows = [
        {**archived(history[0]), **part}
        for part in ({"hour": 24}, {"day": 32}, {"month": None})
    ]

    live = _inject_dirty_data(rng, _generate_tracks(rng, LIVE_MIDNIGHT) + extremes)
    responses = _group_into_responses(rng, live, LIVE_MIDNIGHT) + [
        (LIVE_MIDNIGHT + DAY / 2, live[:3])
    ]
    feed_rows = [
        {**row, "arrived_at": moment(arrival_ts)}
        for arrival_ts, positions in responses
        for row in positions
    ]
    messages = [
        (arrival_ts, envelope(positions)) for arrival_ts, positions in responses
    ]
    messages += [(LIVE_MIDNIGHT + n, value) for n, value in enumerate(BAD_VALUES * 2)]
    offsets = itertools.accumulate(rng.choices([1, 1, 1, 1, 2, 50], k=len(messages)))

    def make_daily_stats(satid: int, day: int) -> dict:
        min_altitude = rng.choice([None, -1.0, *[round(497 - day / 10, 2)] * 6])
        metrics = {
            "avg_speed": rng.choice([None, 7.4, 7.5]),
            "total_records": rng.choice([None, 0, 10, 5000]),
        }
        altitudes = {
            "min_altitude": min_altitude,
            "max_altitude": rng.choice([None, 497.5, 497.99, 497.99]),
        }
        return {
            "satid": satid,
            "satname": "STORED",
            "day": moment(NEW_YEAR + day * DAY).date(),
            **metrics,
            **altitudes,
        }

    sites = [
        (0, 0.0, 179.99, 0.0),
        (1, 90.0, 0.0, 3000.0),
        (2, -45.0, -180.0, -400.0),
        (7, 20.0, 380.0, 10.0),
    ]
    return {
        "observers": [
            dict(zip(("observer_id", "latitude", "longitude", "altitude_m"), site))
            for site in sites
        ],
        "site_register": [
            {"observer_id": 0, "latitude": 179.99, "longitude": 0.0, "altitude_m": 0.0},
            {"observer_id": 1},
            {"observer_id": 8, "latitude": 1.0, "longitude": 1.0, "altitude_m": 1.0},
        ],
        "poll_log": [
            _make_poll(rng, poll_id, *response)
            for poll_id, response in enumerate(responses)
        ],
        "topic_messages": [
            make_message(
                index, *message, topic_partition=index // 300, msg_offset=offset
            )
            for index, (message, offset) in enumerate(zip(messages, offsets))
        ],
        "position_feed": [
            {**row, "fix_id": fix_id} for fix_id, row in enumerate(feed_rows)
        ],
        "position_archive": [archived(row) for row in history] + bad_partition_rows,
        "served_positions": _deduplicate_by_key(history[::2] + live[::3]),
        "legacy_positions": _deduplicate_by_key(history[::3]),
        "served_daily_stats": [
            make_daily_stats(satid, day)
            for satid in range(1, 16)
            for day in range(-20, 1)
            if rng.random() < 0.8
        ],
        "maneuver_labels": [
            {
                "label_id": label_id,
                "satid": satid,
                "start_ts": start,
                "end_ts": end,
                "maneuvered": maneuvered,
            }
            for label_id, (satid, (start, end), maneuvered) in enumerate(
                itertools.product(
                    (1, 41, 99),
                    [
                        (NEW_YEAR - 9 * DAY, NEW_YEAR - 4 * DAY),
                        (NEW_YEAR, NEW_YEAR - 1),
                        (-(2**31), 2**31 - 1),
                    ],
                    (True, False, None),
                )
            )
        ],
    }
