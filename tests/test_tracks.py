"""Tests that compare track queries without a SQL reference against plain Python reference implementations."""

import itertools
import json
import math
from random import Random

import pytest

from orbitrail.plans.serving.dashboard import map_track_segments
from orbitrail.plans.tracks.resampling import thin_tracks, track_simplification
from orbitrail.plans.tracks.smoothing import altitude_smoothing, smooth_altitudes
from orbitrail.schemas import ARCHIVE
from tests.comparison import assert_rows, group_and_sort_by_time, run_named_sql
from tests.rows import DAY, NEW_YEAR, fix, make_df, to_ecef, collect_sorted_rows


def reference_smoothing(points):
    for track in group_and_sort_by_time(points, lambda point: point["satid"]).values():
        smoothed_km = track[0]["sataltitude"]
        prev_ts = track[0]["timestamp"]
        for point in track:
            decay = 0.5 ** ((point["timestamp"] - prev_ts) / 1800)
            smoothed_km = decay * smoothed_km + (1 - decay) * point["sataltitude"]
            prev_ts = point["timestamp"]
            yield {**point, "smoothed_km": smoothed_km}


def simplify_track_interior(track):
    """Return the interior points retained by time-synchronized Douglas-Peucker with a 25 km tolerance."""
    first, last = track[0], track[-1]

    def interpolation_error(index):
        fraction = (track[index]["timestamp"] - first["timestamp"]) / (
            last["timestamp"] - first["timestamp"]
        )
        interpolated = [
            start + fraction * (end - start)
            for start, end in zip(to_ecef(first), to_ecef(last))
        ]
        return math.dist(to_ecef(track[index]), interpolated)

    split_idx = max(range(1, len(track) - 1), key=interpolation_error, default=None)
    if split_idx is None or interpolation_error(split_idx) <= 25:
        return []
    return [
        *simplify_track_interior(track[: split_idx + 1]),
        track[split_idx],
        *simplify_track_interior(track[split_idx:]),
    ]


def test_smoothing_matches_reference_recurrence(spark, capture):
    points = run_named_sql("track_points", capture).to_pylist()
    assert_rows(
        altitude_smoothing(spark, capture).toArrow(), reference_smoothing(points)
    )


def test_smoothing_carries_state_across_day_boundaries_and_long_gaps(spark):
    rng = Random(9)
    gaps = rng.choices(
        [1, 100, 3000, DAY - 1, DAY, 3 * DAY, 40 * DAY], [9, 9, 30, 1, 1, 1, 1], k=600
    )
    timestamps = itertools.accumulate(gaps, initial=NEW_YEAR - 1)
    points = [
        fix(1, ts, altitude=rng.choice([0.5, 400.0, 36_000.0])) for ts in timestamps
    ]
    assert_rows(
        smooth_altitudes(make_df(spark, ARCHIVE, points)).toArrow(),
        reference_smoothing(points),
    )


def test_smoothing_preserves_constant_altitude_exactly(spark):
    points = [fix(1, NEW_YEAR + 977 * step, altitude=419.53) for step in range(300)]
    assert set(
        collect_sorted_rows(
            smooth_altitudes(make_df(spark, ARCHIVE, points)), "smoothed_km"
        )
    ) == {(419.53,)}


def test_simplification_matches_recursive_reference(spark, capture):
    expected = []
    points = run_named_sql("track_points", capture).to_pylist()
    for day_points in group_and_sort_by_time(
        points, lambda point: (point["satid"], point["timestamp"] // DAY)
    ).values():
        gap_indices = [
            i
            for i in range(1, len(day_points))
            if day_points[i]["timestamp"] - day_points[i - 1]["timestamp"] > 300
        ]
        for start, end in itertools.pairwise([0, *gap_indices, len(day_points)]):
            track = day_points[start:end]
            simplified = [track[0], *simplify_track_interior(track), *track[1:][-1:]]
            expected += [
                {**point, "track_start_ts": track[0]["timestamp"]}
                for point in simplified
            ]
    assert_rows(track_simplification(spark, capture).toArrow(), expected)


def test_simplification_breaks_error_ties_by_earliest_timestamp(spark):
    points = [
        fix(1, NEW_YEAR + step, altitude=km)
        for step, km in enumerate([400.0, 430.0, 430.0, 400.0])
    ]
    simplified = collect_sorted_rows(
        thin_tracks(make_df(spark, ARCHIVE, points)), "timestamp"
    )
    assert simplified == [(NEW_YEAR,), (NEW_YEAR + 1,), (NEW_YEAR + 3,)]


def test_map_segments_preserve_point_order_and_precision(spark, capture):
    expected = {
        (row["satid"], row["segment_no"]): row
        for row in run_named_sql("map_segments_as_lists", capture).to_pylist()
    }
    segments = map_track_segments(spark, capture).collect()
    assert len(segments) == len(expected)
    for segment in segments:
        assert {**segment.asDict(), "line": json.loads(segment.line)} == expected[
            segment.satid, segment.segment_no
        ]


@pytest.mark.parametrize("tolerance_km", [1.0, 500.0])
def test_simplification_reduces_linear_climb_to_endpoints(spark, tolerance_km):
    points = [
        fix(1, NEW_YEAR + step, 10.0, 20.0, 400.0 + 5 * step) for step in range(200)
    ]
    assert thin_tracks(make_df(spark, ARCHIVE, points), tolerance_km).count() == 2
