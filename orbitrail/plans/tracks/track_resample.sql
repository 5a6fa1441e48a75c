WITH points AS (${linked_points}), ticks AS (
    SELECT *, (tick - previous_timestamp) / elapsed_s AS fraction
    FROM (SELECT *, unnest(range(previous_timestamp + 1, "timestamp")) AS tick FROM points WHERE elapsed_s <= 300)
    WHERE tick % 60 = 0
)
SELECT satid, "timestamp" AS grid_ts, satlatitude, satlongitude, sataltitude, false AS interpolated
FROM points
WHERE "timestamp" % 60 = 0
UNION ALL
SELECT satid, tick::INTEGER, previous_latitude + fraction * (satlatitude - previous_latitude),
    (previous_longitude + fraction * eastward + 540) % 360 - 180,
    previous_altitude + fraction * (sataltitude - previous_altitude), true
FROM ticks
