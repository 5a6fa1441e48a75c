WITH crossings AS (
    SELECT *, -previous_latitude / (satlatitude - previous_latitude) AS fraction
    FROM (${linked_points})
    WHERE elapsed_s <= 300 AND (previous_latitude < 0) <> (satlatitude < 0)
)
SELECT satid, previous_timestamp AS before_ts,
    CASE WHEN previous_latitude < 0 THEN 'north' ELSE 'south' END AS direction,
    fraction * elapsed_s AS offset_s, (previous_longitude + fraction * eastward + 540) % 360 - 180 AS longitude,
    previous_altitude + fraction * (sataltitude - previous_altitude) AS altitude
FROM crossings
