WITH sights AS (
    SELECT satid, "timestamp", satlatitude, satlongitude, sataltitude,
        unnest((SELECT list(observers) FROM observers)) AS site
    FROM (${track_points})
), elevations AS (
    SELECT site.observer_id, satid, "timestamp", site.latitude AS previous_latitude,
        site.longitude AS previous_longitude, ${central_angle} AS angle,
        degrees(atan2(cos(angle) - (6371 + site.altitude_m / 1000) / (6371 + sataltitude), sin(angle))) AS elevation
    FROM sights
)
SELECT observer_id, satid, ${utc_day} AS day, count(*) AS visible_points,
    min("timestamp") AS first_ts, max("timestamp") AS last_ts, max(elevation) AS max_elevation
FROM elevations
WHERE elevation >= 10
GROUP BY ALL
