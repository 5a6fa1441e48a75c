WITH samples AS (
    SELECT observer_id, polled_at::DATE AS day, unnest(positions, recursive := true)
    FROM poll_log WHERE http_status = 200
), sited AS (
    SELECT *, latitude AS previous_latitude, longitude AS previous_longitude
    FROM samples JOIN observers USING (observer_id)
    WHERE abs(satlatitude) <= 90 AND abs(satlongitude) <= 180 AND sataltitude > 0 AND elevation IS NOT NULL
), compared AS (
    SELECT observer_id, day, ${central_angle} AS apart,
        abs(elevation - degrees(atan2(cos(apart) - (6371 + altitude_m / 1000) / (6371 + sataltitude), sin(apart))))
            AS miss
    FROM sited
)
SELECT observer_id, day, count(*) AS samples, count(*) FILTER (miss > 1) AS mismatches,
    avg(miss) AS mean_error, max(miss) AS max_error
FROM compared GROUP BY observer_id, day
