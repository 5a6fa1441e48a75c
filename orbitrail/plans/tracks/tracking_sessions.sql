SELECT satid, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS points,
    min(sataltitude) AS min_altitude, max(sataltitude) AS max_altitude,
    coalesce(sum((6371 + sataltitude) * ${central_angle}) FILTER (elapsed_s <= 300), 0) AS path_km
FROM (${session_points})
GROUP BY satid, session_no
