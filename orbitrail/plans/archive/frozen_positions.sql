WITH numbered AS (
    SELECT *, count(*) FILTER ((elapsed_s <= 300 AND satlatitude = previous_latitude
            AND satlongitude = previous_longitude AND sataltitude = previous_altitude) IS NOT TRUE)
        OVER (PARTITION BY satid ORDER BY "timestamp") AS run
    FROM (${linked_points})
)
SELECT satid, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS points,
    satlatitude, satlongitude, sataltitude
FROM numbered
GROUP BY satid, run, satlatitude, satlongitude, sataltitude
HAVING points >= 3
