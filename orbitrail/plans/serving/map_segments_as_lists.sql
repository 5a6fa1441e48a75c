-- The map segments with each line as a list of pairs, since the spelling of a JSON number is open.
WITH points AS (
    SELECT *, "timestamp" - lag("timestamp") OVER track <= 300
        AND abs(satlongitude - lag(satlongitude) OVER track) <= 180 AS continues
    FROM served_positions
    WHERE "timestamp" > 0 AND abs(satlatitude) <= 90 AND abs(satlongitude) <= 180
    WINDOW track AS (PARTITION BY satid ORDER BY "timestamp")
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY satid ORDER BY "timestamp") AS segment_no
    FROM points
)
SELECT satid, segment_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS points,
    min(satlatitude) AS min_latitude, max(satlatitude) AS max_latitude,
    min(satlongitude) AS min_longitude, max(satlongitude) AS max_longitude,
    list([satlongitude, satlatitude] ORDER BY "timestamp") AS line
FROM numbered
GROUP BY satid, segment_no
