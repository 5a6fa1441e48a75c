-- Every track point beside the one before it, however long ago that was.
SELECT *, lag("timestamp") OVER track AS previous_timestamp, lag(sataltitude) OVER track AS previous_altitude,
    ${speed_columns},
    CASE WHEN satlongitude - previous_longitude >= 180 THEN satlongitude - previous_longitude - 360
         WHEN satlongitude - previous_longitude < -180 THEN satlongitude - previous_longitude + 360
         ELSE satlongitude - previous_longitude END AS eastward
FROM (${track_points})
WINDOW track AS (PARTITION BY satid ORDER BY "timestamp")
