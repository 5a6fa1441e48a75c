-- Select-list items: the speed since the previous row of the window named track.
lag(satlatitude) OVER track AS previous_latitude,
lag(satlongitude) OVER track AS previous_longitude,
"timestamp"::BIGINT - lag("timestamp") OVER track AS elapsed_s,
CASE WHEN elapsed_s > 0 THEN (6371 + sataltitude) * ${central_angle} / elapsed_s END AS speed_km_s
