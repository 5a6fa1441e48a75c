WITH places AS (
    SELECT satid, "timestamp", arrived_at, ${cartesian_km} AS place
    FROM (${on_time_feed})
    WHERE abs(satlatitude) <= 90 AND abs(satlongitude) <= 180 AND sataltitude > 0
    QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY arrived_at, fix_id) = 1
)
SELECT a.satid AS satid_a, b.satid AS satid_b, a."timestamp", list_distance(a.place, b.place) AS distance_km,
    greatest(a.arrived_at, b.arrived_at) AS detected_at
FROM places a JOIN places b ON a."timestamp" = b."timestamp" AND a.satid < b.satid
WHERE distance_km <= 50
