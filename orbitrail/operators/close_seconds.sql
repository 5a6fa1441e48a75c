WITH places AS (SELECT satid, "timestamp", ${cartesian_km} AS place FROM (${track_points}))
SELECT a.satid AS satid_a, b.satid AS satid_b, a."timestamp", list_distance(a.place, b.place) AS distance_km
FROM places a JOIN places b ON a."timestamp" = b."timestamp" AND a.satid < b.satid
WHERE distance_km <= 50
