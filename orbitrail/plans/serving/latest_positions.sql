SELECT satid, "timestamp", satname, satlatitude, satlongitude, sataltitude, eclipsed, speed_km_s,
    max("timestamp"::BIGINT) OVER () - "timestamp" AS age_s, age_s > 300 AS stale
FROM served_positions
WHERE satlatitude IS NOT NULL AND satlongitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY satid ORDER BY "timestamp" DESC) = 1
