SELECT satid, "timestamp", satname, datetime, satlatitude, satlongitude, sataltitude, eclipsed, speed_km_s
FROM (${ingested_positions})
WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL AND arrived_at >= TIMESTAMP '2025-01-06 00:00:00'
QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY arrived_at DESC) = 1
