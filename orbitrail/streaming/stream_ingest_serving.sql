WITH upserted AS (
    SELECT satid, "timestamp", satname, datetime, satlatitude, satlongitude, sataltitude, eclipsed, speed_km_s
    FROM (${ingested_positions})
    WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY arrived_at DESC) = 1
)
SELECT * FROM upserted
UNION ALL SELECT * FROM served_positions ANTI JOIN upserted USING (satid, "timestamp")
