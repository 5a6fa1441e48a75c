WITH legacy AS (
    SELECT *, ${speed_columns} FROM legacy_positions WINDOW track AS (PARTITION BY satid ORDER BY "timestamp")
)
SELECT *, false AS migrated FROM served_positions
UNION ALL
SELECT satid, "timestamp", satname, datetime, satlatitude, satlongitude, sataltitude, NULL, speed_km_s, true
FROM legacy ANTI JOIN served_positions USING (satid, "timestamp")
WHERE speed_km_s IS NOT NULL AND elapsed_s <= 300
