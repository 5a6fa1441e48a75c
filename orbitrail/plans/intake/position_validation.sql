WITH checked AS (
    SELECT fix_id, satid, concat_ws(',',
        CASE WHEN satid IS NULL THEN 'satid' END,
        CASE WHEN "timestamp" IS NULL OR "timestamp" <= 0 THEN 'timestamp' END,
        CASE WHEN satlatitude IS NULL OR abs(satlatitude) > 90 THEN 'latitude' END,
        CASE WHEN satlongitude IS NULL OR abs(satlongitude) > 180 THEN 'longitude' END,
        CASE WHEN sataltitude IS NULL OR sataltitude <= 0 THEN 'altitude' END) AS faults
    FROM position_feed
)
SELECT fix_id, satid, len(string_split(faults, ','))::INTEGER AS fault_count, faults
FROM checked
WHERE faults <> ''
