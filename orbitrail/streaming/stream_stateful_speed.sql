WITH remembered AS (
    SELECT * FROM position_feed
    WHERE satid IS NOT NULL AND satlatitude IS NOT NULL AND satlongitude IS NOT NULL
    QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY satid ORDER BY arrived_at, fix_id)
), speeds AS (
    SELECT fix_id, ${speed_columns}
    FROM remembered
    WINDOW track AS (PARTITION BY satid ORDER BY arrived_at, fix_id)
)
SELECT fix_id, satid, "timestamp", speed_km_s FROM position_feed LEFT JOIN speeds USING (fix_id)
