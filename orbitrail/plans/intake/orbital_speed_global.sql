SELECT fix_id, satid, "timestamp", previous_fix_id, elapsed_s, speed_km_s
FROM (
    SELECT *, lag(fix_id) OVER track AS previous_fix_id, ${speed_columns}
    FROM position_feed
    WINDOW track AS (PARTITION BY satid ORDER BY "timestamp" NULLS FIRST, fix_id)
)
