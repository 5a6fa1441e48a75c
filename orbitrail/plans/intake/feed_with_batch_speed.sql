SELECT *, ${speed_columns}
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, arrived_at) AS batch_start FROM position_feed)
WINDOW track AS (PARTITION BY batch_start, satid ORDER BY "timestamp" NULLS FIRST, fix_id)
