SELECT *, ${speed_columns}, make_timestamp("timestamp"::BIGINT * 1000000) AS datetime
FROM (${decoded_positions})
WINDOW track AS (
    PARTITION BY time_bucket(INTERVAL 30 SECOND, arrived_at), satid
    ORDER BY "timestamp" NULLS FIRST, message_id, position_index)
