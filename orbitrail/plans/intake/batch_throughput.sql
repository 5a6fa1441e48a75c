WITH messages AS (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrived_at, message_id) AS sending
    FROM (${parsed_messages})
)
SELECT time_bucket(INTERVAL 30 SECOND, arrived_at) AS batch_start, count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
    count(value) FILTER (sending > 1) AS resent_messages,
    coalesce(sum(len(positions)), 0)::BIGINT AS position_rows,
    count(DISTINCT satid) FILTER (len(positions) > 0) AS satellites
FROM messages
GROUP BY 1
