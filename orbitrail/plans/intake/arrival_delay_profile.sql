WITH delays AS (
    SELECT date_trunc('hour', arrived_at) AS arrival_hour, floor(epoch(arrived_at))::BIGINT - "timestamp" AS delay
    FROM position_feed
    WHERE "timestamp" > 0
)
SELECT arrival_hour, count(*) AS fixes, count(*) FILTER (delay > 600) AS late_fixes,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_s,
    max(delay) AS max_delay_s
FROM delays
GROUP BY arrival_hour
