WITH brought AS (
    SELECT DISTINCT * FROM (
        SELECT poll_id, poller_id, polled_at, satid, unnest(positions)."timestamp" AS ts
        FROM poll_log WHERE http_status = 200
    ) WHERE ts > 0
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY satid, ts ORDER BY polled_at, poll_id) = 1 AS is_news FROM brought
)
SELECT poller_id, polled_at::DATE AS day, count(DISTINCT poll_id) AS replies, count(*) AS seconds,
    count(*) FILTER (is_news) AS new_seconds,
    count(DISTINCT poll_id) - count(DISTINCT poll_id) FILTER (is_news) AS wasted_credits
FROM judged GROUP BY poller_id, day
