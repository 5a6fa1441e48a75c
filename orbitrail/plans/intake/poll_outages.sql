WITH polls AS (
    SELECT *, coalesce(http_status = 200 AND len(positions) > 0, false) AS good FROM poll_log
), numbered AS (
    SELECT *, sum(good::INTEGER) OVER in_order AS successes, lead(polled_at) OVER in_order AS next_at
    FROM polls
    WINDOW in_order AS (PARTITION BY poller_id ORDER BY polled_at, poll_id)
)
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, poller_id,
    min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS failed_polls,
    count(*) FILTER (http_status = 429) AS rate_limited, count(*) FILTER (http_status IS NULL) AS unanswered,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered
WHERE NOT good
GROUP BY poller_id, successes
