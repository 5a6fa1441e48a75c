SELECT poller_id, polled_at::DATE AS day, count(*) AS polls, max(info.transactionscount) AS credits_used,
    1000 - max(info.transactionscount)::BIGINT AS remaining_credits,
    min(polled_at) FILTER (info.transactionscount >= 1000) AS exhausted_at
FROM poll_log
GROUP BY ALL
