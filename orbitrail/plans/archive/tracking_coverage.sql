WITH seconds AS (
    SELECT DISTINCT satid, ${utc_day} AS day, "timestamp" % 86400 AS second
    FROM position_archive
    WHERE satid IS NOT NULL AND "timestamp" > 0
), gaps AS (
    SELECT *, greatest(second - lag(second, 1, -1) OVER in_day, lead(second, 1, 86400) OVER in_day - second) - 1
        AS gap
    FROM seconds
    WINDOW in_day AS (PARTITION BY satid, day ORDER BY second)
), calendar AS (
    SELECT satid, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM seconds
    GROUP BY satid
)
SELECT satid, day, count(second) AS seconds_seen, count(DISTINCT second // 100) AS slots_seen,
    coalesce(max(gap), 86400)::BIGINT AS longest_gap_s
FROM calendar LEFT JOIN gaps USING (satid, day)
GROUP BY ALL
