WITH periods AS (
    SELECT *, date_trunc(grain, make_timestamp("timestamp"::BIGINT * 1000000)) AS period_start
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM position_archive)
    WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL AND speed_km_s IS NOT NULL
)
SELECT 'satellite' AS scope, grain, period_start, satid, ${figure_columns}, count(DISTINCT satid) AS satellites
FROM periods
GROUP BY grain, period_start, satid
UNION ALL
SELECT 'fleet', grain, period_start, NULL, ${figure_columns}, count(DISTINCT satid)
FROM periods
GROUP BY grain, period_start
