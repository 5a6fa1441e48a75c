WITH stored AS (
    SELECT year, month, day, hour, satid, datetime, false AS added FROM position_archive
    UNION ALL
    SELECT year(moment)::INTEGER, month(moment)::INTEGER, day(moment)::INTEGER, hour(moment)::INTEGER,
        satid, moment, true
    FROM (SELECT satid, make_timestamp("timestamp"::BIGINT * 1000000) AS moment FROM position_feed)
)
SELECT year, month, day, hour, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(DISTINCT satid) AS satellites, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM stored
GROUP BY ALL
