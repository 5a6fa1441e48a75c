SELECT satid, make_timestamp((floor("timestamp" / 300)::BIGINT - earlier) * 300000000) AS window_start,
    count(*) AS fixes, avg(sataltitude) AS avg_altitude, min(sataltitude) AS min_altitude,
    max(sataltitude) AS max_altitude, count(*) FILTER (eclipsed) AS eclipsed_fixes
FROM (SELECT *, unnest([0, 1]) AS earlier FROM (${on_time_feed}))
WHERE sataltitude > 0
GROUP BY ALL
