SELECT satid, ${utc_day} AS day, count(*) AS row_count, count(DISTINCT "timestamp") AS distinct_seconds,
    count(speed_km_s) AS speed_rows, avg(speed_km_s) AS avg_speed,
    count(*) FILTER (eclipsed) AS eclipsed_rows, count(*) FILTER (eclipsed IS NULL) AS eclipse_unknown_rows
FROM (FROM legacy_positions UNION ALL BY NAME FROM served_positions)
GROUP BY ALL
