SELECT satid, ${utc_day} AS day, count(*) AS archived_rows,
    count(DISTINCT "timestamp") FILTER (speed_km_s IS NOT NULL) AS served_rows
FROM (${ingested_positions})
WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
