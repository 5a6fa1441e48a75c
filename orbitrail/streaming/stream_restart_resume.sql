SELECT CASE WHEN arrived_at < TIMESTAMP '2025-01-06 12:00:00' THEN 1 ELSE 2 END AS run_no, satid,
    count(*) AS archived_rows, count(speed_km_s) AS speed_rows, avg(speed_km_s) AS avg_speed
FROM (${ingested_positions})
GROUP BY ALL
