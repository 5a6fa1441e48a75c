WITH kept AS (SELECT *, count(*) AS copies FROM position_archive GROUP BY ALL)
SELECT year, month, day, hour, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(speed_km_s) AS speed_rows, avg(speed_km_s) AS avg_speed,
    ceil(sum(copies) / 8000000)::BIGINT AS files_after
FROM kept
GROUP BY ALL
