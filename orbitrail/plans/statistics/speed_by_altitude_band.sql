SELECT floor(sataltitude / 50)::BIGINT * 50 AS band_km, count(*) AS records, count(DISTINCT satid) AS satellites,
    avg(speed_km_s) AS avg_speed, median(speed_km_s) AS median_speed, avg(eclipsed::INTEGER) AS eclipsed_share
FROM position_archive
WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL AND sataltitude > 0
GROUP BY 1
