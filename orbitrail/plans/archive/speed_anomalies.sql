SELECT satid, "timestamp", speed_km_s,
    avg(speed_km_s) OVER baseline AS baseline_speed, count(*) OVER baseline AS baseline_count
FROM (${speed_readings})
WINDOW baseline AS (PARTITION BY satid ORDER BY "timestamp" RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 5
    AND abs(speed_km_s - baseline_speed) > greatest(0.05, 3 * stddev_samp(speed_km_s) OVER baseline)
