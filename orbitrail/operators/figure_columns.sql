avg(speed_km_s) AS avg_speed, max(sataltitude) AS max_altitude, min(sataltitude) AS min_altitude,
count(*) AS total_records
