SELECT satid_a, satid_b, ${utc_day} AS day, count(*) AS close_seconds,
    min("timestamp") AS first_ts, max("timestamp") AS last_ts, min(distance_km) AS min_distance_km
FROM (${close_seconds})
GROUP BY ALL
