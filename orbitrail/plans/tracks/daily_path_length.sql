WITH days AS (
    SELECT satid, ${utc_day} AS day, sum(elapsed_s)::BIGINT AS tracked_s,
        sum(6371 * ${central_angle}) AS ground_km, sum((6371 + sataltitude) * ${central_angle}) AS orbit_km
    FROM (${linked_points})
    WHERE elapsed_s <= 300
    GROUP BY 1, 2
)
SELECT *, orbit_km / tracked_s AS mean_speed,
    sum(orbit_km) OVER (PARTITION BY satid ORDER BY day) AS cumulative_orbit_km
FROM days
