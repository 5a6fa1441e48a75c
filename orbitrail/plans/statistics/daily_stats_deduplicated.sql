WITH kept AS (
    SELECT satid, "timestamp", speed_km_s, sataltitude, count(*) OVER (PARTITION BY satid, "timestamp") AS copies
    FROM position_archive
    WHERE satid IS NOT NULL AND "timestamp" IS NOT NULL AND speed_km_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY satid, "timestamp" ORDER BY speed_km_s, sataltitude NULLS LAST) = 1
)
SELECT satid, ${utc_day} AS day, ${figure_columns}, sum(copies - 1)::BIGINT AS repeats_dropped
FROM kept
GROUP BY ALL
