WITH recent AS (
    SELECT * FROM served_daily_stats
    WHERE min_altitude > 0 AND max_altitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY satid ORDER BY day DESC) <= 7
), ranges AS (
    SELECT satid, min(min_altitude) AS lowest, max(max_altitude) AS highest FROM recent GROUP BY satid
), excesses AS (
    SELECT satid, "timestamp", unnest(['above', 'below']) AS direction,
        round(unnest([sataltitude - highest, lowest - sataltitude]) * 1000)::BIGINT AS excess_m
    FROM position_feed JOIN ranges USING (satid)
    WHERE "timestamp" > 0 AND sataltitude > 0
)
SELECT satid, date_trunc('hour', make_timestamp("timestamp"::BIGINT * 1000000)) AS hour_start, direction,
    count(*) AS breaches, min("timestamp") AS first_ts, max(excess_m) AS max_excess_m
FROM excesses
WHERE excess_m > 2000
GROUP BY ALL
