WITH days AS (
    SELECT *, (min_altitude + max_altitude) / 2 AS middle
    FROM served_daily_stats
    WHERE min_altitude > 0 AND max_altitude < 2000
), losses AS (
    SELECT today.day, today.satid, today.satname, round((yesterday.middle - today.middle) * 1000)::BIGINT AS loss_m
    FROM days today JOIN days yesterday ON today.satid = yesterday.satid AND today.day = yesterday.day + 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY loss_m DESC, satid))::INTEGER AS loss_rank,
    satid, satname, loss_m
FROM losses
WHERE loss_m > 0
QUALIFY loss_rank <= 10
