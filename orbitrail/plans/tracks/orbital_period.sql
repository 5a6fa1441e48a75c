WITH crossings AS (
    SELECT satid, session_no, previous_latitude < 0 AS northward,
        previous_timestamp - elapsed_s * previous_latitude / (satlatitude - previous_latitude) AS crossed
    FROM (${session_points})
    WHERE elapsed_s <= 300 AND (previous_latitude < 0) <> (satlatitude < 0)
), revolutions AS (
    SELECT satid, crossed - lag(crossed) OVER (PARTITION BY satid, session_no, northward ORDER BY crossed) AS took
    FROM crossings
)
SELECT satid, count(*) AS revolutions, avg(took) AS period_s, min(took) AS min_period_s, max(took) AS max_period_s
FROM revolutions
WHERE took >= 4800
GROUP BY satid
