WITH elements AS (
    SELECT poll_id, polled_at, info.satid AS satid, info.satname AS satname,
        generate_subscripts(positions, 1) AS nth, unnest(positions, recursive := true)
    FROM poll_log
    WHERE http_status = 200
), speeds AS (
    SELECT *, ${speed_columns}
    FROM elements
    WINDOW track AS (
        PARTITION BY time_bucket(INTERVAL 30 SECOND, polled_at), satid
        ORDER BY "timestamp" NULLS FIRST, poll_id, nth)
)
SELECT satid, satname, ${utc_day} AS day, ${figure_columns}
FROM speeds
WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY satid, day ORDER BY total_records DESC, satname NULLS LAST) = 1
