WITH samples AS (
    SELECT observer_id, satid, element."timestamp" AS second, element.elevation, element.azimuth, element.eclipsed
    FROM (
        SELECT observer_id, satid, poll_id, unnest(positions) AS element, generate_subscripts(positions, 1) AS nth
        FROM poll_log
        WHERE http_status = 200
    )
    WHERE element."timestamp" > 0 AND element.elevation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY observer_id, satid, second ORDER BY poll_id DESC, nth DESC) = 1
), linked AS (
    SELECT *, lag(elevation) OVER track > 0 AND second - lag(second) OVER track <= 300 AS continues
    FROM samples
    WINDOW track AS (PARTITION BY observer_id, satid ORDER BY second)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY observer_id, satid ORDER BY second) AS run
    FROM linked
    WHERE elevation > 0
)
SELECT observer_id, satid, min(second) AS start_ts, max(second) AS end_ts, count(*) AS samples,
    max(elevation) AS peak_elevation, first(second ORDER BY elevation DESC, second) AS peak_ts,
    first(azimuth ORDER BY elevation DESC, second) AS peak_azimuth,
    count(*) FILTER (NOT eclipsed) AS sunlit_samples, site_name
FROM numbered LEFT JOIN observers USING (observer_id)
GROUP BY observer_id, satid, run, site_name
