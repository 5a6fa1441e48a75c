WITH steps AS (
    SELECT satid, day, previous_day, round(change_km * 1000)::BIGINT AS step_m
    FROM (${daily_levels})
    WHERE previous_day IS NOT NULL
), usual AS (
    SELECT satid, list_sort(list(abs(step_m)))[(count(*) + 1) // 2] AS usual_m FROM steps GROUP BY satid
)
SELECT *, CASE WHEN step_m > 0 THEN 'raise' ELSE 'lower' END AS direction
FROM steps JOIN usual USING (satid)
WHERE abs(step_m) > 2000 AND abs(step_m) > 3 * usual_m
