SELECT *, count(*) FILTER (elapsed_s > 300) OVER (PARTITION BY satid ORDER BY "timestamp") AS session_no
FROM (${linked_points})
