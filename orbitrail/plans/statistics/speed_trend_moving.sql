SELECT satid, day, avg_speed,
    sum(avg_speed * total_records) OVER this_week / sum(total_records) OVER this_week AS speed_7d,
    (count(*) OVER this_week)::INTEGER AS days_7d,
    sum(avg_speed * total_records) OVER week_before / sum(total_records) OVER week_before AS previous_speed_7d
FROM served_daily_stats
WHERE avg_speed IS NOT NULL AND total_records > 0
WINDOW this_week AS (PARTITION BY satid ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
    week_before AS (
        PARTITION BY satid ORDER BY day RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
