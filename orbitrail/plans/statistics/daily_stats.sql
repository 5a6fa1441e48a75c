SELECT satid, satname, ${utc_day} AS day, ${figure_columns}
FROM position_archive
WHERE speed_km_s IS NOT NULL
GROUP BY 1, 2, 3
