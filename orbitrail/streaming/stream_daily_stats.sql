SELECT satid, ${utc_day} AS day, ${figure_columns}
FROM (${ingested_positions})
WHERE satid IS NOT NULL AND speed_km_s IS NOT NULL
GROUP BY ALL
