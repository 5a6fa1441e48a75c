SELECT satid, arrived_at AS last_heard_at, arrived_at + INTERVAL 300 SECOND AS alert_at,
    lead(arrived_at) OVER (PARTITION BY satid ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT satid, arrived_at FROM position_feed WHERE satid IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM position_feed)) > alert_at
