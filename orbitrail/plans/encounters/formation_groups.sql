WITH RECURSIVE links AS (
    SELECT unnest([satid_a, satid_b]) AS satid, unnest([satid_b, satid_a]) AS other
    FROM (SELECT satid_a, satid_b FROM (${close_seconds}) GROUP BY ALL HAVING count(*) >= 10)
), reachable AS (
    SELECT satid, satid AS other FROM links
    UNION
    SELECT reachable.satid, links.other FROM reachable JOIN links ON reachable.other = links.satid
)
SELECT satid, min(other) AS group_id, count(DISTINCT other) AS group_size,
    (SELECT count(*) FROM links WHERE links.satid = reachable.satid) AS neighbours
FROM reachable
GROUP BY satid
