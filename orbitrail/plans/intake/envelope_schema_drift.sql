WITH messages AS (${parsed_messages}), objects AS (
    SELECT message_id, arrived_at, 'envelope' AS scope, document AS body FROM messages
    UNION ALL SELECT message_id, arrived_at, 'info', json_extract(document, '$.info') FROM messages
    UNION ALL SELECT message_id, arrived_at, 'position', unnest(positions) FROM messages
), members AS (
    SELECT *, unnest(list_distinct(json_keys(body))) AS member_name
    FROM objects
    WHERE json_type(body) = 'OBJECT'
), typed AS (
    SELECT *, lower(json_type(body, '/' || replace(replace(member_name, '~', '~0'), '/', '~1'))) AS kind
    FROM members
)
SELECT scope, member_name,
    CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
         ELSE kind END AS json_type,
    count(*) AS occurrences, count(DISTINCT message_id) AS messages,
    min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    CASE scope WHEN 'envelope' THEN member_name IN ('info', 'positions')
        WHEN 'info' THEN member_name IN ('satname', 'satid', 'transactionscount')
        ELSE member_name IN ('satlatitude', 'satlongitude', 'sataltitude', 'azimuth', 'elevation', 'ra', 'dec',
                             'timestamp', 'eclipsed') END AS declared
FROM typed
GROUP BY 1, 2, 3
