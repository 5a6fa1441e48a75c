SELECT message_id, arrived_at, position_index, satname, satid,
    CASE WHEN json_type(element, 'satlatitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(element, 'satlatitude')::DOUBLE END AS satlatitude,
    CASE WHEN json_type(element, 'satlongitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(element, 'satlongitude')::DOUBLE END AS satlongitude,
    CASE WHEN json_type(element, 'sataltitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(element, 'sataltitude')::DOUBLE END AS sataltitude,
    CASE WHEN json_type(element, 'timestamp') LIKE '%BIGINT'
        THEN try_cast(json_extract_string(element, 'timestamp') AS INTEGER) END AS "timestamp",
    CASE WHEN json_type(element, 'eclipsed') = 'BOOLEAN'
        THEN json_extract_string(element, 'eclipsed')::BOOLEAN END AS eclipsed
FROM (
    SELECT message_id, arrived_at, satname, satid, unnest(positions) AS element,
        (generate_subscripts(positions, 1) - 1)::INTEGER AS position_index
    FROM (${parsed_messages})
)
