SELECT message_id,
    CASE WHEN value IS NULL OR regexp_full_match(decode(value), '[ \t\r\n]*') THEN 'empty'
         WHEN NOT json_valid(decode(value)) THEN 'malformed'
         WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(document, '$.error') <> 'NULL' THEN 'error_reply'
         WHEN coalesce(len(positions), 0) = 0 THEN 'no_positions'
         WHEN satid IS NULL THEN 'no_satid'
         ELSE 'ok' END AS verdict,
    coalesce(octet_length(value), 0) AS byte_length
FROM (${parsed_messages})
