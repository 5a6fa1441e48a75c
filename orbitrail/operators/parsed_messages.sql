WITH documents AS (
    SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS document FROM topic_messages
)
SELECT *,
    json_extract_string(document, '$.info.satname') AS satname,
    CASE WHEN json_type(document, '$.info.satid') LIKE '%BIGINT'
        THEN try_cast(json_extract_string(document, '$.info.satid') AS BIGINT) END AS satid,
    CASE WHEN json_type(document, '$.info.transactionscount') LIKE '%BIGINT'
        THEN try_cast(json_extract_string(document, '$.info.transactionscount') AS INTEGER)
        END AS transactionscount,
    CASE WHEN json_type(document, '$.positions') = 'ARRAY'
        THEN json_extract(document, '$.positions[*]') END AS positions
FROM documents
