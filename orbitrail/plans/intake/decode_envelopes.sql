SELECT message_id, satname, satid, transactionscount, len(positions)::INTEGER AS position_count
FROM (${parsed_messages})
