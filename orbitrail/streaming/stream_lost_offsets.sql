SELECT topic_partition,
    lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset, message_id) + 1 AS first_lost,
    msg_offset - 1 AS last_lost, msg_offset - first_lost AS lost_count,
    message_id AS resumed_message_id, arrived_at AS resumed_at
FROM topic_messages
QUALIFY lost_count > 0
