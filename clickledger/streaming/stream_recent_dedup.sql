SELECT msg_partition, msg_offset, msg_time, * EXCLUDE (msg_partition, msg_offset, msg_time)
FROM ({{connector_events}})
QUALIFY (msg_time - INTERVAL 1 HOUR <= lag(msg_time)
    OVER (PARTITION BY create_time ORDER BY msg_time, msg_partition, msg_offset)) IS NOT TRUE
