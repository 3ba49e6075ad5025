SELECT * FROM ({{connector_events}})
QUALIFY row_number()
    OVER (PARTITION BY create_time ORDER BY msg_time, msg_partition, msg_offset) = 1
