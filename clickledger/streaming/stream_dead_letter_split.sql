SELECT msg_partition, msg_offset, msg_time, status, octet_length(payload)::INTEGER AS payload_bytes
FROM ({{tracking_messages}})
