SELECT msg_partition, msg_offset, created_at AS ts, custom_track, bid, job_id, publisher_id,
    campaign_id, group_id
FROM ({{tracking_messages}})
