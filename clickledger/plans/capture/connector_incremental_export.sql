WITH sent AS (
    SELECT DISTINCT create_time, floor(epoch_us(created_at) / 1000)::BIGINT AS created_at,
        custom_track, bid, job_id, publisher_id, campaign_id, group_id
    FROM tracking
)
SELECT create_time, {{key_time}} AS key_time, to_json(sent)::VARCHAR AS payload,
    created_at AS created_at_ms, * EXCLUDE (create_time, created_at)
FROM sent
WHERE key_time > TIMESTAMP '2025-03-10'
