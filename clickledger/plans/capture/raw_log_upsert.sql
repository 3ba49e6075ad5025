WITH latest AS (
    SELECT * FROM ({{connector_events}})
    QUALIFY row_number() OVER (
        PARTITION BY create_time ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT create_time, created_at, custom_track, bid, job_id, publisher_id, campaign_id, group_id,
    msg_time AS written_at,
    if(create_time IN (SELECT create_time FROM tracking), 'overwritten', 'inserted') AS outcome
FROM latest
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS outcome FROM tracking ANTI JOIN latest USING (create_time)
