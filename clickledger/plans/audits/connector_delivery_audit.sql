WITH sent AS ({{connector_events}}), logged AS (SELECT DISTINCT * FROM tracking)
SELECT create_time, count(s.msg_time) AS deliveries,
    CASE
        WHEN deliveries = 0 THEN 'missing'
        WHEN count(l.written_at) = 0 THEN 'not_in_log'
        WHEN bool_or(
            (s.created_at, s.custom_track, s.bid,
                s.job_id, s.publisher_id, s.campaign_id, s.group_id)
            IS DISTINCT FROM
            (date_trunc('millisecond', l.created_at), l.custom_track, l.bid,
                l.job_id, l.publisher_id, l.campaign_id, l.group_id)
        ) THEN 'changed'
        WHEN deliveries > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status,
    min(s.msg_time) AS first_delivery
FROM sent s FULL JOIN logged l USING (create_time)
WHERE s.msg_time IS NOT NULL OR l.written_at >= TIMESTAMP '2025-03-25'
GROUP BY create_time
