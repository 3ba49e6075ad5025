WITH once AS (SELECT DISTINCT * FROM tracking WHERE created_at IS NOT NULL)
SELECT a.create_time, a.created_at, a.job_id, a.publisher_id, count(c.create_time) AS recent_clicks,
    coalesce(sum(c.bid), 0)::BIGINT AS recent_spend
FROM (SELECT * FROM once WHERE custom_track = 'conversion') a
LEFT JOIN (SELECT * FROM once WHERE custom_track = 'click') c
    ON c.job_id = a.job_id AND c.publisher_id = a.publisher_id
    AND c.created_at BETWEEN a.created_at - INTERVAL 30 MINUTE AND a.created_at
GROUP BY ALL
