WITH once AS (SELECT DISTINCT * FROM tracking)
SELECT a.create_time, a.created_at, a.job_id, a.publisher_id, c.create_time AS click_key,
    c.created_at AS clicked_at, c.campaign_id AS click_campaign_id, c.bid AS click_bid
FROM (SELECT * FROM once WHERE custom_track = 'conversion') a
LEFT JOIN (SELECT * FROM once WHERE custom_track = 'click') c
    ON c.job_id = a.job_id AND c.publisher_id = a.publisher_id
    AND c.created_at BETWEEN a.created_at - INTERVAL 24 HOUR AND a.created_at
QUALIFY row_number() OVER (
    PARTITION BY a.create_time ORDER BY c.created_at DESC, c.create_time DESC
) = 1
