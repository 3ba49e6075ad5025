WITH clicks AS (
    SELECT campaign_id, created_at::DATE AS dates, created_at,
        sum(bid) OVER (PARTITION BY campaign_id, dates ORDER BY created_at) AS so_far,
        sum(bid) OVER (PARTITION BY campaign_id, dates) AS day_spend
    FROM ({{tracking_messages}})
    WHERE status = 'ok' AND custom_track = 'click' AND campaign_id IS NOT NULL AND bid > 0
)
SELECT campaign_id, dates, min(created_at) AS reached_at,
    arg_min(so_far, created_at) AS spend_at_alert, day_spend
FROM clicks
WHERE so_far >= 100
GROUP BY ALL
