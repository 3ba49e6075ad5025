WITH windowed AS (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM ({{tracking_messages}})
    WHERE status = 'ok'
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, publisher_id,
    count(*) FILTER (custom_track = 'click') AS clicks,
    count(*) FILTER (custom_track = 'conversion') AS applications,
    coalesce(sum(bid) FILTER (custom_track = 'click'), 0) AS spend
FROM windowed
GROUP BY ALL
