WITH both_sides AS (
    SELECT true AS in_log, created_at, publisher_id, custom_track, bid FROM tracking
    UNION ALL
    SELECT false, created_at, publisher_id, custom_track, bid
    FROM ({{tracking_messages}})
    WHERE status = 'ok'
)
SELECT created_at::DATE AS dates, hour(created_at)::INTEGER AS hours, publisher_id,
    count(*) FILTER (in_log) AS log_events, count(*) FILTER (NOT in_log) AS topic_events,
    coalesce(sum(bid) FILTER (in_log AND custom_track = 'click'), 0) AS log_spend,
    coalesce(sum(bid) FILTER (NOT in_log AND custom_track = 'click'), 0) AS topic_spend,
    CASE
        WHEN topic_events = 0 THEN 'log_only'
        WHEN log_events = 0 THEN 'topic_only'
        WHEN log_events = topic_events AND log_spend = topic_spend THEN 'equal'
        ELSE 'different'
    END AS status
FROM both_sides
WHERE custom_track IS NOT NULL AND dates BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY dates, hours, publisher_id
