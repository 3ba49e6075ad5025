SELECT date_trunc('hour', created_at) AS metric_time,
    count(*) FILTER (NOT is_late) AS timely_messages, count(*) FILTER (is_late) AS late_messages,
    coalesce(sum(bid) FILTER (custom_track = 'click' AND NOT is_late), 0) AS timely_spend,
    coalesce(sum(bid) FILTER (custom_track = 'click' AND is_late), 0) AS late_spend
FROM (SELECT *, msg_time > created_at + INTERVAL 1 HOUR AS is_late FROM ({{tracking_messages}}))
WHERE status = 'ok'
GROUP BY ALL
