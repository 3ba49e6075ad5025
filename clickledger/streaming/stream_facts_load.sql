SELECT created_at::DATE AS dates, coalesce(hour(created_at), 0)::INTEGER AS hours,
    ifnull(job_id, 0) AS job_id, ifnull(publisher_id, 0) AS publisher_id,
    ifnull(campaign_id, 0) AS campaign_id, ifnull(group_id, 0) AS group_id,
    {{event_measures}}, 'Kafka' AS sources
FROM ({{tracking_messages}})
GROUP BY 1, 2, 3, 4, 5, 6
