SELECT company_id, created_at::DATE AS dates, hour(created_at)::INTEGER AS hours, {{event_measures}}
FROM ({{tracking_messages}}) LEFT JOIN job ON id = job_id
WHERE status = 'ok'
GROUP BY ALL
