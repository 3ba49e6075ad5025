WITH job_days AS (
    SELECT created_at::DATE AS dates, job_id, {{event_measures}}
    FROM ({{tracking_messages}})
    WHERE status = 'ok' AND job_id IS NOT NULL
    GROUP BY ALL
)
SELECT dates, (row_number() OVER (PARTITION BY dates ORDER BY clicks DESC, job_id))::INTEGER
    AS place,
    job_id, clicks AS total_clicks, conversion AS total_apps
FROM job_days
WHERE clicks > 0
QUALIFY place <= 20
