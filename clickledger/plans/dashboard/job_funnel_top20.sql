SELECT * FROM ({{job_funnel_view}})
WHERE dates >= DATE '2025-03-03' - 7
ORDER BY total_clicks DESC NULLS LAST, job_id NULLS LAST, dates
LIMIT 20
