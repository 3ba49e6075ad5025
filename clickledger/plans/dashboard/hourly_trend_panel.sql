SELECT * FROM ({{hourly_trend_view}})
WHERE updated_at BETWEEN TIMESTAMP '2025-02-17' AND TIMESTAMP '2025-03-03'
ORDER BY metric_time NULLS FIRST
