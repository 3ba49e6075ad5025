WITH days AS ({{job_days}})
SELECT today.job_id, today.dates, sum(week.clicks)::BIGINT AS clicks_7d,
    sum(week.applications)::BIGINT AS apps_7d, sum(week.qualified)::BIGINT AS qualified_7d,
    sum(week.spend) AS spend_7d,
    if(clicks_7d > 0, 100 * apps_7d / clicks_7d, 0) AS conversion_rate,
    if(apps_7d > 0, 100 * qualified_7d / apps_7d, 0) AS qualification_rate
FROM days today
JOIN days week ON week.job_id = today.job_id AND week.dates BETWEEN today.dates - 6 AND today.dates
GROUP BY today.job_id, today.dates
