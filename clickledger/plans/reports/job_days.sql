-- The totals of every real job on each of its days.
SELECT job_id, dates, coalesce(sum(clicks), 0) AS clicks,
    coalesce(sum(conversion), 0) AS applications,
    coalesce(sum(qualified_application), 0) AS qualified, coalesce(sum(spend_hour), 0) AS spend
FROM fact_history
WHERE dates IS NOT NULL AND job_id <> 0
GROUP BY ALL
